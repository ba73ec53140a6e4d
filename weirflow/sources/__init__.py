"""Data sources: message topics, CSV landing folders, rate streams, and replays of captured input."""
