"""Output stores that stay consistent when a write fails or is retried."""
