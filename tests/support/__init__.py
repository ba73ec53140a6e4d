"""Shared test utilities: synthetic inputs, comparison helpers and exact reference solutions computed without Spark."""
