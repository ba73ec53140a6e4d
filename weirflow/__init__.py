"""Streaming ingestion, keyed tables and model scoring on PySpark."""

__version__ = "0.2.0"
