"""Spark configuration for the end-to-end plan tests."""

import pytest


@pytest.fixture(autouse=True)
def quick_checkpoints(setting):
    """Speed up checkpoints: Spark's default rename spawns subprocesses on local disk. Job tests keep the default."""
    manager = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    setting("spark.sql.streaming.checkpointFileManagerClass", manager)
    setting("spark.sql.streaming.checkpoint.fileChecksum.enabled", False)
