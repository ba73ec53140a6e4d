"""Saving and loading fitted pipelines.

A model is saved as a standard MLlib ``pipeline`` directory. If it has a category indexer, the index mapping is saved
alongside it in the ``categories`` Parquet table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from weirflow.ml.categories import CategoryIndexer, split_indexer
from weirflow.storage import HadoopFileSystem
from weirflow.stores.versions import VersionStore


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save ``model`` as the current version at ``path``. The previous version stays active until the write commits."""
    indexer, mllib_model = split_indexer(model)
    with VersionStore(spark, path).write(replacing_from=0) as version_dir:
        mllib_model.write().session(spark).save(f"{version_dir}/pipeline")
        if indexer:
            indexer.save(f"{version_dir}/categories")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``, including its fitted preprocessing stages."""
    versions = VersionStore(spark, path).current()
    if not versions:
        raise FileNotFoundError(f"no model has been saved under {path}")
    version_dir = versions[-1].path
    model = PipelineModel.read().session(spark).load(f"{version_dir}/pipeline")
    if not HadoopFileSystem(spark).exists(f"{version_dir}/categories"):
        return model
    return PipelineModel(
        [CategoryIndexer(spark, f"{version_dir}/categories"), *model.stages]
    )
