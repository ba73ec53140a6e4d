"""Streaming jobs that score incoming CSV files with a saved model.

The saved model includes its preprocessing. Nothing is fitted on the stream, so a row's score does not depend on the
other rows in its micro-batch. Rows that cannot be scored are quarantined and counted in the query progress.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.ml import houses, water
from weirflow.sources.csv_folder import CsvFolder, add_line_id
from weirflow.storage import cached
from weirflow.stores.batches import write_batch_once
from weirflow.stores.keyed import KeyedTable, TableSpec
from weirflow.stores.models import load_model
from weirflow.streaming.runs import StreamRun
from weirflow.streaming.sinks import BatchWriter

PRICE_PREDICTION_SCHEMA = "line_id bigint, features array<double>, prediction double"
POTABILITY_PREDICTIONS_SPEC = TableSpec(
    "line_id bigint, rawprediction array<double>, features_sc array<double>, probability array<double>, "
    "prediction double",
    key=("line_id",),
)


def price_houses(
    spark: SparkSession,
    folder: CsvFolder,
    model_path: str,
    output: str,
    set_aside_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append the features and the predicted price of each house to a Parquet table."""
    model = load_model(spark, model_path)

    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_once(
            model.transform(batch_df).select(
                "line_id", _vector_as_array("features"), "prediction"
            ),
            output,
            batch_id,
        )

    is_scorable = houses.has_valid_features(model)
    with run.writer(
        _read_lines_with_metrics(spark, folder, is_scorable), [output, set_aside_path]
    ) as writer:
        return writer.foreachBatch(
            _make_quarantining_writer(is_scorable, write_predictions, set_aside_path)
        ).start()


def score_water(
    spark: SparkSession,
    folder: CsvFolder,
    model_path: str,
    table: KeyedTable,
    set_aside_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert the scores of each water sample into a ``POTABILITY_PREDICTIONS_SPEC`` table."""
    model = load_model(spark, model_path)

    def upsert_predictions(batch_df: DataFrame, _: int) -> None:
        array_columns = map(
            _vector_as_array, ("rawPrediction", "features_sc", "probability")
        )
        table.upsert(
            model.transform(batch_df).select("line_id", *array_columns, "prediction")
        )

    is_scorable = water.can_be_scored()
    with run.writer(
        _read_lines_with_metrics(spark, folder, is_scorable),
        [set_aside_path],
        table.location,
    ) as writer:
        return writer.foreachBatch(
            _make_quarantining_writer(is_scorable, upsert_predictions, set_aside_path)
        ).start()


def _read_lines_with_metrics(
    spark: SparkSession, folder: CsvFolder, is_scorable: Column
) -> DataFrame:
    metrics = F.count_if(is_scorable).alias("scored"), F.count_if(~is_scorable).alias(
        "set_aside"
    )
    return folder.read_stream(spark, origin=True).observe("lines", *metrics)


def _make_quarantining_writer(
    is_scorable: Column, write_predictions: BatchWriter, set_aside_path: str
) -> BatchWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(add_line_id(batch_df, "line_id")) as lines_df:
            write_predictions(lines_df.filter(is_scorable), batch_id)
            write_batch_once(lines_df.filter(~is_scorable), set_aside_path, batch_id)

    return process_batch


def _vector_as_array(vector: str) -> Column:
    return vector_to_array(F.col(vector)).alias(vector.lower())
