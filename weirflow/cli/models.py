"""Commands for model training and scoring."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.cli.arguments import (
    CSV_OPTIONS,
    OUTPUT_OPTION,
    REPORT_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTION,
    CommandGroup,
    csv_folder_from_args,
    keyed_table,
    optional,
    required,
    stream_run_from_args,
    schema_from_args,
    schema_option,
    boolean_flag,
)
from weirflow.jobs import scoring, training
from weirflow.ml import houses
from weirflow.schemas import HOUSE_SCHEMA, WATER_SCHEMA
from weirflow.sources.csv_folder import CsvFolder, add_line_id

group = CommandGroup(
    "models", "train the price and potability models, and score files with them"
)

_PRICE_MODELS = {spec.name: spec for spec in houses.ALL_MODELS}

_QUARANTINE_OPTION = required(
    "--set-aside", "a folder for the rows that cannot be used"
)
_TRAINING_OPTIONS = (
    required("--input", "the rows to learn from")
    | optional(
        "--format",
        "Parquet with a row_id, or CSV with a header",
        choices=("parquet", "csv"),
        default="parquet",
    )
    | _QUARANTINE_OPTION
)
_MODELS_DIR_OPTION = required(
    "--models", "the folder in which each model is saved under its name"
)
_MODEL_PATH_OPTION = required("--model", "the model's folder")


@group.command(
    _TRAINING_OPTIONS
    | _MODELS_DIR_OPTION
    | optional("--name", "the model", choices=_PRICE_MODELS, default="model_2")
    | optional(
        "--features",
        "numeric columns to learn from, instead of the model's own",
        nargs="+",
    )
    | optional("--target", "the column to predict", default="price")
    | REPORT_OPTIONS
)
def train_price(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and save a house price model, then report its coefficients or tuning results."""
    spec = replace(_PRICE_MODELS[args.name], target=args.target)
    if args.features:
        spec = replace(
            spec, numeric=tuple(args.features), required=tuple(args.features)
        )
    trained_model = training.train_price_model(
        _read_training_data(spark, args, HOUSE_SCHEMA),
        spec,
        args.models,
        args.set_aside,
    )
    rmse = trained_model.report_rmse()
    return (
        trained_model.search.report(spark, rmse)
        if trained_model.search
        else trained_model.coefficients()
    )


@group.command(_TRAINING_OPTIONS | _MODELS_DIR_OPTION | REPORT_OPTIONS)
def compare_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save all five house price models, then report which has the lowest test error."""
    return training.compare_price_models(
        _read_training_data(spark, args, HOUSE_SCHEMA), args.models, args.set_aside
    )


@group.command(
    _TRAINING_OPTIONS
    | _MODEL_PATH_OPTION
    | boolean_flag("--tune", "search twelve settings for the best first")
    | boolean_flag(
        "--median-fill",
        "fill gaps with the medians of the training rows instead of fixed values",
    )
    | REPORT_OPTIONS
)
def train_potability(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and save the potability model, then report its metrics or tuning results."""
    samples_df = _read_training_data(spark, args, WATER_SCHEMA)
    trained_model = training.train_potability_model(
        samples_df, args.model, args.set_aside, args.tune, args.median_fill
    )
    return (
        trained_model.search.report(spark, trained_model.report_auc())
        if trained_model.search
        else trained_model.evaluation()
    )


@group.command(
    CSV_OPTIONS
    | schema_option("houses")
    | _MODEL_PATH_OPTION
    | OUTPUT_OPTION
    | _QUARANTINE_OPTION
    | STREAM_OPTIONS
)
def price_houses(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Predict house prices from CSV files as they arrive."""
    source = csv_folder_from_args(args, schema_from_args(spark, args))
    return scoring.price_houses(
        spark,
        source,
        args.model,
        args.output,
        args.set_aside,
        stream_run_from_args(args),
    )


@group.command(
    CSV_OPTIONS
    | schema_option("water")
    | _MODEL_PATH_OPTION
    | TABLE_OPTION
    | _QUARANTINE_OPTION
    | STREAM_OPTIONS
)
def score_water(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score water samples from CSV files as they arrive and upsert the predictions into a keyed table."""
    source = csv_folder_from_args(args, schema_from_args(spark, args))
    table = keyed_table(spark, args.table, scoring.POTABILITY_PREDICTIONS_SPEC)
    return scoring.score_water(
        spark, source, args.model, table, args.set_aside, stream_run_from_args(args)
    )


def _read_training_data(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    return add_line_id(CsvFolder(args.input, schema).read(spark, origin=True), "row_id")
