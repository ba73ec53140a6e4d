"""Commands that run plans against a directory of captured tables."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from weirflow.cli.arguments import REPORT_OPTIONS, CommandGroup, required
from weirflow.plans.catalog import PLANS

group = CommandGroup("plans", "run a job over a folder of captured tables")


@group.command({})
def describe(spark: SparkSession, args: Namespace) -> None:
    """List the available plans with a summary of each."""
    for name, plan in PLANS.items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


@group.command(
    required("--name", "the plan", choices=PLANS, metavar="PLAN")
    | required("--data", "the folder of tables")
    | REPORT_OPTIONS
)
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a plan by name."""
    return PLANS[args.name](spark, args.data)
