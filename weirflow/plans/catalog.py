"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirflow.plans import (
    audits,
    categories,
    customers,
    enrichment,
    houses,
    ingest,
    orders,
    topics,
    water,
    windowed,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingest,
        categories,
        topics,
        orders,
        enrichment,
        audits,
        customers,
        windowed,
        houses,
        water,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
