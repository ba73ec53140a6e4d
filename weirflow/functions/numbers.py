"""Numeric predicates and deterministic random values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 2**53


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, and false for null, NaN and positive or negative infinity."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    return number.isNotNull() & (F.abs(number) < math.inf)


def all_finite(values: Iterable[Column | str]) -> Column:
    """Return whether all values are finite. The result is never null."""
    return reduce(operator.and_, map(is_finite, values))


def is_multiple(value: Column | str, divisor: int) -> Column:
    """Return whether the value is a multiple of ``divisor``, including zero and negative multiples."""
    return F.pmod(value, F.lit(divisor)) == 0


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), independent of row order and partitioning."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )
