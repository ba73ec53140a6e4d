"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. Spark handles partitioning and shuffling; within each task, NumPy
processes a bounded subset of the rows. Nothing else in weirflow depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need weirflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
