"""Shared fixtures for the corpus operator tests."""

import random

import pytest


@pytest.fixture(autouse=True)
def few_partitions(setting):
    """Use enough shuffle partitions to split every group while keeping the tests fast."""
    setting("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def draw():
    return random.Random(7)
