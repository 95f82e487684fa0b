"""Shared fixtures for the corpus operator tests."""

import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
