"""Fixtures of the text preparation tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def spread(spark):
    """Keep small shuffles in many partitions, as large ones are, so that rows which must meet do so by their keys alone."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)
