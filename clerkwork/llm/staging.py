"""Utilities for shuffle-heavy jobs that read their input multiple times."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clerkwork.sources.workspace import stage

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Stage ``df`` if its plan contains a shuffle, so that retried tasks read rows in the same order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return stage(df) if re.search(r"\bExchange ", plan) else df


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files as soon as their query ends instead of waiting for garbage collection.

    Use this for queries whose results are staged, since their shuffle files are never read again. The
    setting is session-wide, so it also affects concurrent queries on other threads.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
