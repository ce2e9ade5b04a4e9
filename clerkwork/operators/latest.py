"""Deduplicate rows, keeping the latest for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order_cols``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each input
    partition shuffles one row per key, regardless of the number of duplicates.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )
