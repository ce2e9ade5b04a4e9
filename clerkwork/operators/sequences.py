"""Operators over grouped values: gap detection, two-sum checks and subset support counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.operators.ordering import with_lag
from clerkwork.operators.skew import get_shuffle_parallelism

_BLOCK_BITS = 10


def find_first_gap(
    df: DataFrame, group_col: str, value_col: str, tiebreak: str
) -> DataFrame:
    """Find the first gap in each group's sorted integers, treated as an arithmetic sequence.

    ``step`` is the most frequent difference between consecutive values; ties go to the earliest.
    ``missing`` is the expected value at the first deviation from ``step``, and ``irregular`` counts the
    deviations. Single-row groups are omitted. ``tiebreak`` orders rows with equal values.
    """
    lagged = with_lag(
        df.select(group_col, value_col, tiebreak),
        [group_col],
        [value_col, tiebreak],
        value_col,
        "_left",
    )
    differences = (
        lagged.filter("_left is not null")
        .groupBy(
            group_col,
            (F.col(value_col).cast("bigint") - F.col("_left")).alias("difference"),
        )
        .agg(F.count("*").alias("pairs"), F.min("_left").alias("first_left"))
    )
    # k distinct differences need a range of k*k/2, so 32-bit values keep each window partition under 100,000 rows.
    frequency_window = Window.partitionBy(group_col).orderBy(
        F.desc("pairs"), "first_left", "difference"
    )
    is_irregular = F.col("difference") != F.col("step")
    return (
        differences.withColumn("step", F.first("difference").over(frequency_window))
        .groupBy(group_col, "step")
        .agg(
            (F.min(F.when(is_irregular, F.col("first_left"))) + F.col("step")).alias(
                "missing"
            ),
            F.sum(F.when(is_irregular, F.col("pairs")).otherwise(0)).alias("irregular"),
        )
    )


def has_pair_summing_to(
    df: DataFrame, group_col: str, value_col: str, targets: Sequence[int]
) -> DataFrame:
    """For each group and ``target``, flag whether two distinct values sum to the target (``has_pair``).

    Null values only keep their group in the output; an all-null group matches only a target of 0.
    A value and its complement share the key ``least(value, target - value)``, so no self-join is needed.
    """
    value = F.col(value_col)
    return (
        df.select(group_col, value_col, F.explode(F.lit(list(targets))).alias("target"))
        .groupBy(group_col, "target", F.least(value, F.col("target") - value))
        .agg((F.min(value) < F.max(value)).alias("both"))
        .groupBy(group_col, "target")
        .agg(F.coalesce(F.bool_or("both"), F.col("target") == 0).alias("has_pair"))
    )


def compute_subset_support(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return every sorted subset of any basket with its ``support``, the number of baskets that contain it.

    Identical baskets are counted first and expanded once. Subsets are encoded as bitmasks over the basket.
    The masks of a large basket are repartitioned in blocks so that no task expands a whole power set.
    """
    basket_counts = baskets.groupBy(
        F.sort_array(F.array_distinct(items_col)).alias(items_col)
    ).count()
    block_bits = F.least(F.size(items_col), F.lit(_BLOCK_BITS))

    def explode_masks(num_bits: Column) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.pow(F.lit(2), num_bits).cast("bigint") - 1)
        )

    mask = F.shiftleft("block", _BLOCK_BITS) + F.col("offset")
    return (
        basket_counts.withColumn("block", explode_masks(F.size(items_col) - block_bits))
        .repartition(get_shuffle_parallelism(baskets.sparkSession), items_col, "block")
        .withColumn("offset", explode_masks(block_bits))
        .groupBy(
            F.filter(items_col, lambda _, index: F.getbit(mask, index) == 1).alias(
                items_col
            )
        )
        .agg(F.sum("count").alias("support"))
    )
