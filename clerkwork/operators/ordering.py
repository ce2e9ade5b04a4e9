"""Skew-aware window functions: row numbers, running sums and lag over groups of any size.

A plain window sends a whole group to one task. Here a hot group is range-partitioned into buckets at
sampled boundaries. The window runs within each bucket, and a small table with one row per bucket
supplies the carry-over from preceding buckets. If no group is hot, a plain window is used.

``order_cols`` must uniquely identify a row within its group. ``like`` is a cheaper DataFrame with about
the same ``group_cols`` and ``order_cols`` values, to be sampled when ``df`` is expensive to compute twice.
The boundaries affect only how balanced the buckets are, not the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.operators.skew import (
    MIN_WINDOW_BYTES,
    SPLITS_PER_TASK,
    HotKeys,
    join_hot_key_metadata,
    find_hot_keys,
    meets_size_threshold,
    get_shuffle_parallelism,
)
from clerkwork.sources.workspace import materialize

_SAMPLES_PER_BUCKET = 32


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, as a bigint."""
    return with_running_sums(df, group_cols, order_cols, {output_col: F.lit(1)}, like)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add an inclusive running sum per group for each named expression in ``sums``. Values must be non-null."""
    bucketed = _bucket_hot_groups(df, group_cols, order_cols, like)
    partition_cols = [*group_cols] if bucketed is None else [*group_cols, "_slice"]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.sum(value).over(running_window) for name, value in sums.items()
    }
    if bucketed is None:
        return df.withColumns(local_sums)

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in sums}
    offsets = (
        bucketed.filter("_slice is not null")
        .groupBy(*partition_cols)
        .agg(*[F.sum(value).alias(offset_cols[name]) for name, value in sums.items()])
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in offset_cols.values()}
        )
    )
    summed = bucketed.withColumns(local_sums)
    running_sums = {
        name: (F.col(name) + F.coalesce(offset_cols[name], F.lit(0))).cast(
            summed.schema[name].dataType
        )
        for name in sums
    }
    return (
        join_hot_key_metadata(summed, offsets, partition_cols)
        .withColumns(running_sums)
        .drop("_slice", *offset_cols.values())
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the previous row's ``value_col``, or null on a group's first row. Values must be non-null."""
    bucketed = _bucket_hot_groups(df, group_cols, order_cols, like)
    partition_cols = [*group_cols] if bucketed is None else [*group_cols, "_slice"]
    local_lag = F.lag(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    if bucketed is None:
        return df.withColumn(output_col, local_lag)

    previous_bucket_values = (
        bucketed.filter("_slice is not null")
        .groupBy(*partition_cols)
        .agg(F.max_by(value_col, F.struct(*order_cols)).alias("_carried"))
        .withColumn(
            "_carried",
            F.lag("_carried").over(Window.partitionBy(*group_cols).orderBy("_slice")),
        )
    )
    joined = join_hot_key_metadata(
        bucketed.withColumn(output_col, local_lag),
        previous_bucket_values,
        partition_cols,
    )
    return joined.withColumn(output_col, F.coalesce(output_col, "_carried")).drop(
        "_slice", "_carried"
    )


def _bucket_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    like: DataFrame | None,
) -> DataFrame | None:
    """Add ``_slice``, the range bucket index in hot groups and null elsewhere. Return None if no group is hot."""
    if not meets_size_threshold(MIN_WINDOW_BYTES, df):
        return None
    sort_key = f"struct({', '.join(order_cols)})"
    key_source = (df if like is None else like).selectExpr(
        *group_cols, f"{sort_key} as _place"
    )
    hot_keys = find_hot_keys(key_source, group_cols)
    if hot_keys is None:
        return None

    # Binary search for the number of boundaries at or before the row, one bit at a time.
    bucketed = join_hot_key_metadata(
        df, _boundaries(key_source, group_cols, hot_keys), group_cols
    )
    max_buckets = SPLITS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    for bit in reversed(range(max_buckets.bit_length())):
        candidate_bucket = f"_slice + {1 << bit}"
        reaches_boundary = f"get(_boundaries, {candidate_bucket} - 1) <= {sort_key}"
        bucketed = bucketed.withColumn(
            "_slice", F.expr(f"if({reaches_boundary}, {candidate_bucket}, _slice)")
        )
    return materialize(bucketed.drop("_boundaries"))


def _boundaries(
    key_source: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Sample the lower bounds of each hot group's buckets: a few per task in total, regardless of data size.

    They are collected to the driver, so that bucketing is identical across recomputations and retries.
    """
    fraction = min(1.0, _SAMPLES_PER_BUCKET / hot_keys.part_size)
    sample = join_hot_key_metadata(
        key_source.sample(fraction, seed=3), hot_keys.table, group_cols, "semi"
    )
    boundaries = (
        sample.withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy("_place")),
        )
        .filter(f"_rank % {max(1, round(hot_keys.part_size * fraction))} = 0")
        .groupBy(*group_cols)
        .agg(
            F.expr("sort_array(collect_list(_place)) as _boundaries"),
            F.expr("0 as _slice"),
        )
    )
    return key_source.sparkSession.createDataFrame(
        boundaries.toArrow(), boundaries.schema
    )
