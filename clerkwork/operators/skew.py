"""Detect hot keys that cause data skew.

A key is hot when its load exceeds the average load per task. There can never be more hot keys than
tasks, so the list is safe to collect and broadcast. The list is estimated from a sample and affects
only partitioning, never a job's results. It is therefore cached per table and key, and recomputed
only if the table's size changes.

Three session settings control when detection is worth the extra pass:

``spark.clerkwork.skew.minWindowBytes``, ``spark.clerkwork.skew.minJoinBytes``
    Windows and joins over files smaller than this skip detection. Defaults 4 MiB and 64 MiB.
``spark.clerkwork.skew.minHotRows``
    A key with no more rows than this is never hot. Default 50,000.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WINDOW_BYTES = "spark.clerkwork.skew.minWindowBytes"
MIN_JOIN_BYTES = "spark.clerkwork.skew.minJoinBytes"
MIN_HOT_ROWS = "spark.clerkwork.skew.minHotRows"
_DEFAULTS = {MIN_WINDOW_BYTES: 4 << 20, MIN_JOIN_BYTES: 64 << 20, MIN_HOT_ROWS: 50_000}

# Splits are hash-partitioned, so keep them smaller than the average task load to even out collisions.
SPLITS_PER_TASK = 8
_SAMPLES_PER_HOT_KEY = 500
_HOT_KEY_CACHE_SIZE = 256


@dataclass(frozen=True)
class HotKeys:
    """Hot keys with estimated row counts per join side (``_rows``, ``_partners``) and the target load per split."""

    table: DataFrame
    part_size: float

    def as_partners(self) -> "HotKeys":
        """Swap the row counts, for a join with the analyzed DataFrame on the right side."""
        swapped = self.table.withColumns(
            {"_rows": F.col("_partners"), "_partners": F.col("_rows")}
        )
        return HotKeys(swapped, self.part_size)


_hot_key_cache: dict[tuple, HotKeys | None] = {}


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def meets_size_threshold(conf_key: str, rows: DataFrame) -> bool:
    """Return whether any source table of ``rows`` meets the size set by ``conf_key``. Does not trigger a Spark job."""
    min_bytes = _get_int_conf(rows.sparkSession, conf_key)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return any(
        _size_in_bytes(leaves.apply(index)) >= min_bytes
        for index in range(leaves.size())
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for materialized data. Does not trigger a Spark job."""
    return _size_in_bytes(rows._jdf.queryExecution().optimizedPlan())


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the auto-broadcast join threshold. Does not trigger a Spark job."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def plan_contains_join(rows: DataFrame) -> bool:
    """Return whether the analyzed plan of ``rows`` contains a join. Does not trigger a Spark job."""
    return bool(
        re.search(
            r"(?m)^[ :+-]*Join ", rows._jdf.queryExecution().analyzed().toString()
        )
    )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], other: DataFrame | None = None
) -> HotKeys | None:
    """Return the hot keys of ``rows``, if any. If ``other`` is given, a key's load is the size of its join."""
    spark = rows.sparkSession
    sides = [side.select(*key) for side in (rows, other) if side is not None]
    fingerprints = [(side.semanticHash(), estimate_size_bytes(side)) for side in sides]
    cache_key = (
        spark,
        _get_int_conf(spark, MIN_HOT_ROWS),
        get_shuffle_parallelism(spark),
        *key,
        *fingerprints,
    )
    try:
        return _hot_key_cache[cache_key]
    except KeyError:
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
    return _hot_key_cache.setdefault(cache_key, _search(*sides))


def join_hot_key_metadata(
    rows: DataFrame, metadata: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Attach hot key or split ``metadata`` with a null-safe broadcast join. The task count bounds its size."""
    aliases = {name: f"_hot_{name}" for name in key}
    join_condition = F.expr(
        " and ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(
        F.broadcast(metadata.withColumnsRenamed(aliases)), join_condition, how
    ).drop(*aliases.values())


def _search(keys: DataFrame, partner_keys: DataFrame | None = None) -> HotKeys | None:
    spark, key = keys.sparkSession, keys.columns
    min_hot_rows = _get_int_conf(spark, MIN_HOT_ROWS)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)

    sample = keys.selectExpr("*", "true as _own").sample(fraction, seed=1)
    if partner_keys is not None:
        sample = sample.union(
            partner_keys.selectExpr("*", "false").sample(fraction, seed=2)
        )
    # A single sampled row says nothing about key frequency, so each key's first row is not scaled up.
    estimate_template = (
        "greatest((count_if({side}) - 1) / {fraction}D + 1, 1) as {name}"
    )
    key_counts = sample.groupBy(*key).agg(
        F.expr(estimate_template.format(side="_own", fraction=fraction, name="_rows")),
        F.expr(
            estimate_template.format(
                side="not _own", fraction=fraction, name="_partners"
            )
        ),
        F.expr(f"count(*) / {fraction}D as _read"),
    )
    load_expr = "greatest(_rows * _partners, _read)"
    threshold = key_counts.selectExpr(
        f"greatest(sum({load_expr}) / {get_shuffle_parallelism(spark)}, {min_hot_rows})"
    ).scalar()
    hot_keys = (
        key_counts.withColumn("_share", threshold)
        .filter(f"{load_expr} > _share")
        .drop("_read")
    )
    arrow_table = hot_keys.toArrow()
    if not arrow_table.num_rows:
        return None
    part_size = arrow_table["_share"][0].as_py() / SPLITS_PER_TASK
    return HotKeys(
        spark.createDataFrame(arrow_table, hot_keys.schema).drop("_share"), part_size
    )


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _size_in_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
