"""Skew-aware equi-joins that stay balanced when a few keys hold most rows.

They return exactly what ``left.join(right, on, how)`` returns, and fall back to that plain join when the
input is small, when Spark will broadcast the right side, or when no key is hot. Otherwise only the
hot keys are salted. The salt is a hash of the row, so it is deterministic across task retries; exact
duplicate rows share a salt, and Spark's adaptive skew join splits those. Since the hash reads
every column, drop the unneeded ones first.

Hot key detection never recomputes an upstream join. ``like`` is a base table with about the same key
distribution as ``left``, to be scanned in its place. Without one, a side that comes from a join is
staged, and both the detection and this join read the staged rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.skew import (
    MIN_JOIN_BYTES,
    HotKeys,
    join_hot_key_metadata,
    plan_contains_join,
    find_hot_keys,
    can_broadcast,
    meets_size_threshold,
)
from clerkwork.sources.workspace import stage


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join to a right side with few rows per key, with an optional join ``hint``. ``how`` is inner, left, semi or anti."""
    _validate_join_type(how, ("inner", "left", "semi", "anti"))
    hot_keys = None
    if meets_size_threshold(MIN_JOIN_BYTES, left) and not can_broadcast(right):
        left, key_source = _prepare_skew_detection(left, like)
        hot_keys = find_hot_keys(key_source, on)
    return _join(left, right, on, how, hot_keys, hint)


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Join where a key may repeat on either side or on both (many-to-many). ``how`` is inner or left."""
    _validate_join_type(how, ("inner", "left"))
    hot_keys = None
    if any(
        meets_size_threshold(MIN_JOIN_BYTES, side) for side in (left, right)
    ) and not can_broadcast(right):
        (left, left_key_source), (right, right_key_source) = _prepare_skew_detection(
            left, like
        ), _prepare_skew_detection(right, right_like)
        hot_keys = find_hot_keys(left_key_source, on, right_key_source)
    return _join(left, right, on, how, hot_keys)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_keys: HotKeys | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on both sides of a join, and return both sides with the join keys.

    Each hot key is split over a two-dimensional salt grid. A left row hashes to one ``_band`` and is
    replicated to every ``_lane``; a right row hashes to one ``_lane`` and is replicated to every
    ``_band``. Each grid cell is joined independently.
    """
    if hot_keys is None:
        return left, right, list(on)
    # Keep grid cells as square as possible to minimise replication.
    num_cells_expr = f"(_rows * _partners / {hot_keys.part_size}D)"
    num_right_salts_expr = f"greatest(floor(least(sqrt({num_cells_expr} * _partners / _rows), {num_cells_expr}, _partners)), 1)"
    salt_counts = hot_keys.table.selectExpr(
        *on,
        f"ceil({num_cells_expr} / {num_right_salts_expr}) as _bands",
        f"{num_right_salts_expr} as _lanes",
    )
    salted_left = join_hot_key_metadata(left, salt_counts, on).select(
        *left.columns,
        "_lanes",
        _assign_salt(left, "_bands").alias("_band"),
        _explode_salts("_lanes").alias("_lane"),
    )
    salted_right = join_hot_key_metadata(right, salt_counts, on).select(
        *right.columns,
        _explode_salts("_bands").alias("_band"),
        _assign_salt(right, "_lanes").alias("_lane"),
    )
    return salted_left, salted_right, [*on, "_band", "_lane"]


def flag_members(
    rows: DataFrame,
    value: Column,
    members: DataFrame,
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the flag ``name``: whether ``value`` is in the single column of ``members``. Never null."""
    member_lookup = members.selectExpr(
        f"`{members.columns[0]}` as _member", f"true as {name}"
    ).distinct()
    key_source = (rows if like is None else like).select(value.alias("_member"))
    flagged = lookup_join(
        rows.withColumn("_member", value), member_lookup, ["_member"], like=key_source
    )
    return flagged.withColumn(name, F.isnotnull(name)).drop("_member")


def _prepare_skew_detection(
    rows: DataFrame, like: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the join input and a DataFrame that can be scanned for its hot keys without running a join."""
    if like is not None and not plan_contains_join(like):
        return rows, like
    rows = stage(rows) if plan_contains_join(rows) else rows
    return rows, rows


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: HotKeys | None,
    hint: str | None = None,
) -> DataFrame:
    left, right, join_keys = salt_hot_keys(left, right, on, hot_keys)
    right = right.hint(hint) if hint else right
    if hot_keys is None:
        return left.join(right, join_keys, how)
    joined = left.join(right.withColumn("_matched", F.lit(True)), join_keys, how)
    if how == "left":
        # A non-null key with several right-side salts has matches, so an empty salt bucket must not emit an unmatched row.
        has_null_key = " or ".join(f"`{name}` is null" for name in on)
        joined = joined.filter(
            f"_matched or coalesce(_lanes, 1) = 1 or (_lane = 0 and ({has_null_key}))"
        )
    return joined.drop("_band", "_lane", "_lanes", "_matched")


def _assign_salt(rows: DataFrame, salt_count_col: str) -> Column:
    all_columns = ", ".join(f"`{name}`" for name in rows.columns)
    return F.expr(
        f"if({salt_count_col} > 1, pmod(xxhash64({all_columns}), {salt_count_col}), 0)"
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.expr(
        f"explode(if({salt_count_col} > 1, sequence(0, {salt_count_col} - 1), array(0)))"
    )


def _validate_join_type(how: str, allowed: Sequence[str]) -> None:
    if how not in allowed:
        raise ValueError(f"This join is one of {', '.join(allowed)}, not {how!r}.")
