"""Ordered steps that validate and clean scraped items, in both batch and streaming jobs.

Each item has an ``outcome``, initially ``kept``; the first step that rejects the item sets it to the
rejection reason. No step drops rows, so a job can write accepted and rejected items to different sinks.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import or_empty

KEPT = "kept"


@dataclass(frozen=True)
class ItemStep:
    """A transformation applied to the items. Lower priorities run first."""

    priority: int
    apply: Callable[[DataFrame], DataFrame]


def run_steps(items: DataFrame, steps: Iterable[ItemStep]) -> DataFrame:
    """Apply all steps in priority order and return the items with their ``outcome``."""
    items = items.withColumn("outcome", F.lit(KEPT))
    for step in sorted(steps, key=lambda step: step.priority):
        items = items.transform(step.apply)
    return items


def is_accepted() -> Column:
    """Return a condition that is true if no step has rejected the item."""
    return F.col("outcome") == KEPT


def reject(items: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``outcome`` to ``reason`` for items that meet the condition and are not already rejected."""
    return items.withColumn(
        "outcome", F.when(is_accepted() & condition, reason).otherwise(F.col("outcome"))
    )


def require_fields(*fields: str) -> Callable[[DataFrame], DataFrame]:
    """Return a step that rejects items as ``missing_field`` if any of the fields is null or empty."""
    return lambda items: reject(
        items, F.array_contains(F.array(*map(or_empty, fields)), ""), "missing_field"
    )
