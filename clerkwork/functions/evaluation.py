"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that downstream filters reuse its result instead of recomputing it.

    Spark otherwise inlines the column's expression into every filter that it pushes down.
    """
    return F.stack(F.lit(1), value)
