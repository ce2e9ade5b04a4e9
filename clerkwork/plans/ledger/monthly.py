"""Incremental ledger merges across runs, with monthly statements of the changes.

Months are never finalized: a late-arriving event restates its own month and all later ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.ledger.books import LedgerStore
from clerkwork.plans.ledger.events import (
    EVENT_ORDER,
    MONEY_TYPE,
    TRANSACTION_KEY,
    removes,
)
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder

_CHANGES_SCHEMA = f"inserted bigint, deleted bigint, net {MONEY_TYPE}"


def open_monthly_store(spark: SparkSession, path: str) -> LedgerStore:
    """Open the store of ledger entries and their monthly insert and delete aggregates."""
    return LedgerStore(
        spark,
        path,
        "months",
        "ledger_id bigint, month date",
        _CHANGES_SCHEMA,
        monthly_changes,
    )


def monthly_changes(postings: DataFrame) -> DataFrame:
    """Compute ``inserted`` and ``deleted`` entry counts and the ``net`` amount per ledger and month with postings.

    An entry is deleted in the first month whose latest remove comes after it. This allows all months
    to be computed in a single pass, using one remove per transaction and month.
    """
    sort_key = F.struct(*EVENT_ORDER)
    last_removes = (
        removes(postings)
        .groupBy(*TRANSACTION_KEY, _truncate_to_month(F.col("event_time")))
        .agg(F.max(sort_key).alias("last"))
    )
    removes_by_transaction = last_removes.groupBy(*TRANSACTION_KEY).agg(
        F.collect_list("last").alias("removes")
    )
    adds = postings.filter("amount is not null").select(
        *TRANSACTION_KEY, *EVENT_ORDER, "amount"
    )
    next_remove = F.array_min(F.filter("removes", lambda remove: remove > sort_key))
    entries = lookup_join(adds, removes_by_transaction, TRANSACTION_KEY).select(
        *adds.columns,
        _truncate_to_month(F.col("event_time")).alias("added"),
        _truncate_to_month(next_remove["event_time"]).alias("gone"),
    )
    changes = entries.distinct().selectExpr(
        "ledger_id",
        "stack(2, added, 1, 0, amount, gone, 0, 1, -amount) as (month, inserted, deleted, net)",
    )
    active_months = postings.select(
        "ledger_id", _truncate_to_month(F.col("event_time")).alias("month")
    )
    return (
        changes.filter("month is not null")
        .unionByName(active_months, allowMissingColumns=True)
        .groupBy("ledger_id", "month")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) as {name}")
                for name in ("inserted", "deleted", "net")
            ]
        )
    )


def build_monthly_statement(changes: DataFrame) -> DataFrame:
    """Add each ledger's month-end ``entries`` count and ``balance`` to the monthly changes."""
    # Window partitions stay small: each ledger has one row per month, regardless of event volume.
    running_window = Window.partitionBy("ledger_id").orderBy("month")
    closing_totals = {
        "entries": F.expr("sum(inserted - deleted)").over(running_window),
        "balance": F.sum("net").over(running_window).cast(MONEY_TYPE),
    }
    return changes.withColumns(closing_totals).drop("net")


@job
def ledger_monthly_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    through: date | str | None = None,
) -> DataFrame:
    """Merge each month's adds and removes into the entries stored in ``out_dir``, and report the changes.

    Each run applies only new events, up to and including the month containing ``through``, if given.
    The input may be the full history or an incremental batch; the result matches a full recompute.
    """
    events = read_table(spark, data_dir, "ledger_events")
    if through is not None:
        events = events.filter(
            _truncate_to_month(F.col("event_time")) <= date.fromisoformat(str(through))
        )
    store = open_monthly_store(
        spark, resolve_output_folder(spark, out_dir, "ledger_monthly_merge")
    )
    store.post(events)
    return build_monthly_statement(store.table.current())


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")
