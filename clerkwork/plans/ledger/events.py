"""Validation and processing rules for ledger events.

Events are ordered by time, then id, and duplicate events count once. An add requires a description
and an amount in plain decimal notation; a negative amount is an expense. A remove deletes all earlier
adds with the same ledger and transaction id. Amounts are exact decimals throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.functions.text import is_blank, null_if_empty
from clerkwork.operators.joins import lookup_join

AMOUNT_PATTERN = r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,2})?"
_PADDED_AMOUNT_PATTERN = (
    rf"\A\p{{IsWhite_Space}}*+({AMOUNT_PATTERN})\p{{IsWhite_Space}}*+\z"
)
AMOUNT_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(28,2)"

MEASURE_COLUMNS = ("balance", "income", "expense")
EVENT_ORDER = ["event_time", "event_id"]
TRANSACTION_KEY = ["txn_id", "ledger_id"]


def rejection_reason() -> Column:
    """Return the reason an add fails validation, or null for accepted adds and all other events."""
    reason = (
        F.when(is_blank("txn_text"), "blank_text")
        .when(is_blank("amount_text"), "blank_amount")
        .when(
            ~F.regexp_like("amount_text", F.lit(_PADDED_AMOUNT_PATTERN)), "bad_amount"
        )
    )
    return F.when(F.col("event_kind") == "add", reason)


def accepted_amount() -> Column:
    """Return the parsed amount of an accepted add, or null for any other event."""
    amount_text = null_if_empty(
        F.regexp_extract("amount_text", _PADDED_AMOUNT_PATTERN, 1)
    )
    return F.when(
        (F.col("event_kind") == "add") & ~is_blank("txn_text"),
        amount_text.cast(AMOUNT_TYPE),
    )


def get_rejected_adds(events: DataFrame) -> DataFrame:
    """Return the deduplicated rejected adds with their raw input and rejection ``reason``."""
    validated = events.select(
        "event_id",
        "ledger_id",
        "txn_text",
        "amount_text",
        rejection_reason().alias("reason"),
    )
    return validated.filter("reason is not null").distinct()


def get_accepted_adds(events: DataFrame) -> DataFrame:
    """Return accepted adds with their parsed ``amount``. Duplicates are not removed."""
    adds = events.filter("event_kind = 'add'").withColumn(
        "amount", prevent_filter_pushdown(accepted_amount())
    )
    return adds.filter("amount is not null").drop("event_kind", "amount_text")


def removes(events: DataFrame) -> DataFrame:
    """Return the transaction key and ordering columns of every remove event."""
    return events.filter("event_kind = 'remove'").select(*TRANSACTION_KEY, *EVENT_ORDER)


def mark_deleted(
    entries: DataFrame, events: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add a ``deleted`` flag, true if the entry precedes its transaction's latest remove in ``events``."""
    last_removes = (
        removes(events)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.max(F.struct(*EVENT_ORDER)).alias("last_remove"))
    )
    is_deleted = (F.struct(*EVENT_ORDER) < F.col("last_remove")).eqNullSafe(True)
    return (
        lookup_join(entries, last_removes, TRANSACTION_KEY, like=like)
        .withColumn("deleted", is_deleted)
        .drop("last_remove")
    )


def get_active_entries(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``ledger_id``, ``event_id`` and ``columns`` for each distinct accepted add that is not deleted."""
    adds = get_accepted_adds(events).select(
        *dict.fromkeys([*TRANSACTION_KEY, *EVENT_ORDER, *columns])
    )
    # Deduplicate after the join: if it shuffled, duplicates are already in the same partition.
    active_entries = (
        mark_deleted(adds, events, like=events)
        .filter("not deleted")
        .drop("deleted")
        .distinct()
    )
    return active_entries.select("ledger_id", "event_id", *columns)


def amount_measures(amount: Column) -> dict[str, Column]:
    """Return an amount's contribution to ``balance``, ``income`` and ``expense``. Null is treated as 0."""
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return dict(
        zip(
            MEASURE_COLUMNS,
            [
                F.coalesce(amount, zero),
                F.greatest(amount, zero),
                F.greatest(-amount, zero),
            ],
        )
    )


def total_aggregates() -> list[Column]:
    """Return aggregates over ``amount``: the ``entries`` count, ``balance``, ``income`` and ``expense``."""
    sums = [
        F.sum(value).cast(MONEY_TYPE).alias(name)
        for name, value in amount_measures(F.col("amount")).items()
    ]
    return [F.count("amount").alias("entries"), *sums]
