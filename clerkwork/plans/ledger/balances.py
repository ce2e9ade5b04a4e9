"""Ledger entries, totals and running balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.ordering import with_row_number, with_running_sums
from clerkwork.plans.ledger.events import (
    EVENT_ORDER,
    MONEY_TYPE,
    MEASURE_COLUMNS,
    TRANSACTION_KEY,
    get_accepted_adds,
    get_rejected_adds,
    get_active_entries,
    removes,
    amount_measures,
    total_aggregates,
)
from clerkwork.sources.sinks import save_table, run_concurrently
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder


def format_entries_for_display(events: DataFrame) -> DataFrame:
    """Return active entries numbered per ledger in event order, with a sign and style. Zero gets a plus sign."""
    entries = get_active_entries(events, "event_time", "txn_id", "txn_text", "amount")
    amount = F.col("amount").cast(MONEY_TYPE)
    return with_row_number(
        entries, ["ledger_id"], EVENT_ORDER, "entry_no", like=events
    ).select(
        "event_id",
        "ledger_id",
        "entry_no",
        "txn_id",
        "txn_text",
        amount.alias("amount"),
        F.when(amount < 0, "-").otherwise("+").alias("sign"),
        F.when(amount < 0, "minus").otherwise("plus").alias("style"),
        F.abs(amount).alias("abs_amount"),
    )


def totals(events: DataFrame) -> DataFrame:
    """Return numeric and formatted totals for every ledger with at least one event."""
    entries = get_active_entries(events, "amount").unionByName(
        events.select("ledger_id"), allowMissingColumns=True
    )
    display_columns = {
        f"{name}_text": F.concat(F.lit("$"), F.col(name).cast("string"))
        for name in MEASURE_COLUMNS
    }
    return (
        entries.groupBy("ledger_id")
        .agg(*total_aggregates())
        .withColumns(display_columns)
    )


def compute_balance_deltas(events: DataFrame) -> DataFrame:
    """Compute the ``income`` and ``expense`` deltas for each accepted add and each remove.

    Remove events split a transaction's history into segments. Each remove closes a segment and
    reverses exactly the adds in that segment.
    """
    postings = (
        get_accepted_adds(events)
        .unionByName(removes(events), allowMissingColumns=True)
        .groupBy(*TRANSACTION_KEY, *EVENT_ORDER)
        .agg(F.max("amount").alias("amount"))
        .withColumns(
            {
                **amount_measures(F.col("amount")),
                "is_remove": F.isnull("amount").cast("int"),
            }
        )
        .drop("amount", "balance")
    )
    reversals = (
        with_running_sums(
            postings,
            TRANSACTION_KEY,
            EVENT_ORDER,
            {"removes": F.col("is_remove")},
            like=events,
        )
        .groupBy(*TRANSACTION_KEY, F.expr("removes - is_remove as spell"))
        .agg(
            *[
                F.max(F.when(F.col("is_remove") == 1, F.col(name))).alias(name)
                for name in EVENT_ORDER
            ],
            *[(-F.sum(name)).alias(name) for name in ("income", "expense")],
        )
        .filter("event_id is not null")
    )
    deltas = postings.filter("is_remove = 0").unionByName(
        reversals, allowMissingColumns=True
    )
    return deltas.select("ledger_id", *EVENT_ORDER, "income", "expense")


def compute_running_totals(events: DataFrame) -> DataFrame:
    """Compute each ledger's running balance, income and expense after each accepted add and each remove."""
    sum_columns = {"earned": F.col("income"), "spent": F.col("expense")}
    income, expense = (F.col(name).cast(MONEY_TYPE) for name in sum_columns)
    return with_running_sums(
        compute_balance_deltas(events),
        ["ledger_id"],
        EVENT_ORDER,
        sum_columns,
        like=events,
    ).select(
        "event_id",
        "ledger_id",
        "event_time",
        (income - expense).cast(MONEY_TYPE).alias("balance"),
        income.alias("income"),
        expense.alias("expense"),
    )


@job
def ledger_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all ledger events, save the active entries and quarantine the rejected adds."""
    events = read_table(spark, data_dir, "ledger_events")
    output_path = resolve_output_folder(spark, out_dir, "ledger_replay")
    entries, _ = run_concurrently(
        spark,
        lambda: save_table(
            format_entries_for_display(events), f"{output_path}/entries"
        ),
        lambda: save_table(get_rejected_adds(events), f"{output_path}/quarantine"),
    )
    return entries


@job
def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger's balance, income and expense, as numbers and as formatted strings."""
    return totals(read_table(spark, data_dir, "ledger_events"))


@job
def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the add events that fail validation, with the rejection reason."""
    return get_rejected_adds(read_table(spark, data_dir, "ledger_events"))


@job
def ledger_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger's running balance, income and expense after each add or remove."""
    return compute_running_totals(read_table(spark, data_dir, "ledger_events"))
