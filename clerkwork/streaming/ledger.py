"""Incremental ledger totals from add and remove events, which may arrive out of order or arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.catalog import job
from clerkwork.plans.ledger.books import LedgerStore, get_active_postings
from clerkwork.plans.ledger.events import MONEY_TYPE, total_aggregates
from clerkwork.sources.tables import stream_table
from clerkwork.sources.workspace import resolve_output_folder
from clerkwork.streaming.runner import FILES_PER_BATCH, run_foreach_batch

_TOTALS_SCHEMA = (
    f"entries bigint, balance {MONEY_TYPE}, income {MONEY_TYPE}, expense {MONEY_TYPE}"
)


@job
def stream_ledger_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each ledger's balance, income and expense from add and remove events."""
    output_path = resolve_output_folder(spark, out_dir, "stream_ledger_totals")
    store = LedgerStore(
        spark,
        output_path,
        "totals",
        "ledger_id bigint",
        _TOTALS_SCHEMA,
        _aggregate_totals,
    )
    events_df = stream_table(spark, data_dir, "ledger_events", files_per_batch)
    run_foreach_batch(events_df, output_path, lambda _, batch_df: store.post(batch_df))
    return store.table.current()


def _aggregate_totals(postings: DataFrame) -> DataFrame:
    """Aggregate only the given postings into per-ledger totals, including ledgers with no active postings."""
    with_empty_ledgers_df = get_active_postings(postings).unionByName(
        postings.select("ledger_id"), allowMissingColumns=True
    )
    return with_empty_ledgers_df.groupBy("ledger_id").agg(*total_aggregates())
