"""Streaming jobs that process crawl responses incrementally."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import or_empty
from clerkwork.operators.item_steps import ItemStep, is_accepted
from clerkwork.plans.crawl.articles import validate_and_clean, extract_raw_item
from clerkwork.plans.crawl.pages import filter_successful_fetches
from clerkwork.sources.journal import Journal
from clerkwork.sources.sinks import get_feed_write_options, read_feed
from clerkwork.sources.store import VersionedTable
from clerkwork.sources.tables import stream_table
from clerkwork.sources.workspace import resolve_output_folder
from clerkwork.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    run_foreach_batch,
)

_REQUEST_KEY_COLUMNS = ["spider", "url", "form_data"]
_ACCEPTED_REQUEST_SCHEMA = (
    "spider string, url string, form_data string, fetch_id bigint"
)


class RequestFilter:
    """Deduplicates requests across micro-batches against a journal and stores the accepted ones by batch.

    Seen requests live on shared storage rather than in streaming state, so no executor has to hold them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.seen = Journal(
            spark, f"{path}/seen", _ACCEPTED_REQUEST_SCHEMA, _REQUEST_KEY_COLUMNS
        )
        self.admitted = VersionedTable(
            spark, f"{path}/requests", _ACCEPTED_REQUEST_SCHEMA
        )

    def admit(self, fetches_df: DataFrame) -> None:
        """Append previously unseen requests. Duplicates within the batch are combined before the shuffle."""
        grouped_requests = fetches_df.withColumn(
            "form_data", or_empty("form_data")
        ).groupBy(*_REQUEST_KEY_COLUMNS)
        version = self.admitted.next_version()
        new_requests_df, _ = self.seen.compare(
            version, grouped_requests.agg(F.min("fetch_id").alias("fetch_id"))
        )
        self.admitted.write(version, self.seen.append(version, new_requests_df))


@job
def stream_article_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    extra_steps: Iterable[ItemStep] = (),
) -> DataFrame:
    """Extract, validate and clean article items from streamed responses, and append accepted items to a JSON feed."""
    fetches_df = filter_successful_fetches(
        stream_table(spark, data_dir, "crawl_pages", files_per_batch), "articles"
    )
    raw_df = fetches_df.select("fetch_id", "url", extract_raw_item()).select(
        "fetch_id", "url", "item.*"
    )
    items_df = (
        validate_and_clean(raw_df, extra_steps)
        .filter(is_accepted())
        .select("fetch_id", "url", "title", "last_updated")
    )
    output_path = resolve_output_folder(spark, out_dir, "stream_article_items")
    run_available_now(
        items_df.writeStream.format("json").options(
            path=f"{output_path}/feed", **get_feed_write_options("json")
        ),
        output_path,
    )
    return read_feed(spark, f"{output_path}/feed", "json", items_df.schema)


@job
def stream_request_dedupe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate requests over an entire crawl, across micro-batches and restarts."""
    fetches_df = stream_table(spark, data_dir, "crawl_pages", files_per_batch)
    output_path = resolve_output_folder(spark, out_dir, "stream_request_dedupe")
    request_filter = RequestFilter(spark, output_path)
    run_foreach_batch(
        fetches_df, output_path, lambda _, batch_df: request_filter.admit(batch_df)
    )
    return request_filter.admitted.read_all().drop("version")
