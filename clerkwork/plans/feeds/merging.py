"""Merge article feeds of any format into one stored table with the latest version of each article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_iso_timestamp, parse_long_form_timestamp
from clerkwork.functions.evaluation import let
from clerkwork.operators.item_steps import (
    ItemStep,
    is_accepted,
    reject,
    require_fields,
    run_steps,
)
from clerkwork.plans.crawl.articles import extract_edit_date_text
from clerkwork.plans.feeds.loading import FEED_READERS, parse_feed_records
from clerkwork.sources.journal import Journal
from clerkwork.sources.share import read_share
from clerkwork.sources.sinks import save_table, run_concurrently
from clerkwork.sources.store import KeyedTable
from clerkwork.sources.workspace import materialize, resolve_output_folder

_VERSION_SCHEMA = "url string, title string, last_updated timestamp_ntz"
_VERSION_COLUMNS = ["url", "title", "last_updated"]


class ArticleStore:
    """Stores the latest version of each article and the full version history it is derived from.

    An article's row depends only on the set of its versions, so merges are idempotent and
    order-independent. A merge commits once its table version is written to ``articles``; an
    interrupted merge is not visible to readers and is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.sightings = Journal(
            spark,
            f"{path}/sightings",
            _VERSION_SCHEMA,
            ["url"],
            identity=_VERSION_COLUMNS,
        )
        self.articles = KeyedTable(
            spark, f"{path}/articles", f"{_VERSION_SCHEMA}, versions bigint", ["url"]
        )

    def merge(self, items: DataFrame) -> None:
        """Upsert the articles that have a previously unseen version in ``items``."""
        version = self.articles.history.next_version()
        new_rows, existing_rows = self.sightings.compare(
            version, items.select(*_VERSION_COLUMNS).distinct()
        )
        if not version or not new_rows.isEmpty():
            self.articles.upsert(
                version,
                get_latest_versions(
                    self.sightings.append(version, new_rows).unionByName(existing_rows)
                ),
            )


def parse_feed_items(entries: DataFrame) -> DataFrame:
    """Parse and validate feed records, returning their ``outcome``, parsed ``last_updated`` and raw ``date_text``."""
    items = parse_feed_records(entries, *FEED_READERS).withColumnRenamed(
        "last_updated", "date_text"
    )
    return run_steps(
        items,
        [
            ItemStep(100, require_fields("title", "url", "date_text")),
            ItemStep(200, _parse_date),
        ],
    )


def get_latest_versions(items: DataFrame) -> DataFrame:
    """Return each URL's latest version and distinct timestamp count, breaking ties by smallest title."""
    versions = items.groupBy("url", "last_updated").agg(F.min("title").alias("title"))
    return versions.groupBy("url").agg(
        F.max_by("title", "last_updated").alias("title"),
        F.max("last_updated").alias("last_updated"),
        F.count("*").alias("versions"),
    )


@job
def feed_merge_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert all stored feeds into the article table in ``out_dir``; quarantine incomplete items and bad dates."""
    out = resolve_output_folder(spark, out_dir, "feed_merge_latest")
    store = ArticleStore(spark, out)
    items = materialize(parse_feed_items(read_share(spark, data_dir, folder)))
    run_concurrently(
        spark,
        lambda: store.merge(items.filter(is_accepted())),
        lambda: save_table(items.filter(~is_accepted()), f"{out}/quarantine"),
    )
    return store.articles.current()


def _parse_date(items: DataFrame) -> DataFrame:
    """Parse ``date_text``, which may be raw page text or already normalized, and reject invalid dates."""
    timestamp = let(
        extract_edit_date_text("date_text"),
        lambda text: F.coalesce(
            parse_long_form_timestamp(text), parse_iso_timestamp(text)
        ),
    )
    return reject(
        items.withColumn("last_updated", timestamp),
        F.isnull("last_updated"),
        "bad_date",
    )
