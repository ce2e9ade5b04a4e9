"""Extract article items from wiki pages, validate and clean them, and write them to a feed."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_long_form_timestamp
from clerkwork.functions.html import Element, extract_with_udf, select_html
from clerkwork.functions.text import strip
from clerkwork.operators.item_steps import (
    ItemStep,
    is_accepted,
    reject,
    require_fields,
    run_steps,
)
from clerkwork.plans.crawl.pages import get_latest_pages
from clerkwork.sources.sinks import save_table, run_concurrently, write_feed
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder

PageExtractor = Callable[[str, str | None], Mapping | None]

# Selectors for a wiki page's title and last-edited line, and the prefix that precedes the date.
ARTICLE_FIELDS = {
    "title": Element("h1").text().otherwise(Element("h1").child("i").text()),
    "last_edited": Element("li", {"id": "footer-info-lastmod"}).text(),
}
LAST_EDITED_PREFIX = "This page was last edited on"
RAW_ITEM_SCHEMA = "title string, last_edited string"


def extract_raw_item() -> Column:
    """Extract the raw ``title`` and ``last_edited`` text from a fetch into an ``item`` struct."""
    return select_html("body", ARTICLE_FIELDS).alias("item")


def extract_raw_articles(
    fetches: DataFrame,
    extractor: PageExtractor | None = None,
    schema: str = RAW_ITEM_SCHEMA,
) -> DataFrame:
    """Return the ``url`` and raw item fields of each article page.

    ``extractor`` overrides the built-in extractor. It takes a page's URL and body and returns a
    dict matching ``schema``, or None to skip the page.
    """
    if extractor is None:
        return get_latest_pages(fetches, "articles", extract_raw_item()).select(
            "url", "item.*"
        )
    item = extract_with_udf(extractor, StructType.fromDDL(schema), "url", "body").alias(
        "item"
    )
    return (
        get_latest_pages(fetches, "articles", item)
        .filter("item is not null")
        .select("url", "item.*")
    )


def extract_edit_date_text(line: Column | str) -> Column:
    """Remove the prefix and surrounding whitespace from a last-edited line."""
    return strip(F.replace(line, F.lit(LAST_EDITED_PREFIX)))


def clean_date(items: DataFrame) -> DataFrame:
    """Parse ``last_updated`` from the last-edited line and reject items with an invalid timestamp."""
    parsed = items.withColumn(
        "last_updated", parse_long_form_timestamp(extract_edit_date_text("last_edited"))
    )
    return reject(parsed, F.isnull("last_updated"), "bad_date")


ARTICLE_STEPS = (
    ItemStep(100, require_fields("url", "title", "last_edited")),
    ItemStep(200, clean_date),
)


def validate_and_clean(
    items: DataFrame, extra_steps: Iterable[ItemStep] = ()
) -> DataFrame:
    """Run all pipeline steps and add each item's ``outcome``. ``last_updated`` is null for rejected items."""
    validated = run_steps(items, [*ARTICLE_STEPS, *extra_steps])
    return validated.withColumn(
        "last_updated", F.when(is_accepted(), F.col("last_updated"))
    )


def publish(items: DataFrame, output_path: str, feed_format: str) -> DataFrame:
    """Write accepted items to ``feed`` and rejected items to ``quarantine``; return all items, materialized."""
    items = materialize(items)
    feed = items.filter(is_accepted()).selectExpr(
        "title", "url", "last_updated as lastUpdated"
    )
    run_concurrently(
        items.sparkSession,
        lambda: write_feed(feed, f"{output_path}/feed", feed_format),
        lambda: save_table(items.filter(~is_accepted()), f"{output_path}/quarantine"),
    )
    return items


@job
def article_extract(
    spark: SparkSession,
    data_dir: str,
    extractor: PageExtractor | None = None,
    schema: str = RAW_ITEM_SCHEMA,
) -> DataFrame:
    """Scrape the title and last-edited line of every article page, or custom fields using ``extractor``."""
    return extract_raw_articles(
        read_table(spark, data_dir, "crawl_pages"), extractor, schema
    )


@job
def article_check_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_format: str = "xml",
    extra_steps: Iterable[ItemStep] = (),
) -> DataFrame:
    """Validate and clean article items, write the feed and quarantine table, and return each item's outcome."""
    items = validate_and_clean(
        extract_raw_articles(read_table(spark, data_dir, "crawl_pages")), extra_steps
    )
    published = publish(
        items, resolve_output_folder(spark, out_dir, "article_check_clean"), feed_format
    )
    return published.select("url", "title", "last_updated", "outcome")
