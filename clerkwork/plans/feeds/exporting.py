"""Export article items in every feed format."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.catalog import job
from clerkwork.plans.crawl.articles import extract_raw_articles
from clerkwork.sources.sinks import (
    FEED_FORMATS,
    read_feed,
    run_concurrently,
    write_feed,
)
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder


def export_feeds(items: DataFrame, output_path: str, mode: str) -> None:
    """Write the items to one feed per format; ``mode`` is overwrite or append."""
    write_tasks = [
        partial(write_feed, items, f"{output_path}/feed_{fmt}", fmt, mode)
        for fmt in FEED_FORMATS
    ]
    run_concurrently(items.sparkSession, *write_tasks)


def read_exported_items(
    spark: SparkSession, output_path: str, schema: StructType
) -> DataFrame:
    """Read the exported feeds and count the ``copies`` of each distinct item per ``format``."""
    feeds = [
        read_feed(spark, f"{output_path}/feed_{fmt}", fmt, schema).withColumn(
            "format", F.lit(fmt)
        )
        for fmt in FEED_FORMATS
    ]
    return (
        reduce(DataFrame.unionByName, feeds)
        .groupBy("format", *schema.names)
        .agg(F.count("*").alias("copies"))
    )


@job
def feed_export_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export article items as CSV, JSON and XML in overwrite and then append mode, and read the feeds back."""
    items = materialize(
        extract_raw_articles(read_table(spark, data_dir, "crawl_pages"))
    )
    output_path = resolve_output_folder(spark, out_dir, "feed_export_formats")
    export_feeds(items, output_path, "overwrite")
    export_feeds(items, output_path, "append")
    return read_exported_items(spark, output_path, items.schema)
