"""Parse sitemaps, scrape the articles they list and compute monthly URL counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_iso_date
from clerkwork.functions.text import or_empty, strip
from clerkwork.functions.xml import extract_child_texts, extract_complete_elements
from clerkwork.plans.crawl.news import CABLE, select_valid_news_items, scrape_pages
from clerkwork.plans.crawl.pages import get_latest_pages
from clerkwork.sources.sinks import save_table, run_concurrently, write_csv, write_feed
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder

# Sitemap URL template, formatted with host, year and month.
MONTHLY_SITEMAP_TEMPLATE = "https://%s/sitemaps/article-%d-%02d.xml"


def parse_sitemap_entries(fetches: DataFrame) -> DataFrame:
    """Return every complete sitemap entry that has a URL, including those in truncated sitemaps."""
    entries = F.transform(
        extract_complete_elements("body", "url"),
        lambda entry: extract_child_texts(entry, "loc", "lastmod"),
    )
    return (
        get_latest_pages(fetches, "sitemap", entries.alias("entries"))
        .selectExpr("url as sitemap_url", "posexplode(entries) as (place, texts)")
        .select(
            "sitemap_url",
            F.expr("place + 1 as entry_no"),
            strip(F.get("texts", 0)).alias("loc"),
            parse_iso_date(F.substring(strip(F.get("texts", 1)), 1, 10)).alias(
                "lastmod"
            ),
        )
        .filter("loc != ''")
    )


def get_sitemap_articles(fetches: DataFrame) -> DataFrame:
    """Return each listed URL with its news item (null if not fetched) and the number of ``sitemaps`` listing it."""
    entries_by_url = parse_sitemap_entries(fetches).groupBy(F.col("loc").alias("url"))
    sitemap_counts = entries_by_url.agg(
        F.count_distinct("sitemap_url").alias("sitemaps")
    )
    return select_valid_news_items(scrape_pages(fetches, CABLE)).join(
        sitemap_counts, "url", "right"
    )


def count_monthly_entries(
    fetches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count the opening ``<url>`` tags per host and month; the count is null if the sitemap was not fetched."""
    expected_sitemaps = (
        fetches.filter("spider = 'sitemap'")
        .select("host")
        .distinct()
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn(
            "url", F.format_string(MONTHLY_SITEMAP_TEMPLATE, "host", "year", "month")
        )
    )
    url_count = (
        F.regexp_count(or_empty("body"), F.lit("<url>"))
        .cast("bigint")
        .alias("url_count")
    )
    return expected_sitemaps.join(
        get_latest_pages(fetches, "sitemap", url_count).drop("fetch_id"), "url", "left"
    )


@job
def sitemap_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page URLs listed in XML sitemaps, tolerating truncated files."""
    return parse_sitemap_entries(read_table(spark, data_dir, "crawl_pages"))


@job
def sitemap_news_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cable articles listed in sitemaps to a JSON feed, and report listed URLs with no fetched page."""
    sitemap_articles = materialize(
        get_sitemap_articles(read_table(spark, data_dir, "crawl_pages"))
    )
    items = sitemap_articles.filter("source is not null")
    output_path = resolve_output_folder(spark, out_dir, "sitemap_news_crawl")
    run_concurrently(
        spark,
        lambda: write_feed(items, f"{output_path}/feed", "json"),
        lambda: save_table(
            sitemap_articles.filter("source is null").select("url", "sitemaps"),
            f"{output_path}/missing_pages",
        ),
    )
    return items


@job
def sitemap_url_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 2011,
    last_year: int = 2020,
) -> DataFrame:
    """Count the articles in each host's monthly sitemaps, and write the counts for fetched sitemaps to CSV."""
    counts = materialize(
        count_monthly_entries(
            read_table(spark, data_dir, "crawl_pages"), first_year, last_year
        )
    )
    output_path = resolve_output_folder(spark, out_dir, "sitemap_url_counts")
    write_csv(
        counts.filter("url_count is not null"),
        f"{output_path}/counts_csv",
        {"url": "url", "url_count": "count"},
    )
    return counts
