"""Scrape news items from three outlets with different page layouts into a common schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_iso_date
from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.functions.html import (
    Element,
    FieldSelectors,
    meta_content,
    select_html_by,
)
from clerkwork.functions.json import parse_json_object, string_value
from clerkwork.functions.text import strip
from clerkwork.operators.item_steps import KEPT, is_accepted
from clerkwork.plans.crawl.pages import (
    LinkRule,
    get_latest_fetches,
    extract_domain_links,
    filter_successful_fetches,
)
from clerkwork.sources.sinks import save_feed, save_table, run_concurrently, write_feed
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder

NEWS_ITEM_SCHEMA = """
    url string, source string, title string, description string, published string, author string,
    paragraphs array<string>"""
# Suffix that the cable outlet appends to author names.
BYLINE_SUFFIX = ", Cable"
# Maps item fields to JSON-LD keys.
_JSON_LD_FIELDS = {
    "title": "headline",
    "description": "description",
    "published": "datePublished",
}


@dataclass(frozen=True)
class Outlet:
    """Scraping configuration for a news outlet: its article URL rule and field selectors.

    ``layout`` selects either the item fields directly or ``linked_data``, a JSON-LD object that
    contains them. For JSON-LD, ``author_path`` is the JSON path to the name within ``author``.
    """

    spider: str
    source: str
    articles: LinkRule
    layout: FieldSelectors
    author_path: str | None = None


# Article URL rules and field selectors for each outlet.
_CABLE_STORY = Element("section", {"data-zone-label": "bodyText"}).child(
    "div", {"class": "l-container"}
)
_PORTAL_DATA = Element("article", {"role": "article"}).child(
    "script", {"type": "application/ld+json"}
)
WIRE = Outlet(
    "wire",
    "Wire",
    LinkRule("/article/[a-zA-Z-]+-[a-zA-Z0-9]{32}", "wire.example"),
    {
        "linked_data": Element("script", {"data-rh": "true"}).whole_text(),
        "paragraphs": Element("div", {"class": "Article"}).child("p").texts(),
    },
    author_path="$[0]",
)
CABLE = Outlet(
    "cable",
    "Cable",
    LinkRule(
        "/2020/[0-9]{2}/[0-9]{2}/[a-zA-Z-]+/[a-zA-Z-]+/index.html", "cable.example"
    ),
    {
        "title": Element("h1").text(),
        "description": meta_content("name", "description"),
        "published": meta_content("itemprop", "datePublished"),
        "author": meta_content("itemprop", "author"),
        "paragraphs": _CABLE_STORY.nested_texts(),
    },
)
PORTAL = Outlet(
    "portal",
    "Portal",
    LinkRule("/[a-zA-Z-]+-[0-9]+.html", "news.portal.example"),
    {
        "linked_data": _PORTAL_DATA.whole_text(),
        "paragraphs": Element("div", {"class": "caas-body"}).child("p").texts(),
    },
    author_path="$.name",
)
OUTLETS = (WIRE, CABLE, PORTAL)


def scrape_pages(fetches: DataFrame, *outlets: Outlet) -> DataFrame:
    """Parse all of the outlets' pages, regardless of URL, into items with an ``outcome`` in a single scan."""
    item = select_html_by(
        "spider", "body", {outlet.spider: outlet.layout for outlet in outlets}
    ).alias("item")
    pages = get_latest_fetches(
        filter_successful_fetches(fetches, *[outlet.spider for outlet in outlets]),
        ["spider", "url"],
        item,
    )
    # Align to a common schema so that columns missing from these outlets' layouts are added as nulls.
    common_schema = StructType.fromDDL(
        f"spider string, linked_data string, {NEWS_ITEM_SCHEMA}"
    )
    pages = pages.select("spider", "url", "item.*").to(common_schema)

    def extract_author(outlet: Outlet) -> Column:
        if outlet.author_path is None:
            return _strip_byline_suffix()
        return string_value(
            F.try_variant_get("data.author", outlet.author_path, "variant")
        )

    def get_outcome(outlet: Outlet) -> Column | str:
        reject_reason_sql = "case when linked_data is null then 'missing_json' when data is null then 'broken_json' end"
        return (
            F.coalesce(F.expr(reject_reason_sql), F.lit(KEPT))
            if "linked_data" in outlet.layout
            else KEPT
        )

    json_schema = ", ".join(
        f"{key}: variant" for key in [*_JSON_LD_FIELDS.values(), "author"]
    )
    fields = {
        name: F.coalesce(name, string_value(F.col(f"data.{key}")))
        for name, key in _JSON_LD_FIELDS.items()
    }
    fields["source"] = _by_outlet(outlets, lambda outlet: outlet.source)
    fields["author"] = _by_outlet(outlets, extract_author)
    fields["outcome"] = _by_outlet(outlets, get_outcome)
    parsed = pages.withColumn(
        "data", prevent_filter_pushdown(parse_json_object("linked_data", json_schema))
    )
    return parsed.withColumns(fields).drop("data")


def scrape_articles(fetches: DataFrame, *outlets: Outlet) -> DataFrame:
    """Apply ``scrape_pages`` to the URLs that match their outlet's article pattern."""
    return scrape_pages(fetches.filter(_is_article("url", outlets)), *outlets)


def select_valid_news_items(scraped: DataFrame) -> DataFrame:
    """Return the accepted items, conformed to ``NEWS_ITEM_SCHEMA``."""
    return scraped.filter(is_accepted()).to(StructType.fromDDL(NEWS_ITEM_SCHEMA))


def clean_news(items: DataFrame) -> DataFrame:
    """Parse the publication date, strip the byline suffix and trim each paragraph."""
    return items.select(
        "source",
        "url",
        "title",
        "description",
        parse_iso_date(F.substring_index("published", "T", 1)).alias("published_on"),
        _strip_byline_suffix().alias("author"),
        F.transform("paragraphs", strip).alias("paragraphs"),
    )


def find_article_links(fetches: DataFrame) -> DataFrame:
    """Return the article URLs linked from each spider's pages, and whether each has been fetched."""
    pages = filter_successful_fetches(fetches, *[outlet.spider for outlet in OUTLETS])
    internal_links = extract_domain_links(
        _by_outlet(OUTLETS, lambda outlet: outlet.articles.domain)
    )
    links = pages.select(
        "spider", "url", F.explode(internal_links).alias("target")
    ).filter(_is_article("target", OUTLETS))
    return (
        links.unionByName(
            pages.selectExpr("spider", "url as target"), allowMissingColumns=True
        )
        .groupBy("spider", "target")
        .agg(
            F.count_distinct("url").alias("referrers"),
            F.bool_or(F.isnull("url")).alias("fetched"),
        )
        .filter("referrers > 0")
    )


@job
def news_wire_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape the wire service's articles into a JSON feed; quarantine pages with missing or malformed JSON."""
    scraped = scrape_articles(read_table(spark, data_dir, "crawl_pages"), WIRE)
    return _publish_valid_items(
        scraped, resolve_output_folder(spark, out_dir, "news_wire_articles")
    )


@job
def news_portal_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape the news portal's articles into a JSON feed; quarantine pages with missing or malformed JSON."""
    scraped = scrape_articles(read_table(spark, data_dir, "crawl_pages"), PORTAL)
    return _publish_valid_items(
        scraped, resolve_output_folder(spark, out_dir, "news_portal_articles")
    )


@job
def news_cable_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape the cable outlet's 2020 articles into a JSON feed."""
    items = select_valid_news_items(
        scrape_articles(read_table(spark, data_dir, "crawl_pages"), CABLE)
    )
    return save_feed(
        items,
        f"{resolve_output_folder(spark, out_dir, 'news_cable_articles')}/feed",
        "json",
    )


@job
def news_combined_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned articles from all three outlets to a single JSON feed."""
    items = select_valid_news_items(
        scrape_articles(read_table(spark, data_dir, "crawl_pages"), *OUTLETS)
    )
    return save_feed(
        clean_news(items),
        f"{resolve_output_folder(spark, out_dir, 'news_combined_feed')}/feed",
        "json",
    )


@job
def news_follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each outlet's link rule to its pages and return the article URLs to fetch."""
    return find_article_links(read_table(spark, data_dir, "crawl_pages"))


def _by_outlet(
    outlets: Sequence[Outlet], value_fn: Callable[[Outlet], Column | str]
) -> Column:
    """Select ``value_fn(outlet)`` for the outlet that matches each row's ``spider``."""
    return F.coalesce(
        *[
            F.when(F.col("spider") == outlet.spider, value_fn(outlet))
            for outlet in outlets
        ]
    )


def _is_article(url_col: str, outlets: Sequence[Outlet]) -> Column:
    return _by_outlet(outlets, lambda outlet: outlet.articles.matches(url_col))


def _strip_byline_suffix() -> Column:
    return F.replace("author", F.lit(BYLINE_SUFFIX))


def _publish_valid_items(scraped: DataFrame, output_path: str) -> DataFrame:
    scraped = materialize(
        scraped.withColumn("linked_data", F.when(~is_accepted(), F.col("linked_data")))
    )
    valid_items = select_valid_news_items(scraped)
    run_concurrently(
        scraped.sparkSession,
        lambda: write_feed(valid_items, f"{output_path}/feed", "json"),
        lambda: save_table(
            scraped.filter(~is_accepted()).select("url", "outcome", "linked_data"),
            f"{output_path}/quarantine",
        ),
    )
    return valid_items
