"""Article link graph: traversal, PageRank and the crawl frontier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.graph import find_nearest_nodes, page_rank, find_shortest_paths
from clerkwork.operators.item_steps import is_accepted
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.crawl.articles import validate_and_clean, publish, extract_raw_item
from clerkwork.plans.crawl.pages import LinkRule, get_latest_pages
from clerkwork.sources.sinks import save_table
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder, stage

# Article URLs are under wiki/. A colon after that prefix marks a special page, such as a talk page.
ARTICLE_LINKS = LinkRule(r"wiki/[^:]*+\z")
MAX_PAGES = 10


def extract_page_links(
    fetches: DataFrame, rule: LinkRule, *columns: Column | str
) -> DataFrame:
    """Return article pages with a ``targets`` array of the distinct links allowed by ``rule``."""
    return get_latest_pages(
        fetches, "articles", F.array_distinct(rule.links()).alias("targets"), *columns
    )


def build_link_edges(pages: DataFrame, id_col: str) -> DataFrame:
    """Build an edge for each link to another fetched page, identifying ``source`` and ``target`` by ``id_col``."""
    links = pages.select(
        "url", F.col(id_col).alias("source"), F.explode("targets").alias("address")
    )
    page_lookup = pages.select(
        F.col("url").alias("address"), F.col(id_col).alias("target")
    )
    return lookup_join(
        links.filter("address != url").drop("url"), page_lookup, ["address"], "inner"
    ).drop("address")


def crawl(
    fetches: DataFrame,
    start_urls: DataFrame | None = None,
    rule: LinkRule = ARTICLE_LINKS,
) -> DataFrame:
    """Return the validated, cleaned item and ``depth`` of every page reachable from the start URLs.

    ``start_urls`` is a single-column DataFrame and defaults to the pages flagged ``is_start``.
    """
    pages = stage(extract_page_links(fetches, rule, "is_start", extract_raw_item()))
    start_pages = (
        pages.filter("is_start")
        if start_urls is None
        else pages.join(start_urls.toDF("url"), "url", "semi")
    )
    edges = stage(build_link_edges(pages, "fetch_id")).withColumn("length", F.lit(1))
    shortest_paths = find_shortest_paths(
        start_pages.selectExpr("fetch_id as node"), edges
    )
    reachable_pages = pages.join(
        shortest_paths.selectExpr("node as fetch_id", "depth"), "fetch_id"
    )
    return validate_and_clean(reachable_pages.select("url", "item.*", "depth"))


def get_crawl_frontier(fetches: DataFrame, rule: LinkRule = ARTICLE_LINKS) -> DataFrame:
    """Return linked URLs that have no successful fetch, with counts of referring pages and failed attempts."""
    links = extract_page_links(fetches, rule).select(
        F.explode("targets").alias("target"), F.lit(True).alias("is_link")
    )
    attempts = fetches.filter("spider = 'articles'").selectExpr(
        "url as target", "fetched_at", "http_status"
    )
    return (
        links.unionByName(attempts, allowMissingColumns=True)
        .groupBy("target")
        .agg(
            F.count("is_link").alias("referrers"),
            F.count("fetched_at").alias("failed_fetches"),
            F.max("fetched_at").alias("last_attempt"),
            F.count_if(F.col("http_status") == 200).alias("successes"),
        )
        .filter("referrers > 0 and successes = 0")
        .drop("successes")
    )


@job
def article_links(
    spark: SparkSession, data_dir: str, rule: LinkRule = ARTICLE_LINKS
) -> DataFrame:
    """Build the link graph: each page's internal article links and their occurrence counts."""
    pages = get_latest_pages(
        read_table(spark, data_dir, "crawl_pages"),
        "articles",
        rule.links().alias("targets"),
    )
    links = pages.select("url", F.explode("targets").alias("target"))
    return links.groupBy("url", "target").agg(F.count("*").alias("mentions"))


@job
def article_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_format: str = "xml",
    start_urls: DataFrame | None = None,
    rule: LinkRule = ARTICLE_LINKS,
) -> DataFrame:
    """Follow article links from the start pages, clean the items, and write the feed and quarantine table."""
    items = crawl(read_table(spark, data_dir, "crawl_pages"), start_urls, rule)
    published = publish(
        items, resolve_output_folder(spark, out_dir, "article_crawl"), feed_format
    )
    return published.filter(is_accepted()).select(
        "url", "title", "last_updated", "depth"
    )


@job
def crawl_page_budget(
    spark: SparkSession,
    data_dir: str,
    budget: int = MAX_PAGES,
    rule: LinkRule = ARTICLE_LINKS,
) -> DataFrame:
    """Run an independent breadth-first crawl from each start page, visiting at most ``budget`` pages each."""
    pages = stage(
        extract_page_links(read_table(spark, data_dir, "crawl_pages"), rule, "is_start")
    )
    visits = find_nearest_nodes(
        pages.filter("is_start").selectExpr("url as node"),
        _build_adjacency_list(pages, "url"),
        budget,
    )
    return visits.toDF("start_url", "visit_no", "url", "depth")


@job
def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LinkRule = ARTICLE_LINKS,
) -> DataFrame:
    """Save the URLs that are linked but not yet fetched as the next run's start URLs."""
    frontier = get_crawl_frontier(read_table(spark, data_dir, "crawl_pages"), rule)
    return save_table(
        frontier,
        f"{resolve_output_folder(spark, out_dir, 'crawl_frontier')}/start_list",
    )


@job
def article_link_rank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
    rule: LinkRule = ARTICLE_LINKS,
) -> DataFrame:
    """Score article pages with PageRank to prioritize recrawling."""
    pages = stage(extract_page_links(read_table(spark, data_dir, "crawl_pages"), rule))
    adjacency = _build_adjacency_list(pages, "fetch_id")
    in_degrees = (
        adjacency.select(F.explode("targets").alias("node")).groupBy("node").count()
    )
    nodes = pages.selectExpr("fetch_id as node", "url")
    ranked = nodes.join(page_rank(nodes, adjacency, iterations, damping), "node").join(
        in_degrees, "node", "left"
    )
    return ranked.selectExpr("url", "score", "coalesce(count, 0) as in_links")


def _build_adjacency_list(pages: DataFrame, id_col: str) -> DataFrame:
    """Collect each page's outgoing edges into an array, whose size is bounded by the page's link count."""
    edges = build_link_edges(pages, id_col)
    return stage(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.collect_list("target").alias("targets")
        )
    )
