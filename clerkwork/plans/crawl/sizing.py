"""Probabilistic crawl summaries: a Bloom filter of seen URLs and HyperLogLog estimates of distinct links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.functions.html import extract_hrefs
from clerkwork.operators.bloom import build_filter, extend_filter, might_contain
from clerkwork.sources.sinks import save_table
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder

# 2**14 registers give a standard error of 0.8%; estimates are nearly exact at low cardinality.
_SKETCH_BITS = 14


def flag_seen_requests(requests: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count requests per ``url`` and flag the URLs that the Bloom filter might contain."""
    request_counts = requests.groupBy("url").agg(F.count("*").alias("fetches"))
    return might_contain(request_counts, "url", bloom_filter, "maybe_seen")


def estimate_distinct_links(fetches: DataFrame) -> DataFrame:
    """Return each host's successful fetch count, total link count and approximate distinct link count."""
    exploded_hrefs = F.posexplode_outer(extract_hrefs("body")).alias("place", "link")
    links = fetches.filter("http_status = 200").select("host", exploded_hrefs)
    # Hash each href first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("link"), F.xxhash64("link")), _SKETCH_BITS
    )
    return links.groupBy("host").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("fetches"),
        F.count("link").alias("links"),
        F.hll_sketch_estimate(sketch).alias("distinct_links"),
    )


@job
def url_seen_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | str = "2020-10-01",
    last_run: str | None = None,
    room_for: int = 0,
) -> DataFrame:
    """Save a Bloom filter of the URLs fetched before ``since``, and check later requests against it.

    ``last_run`` is the ``out_dir`` of an earlier run. If given, its filter is extended, and the fetches it
    covers need not be in the input table. On the first run, set ``room_for`` to the capacity all runs will need.
    """
    fetches = read_table(spark, data_dir, "crawl_pages")
    is_new = F.col("fetched_at") >= timestamp_ntz_literal(since)
    output_path = resolve_output_folder(spark, out_dir, "url_seen_filter", last_run)
    if last_run:
        bloom_filter = extend_filter(
            spark.read.parquet(f"{last_run}/seen_summary"),
            fetches.filter(~is_new),
            "url",
        )
    else:
        bloom_filter = build_filter(fetches.filter(~is_new), "url", room_for)
    return flag_seen_requests(
        fetches.filter(is_new), save_table(bloom_filter, f"{output_path}/seen_summary")
    )


@job
def host_link_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct links on each host's pages, to size a crawl."""
    return estimate_distinct_links(read_table(spark, data_dir, "crawl_pages"))
