"""Persist URL state across crawl runs. Each calendar month of fetches counts as one run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import or_empty
from clerkwork.plans.crawl.link_graph import ARTICLE_LINKS
from clerkwork.plans.crawl.pages import LinkRule
from clerkwork.sources.journal import Journal
from clerkwork.sources.sinks import save_table
from clerkwork.sources.store import KeyedTable
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder

_URL_STATE_SCHEMA = """
    url string, first_month date, attempts bigint, state string,
    runs array<struct<month: date, tries: bigint, successes: bigint>>"""
_STATE_SQL_TEMPLATE = "case when {successes} > 0 then 'fetched' when {tries} > 0 then 'failed' else 'queued' end"


class UrlStateStore:
    """URL state stored under ``path``, with a journal of the fetch IDs already applied to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.applied = Journal(
            spark, f"{path}/applied_fetches", "fetch_id bigint", ["fetch_id"]
        )
        self.addresses = KeyedTable(
            spark, f"{path}/addresses", _URL_STATE_SCHEMA, ["url"]
        )

    def add(self, fetches: DataFrame, rule: LinkRule = ARTICLE_LINKS) -> None:
        """Atomically upsert URL state from the fetches that have not been applied yet."""
        version = self.addresses.history.next_version()
        new_fetch_ids, _ = self.applied.compare(version, fetches)
        if version:
            if new_fetch_ids.isEmpty():
                return
            fetches = fetches.join(new_fetch_ids, "fetch_id", "semi")
        self.applied.append(version, new_fetch_ids)
        self.addresses.upsert(
            version, merge_fetches(self.addresses.current(), fetches, rule)
        )


def merge_fetches(
    url_state: DataFrame, fetches: DataFrame, rule: LinkRule = ARTICLE_LINKS
) -> DataFrame:
    """Merge new ``fetches`` with ``url_state`` and return the updated rows for the URLs they request or link to.

    Each URL's ``runs`` array holds its attempt and success counts for every month it was seen in, so
    fetches can arrive out of order and a month can span multiple batches.
    """
    succeeded = F.col("http_status").eqNullSafe(200)
    pages = fetches.withColumn("body", or_empty(F.when(succeeded, F.col("body"))))
    seen_urls = pages.select(
        F.trunc(F.to_date("fetched_at"), "month").alias("month"),
        succeeded.alias("succeeded"),
        F.posexplode(
            F.array_prepend(F.array_distinct(rule.links()), F.col("url"))
        ).alias("place", "url"),
    )
    count_exprs = [
        "bigint(place = 0) as tries",
        "bigint(place = 0 and succeeded) as successes",
    ]
    return (
        seen_urls.selectExpr("url", "month", *count_exprs, "true as new")
        .unionByName(
            url_state.selectExpr("url", "inline(runs)"), allowMissingColumns=True
        )
        .groupBy("url", "month")
        .agg(
            F.sum("tries").alias("tries"),
            F.sum("successes").alias("successes"),
            F.bool_or("new").alias("new"),
        )
        .groupBy("url")
        .agg(
            F.min("month").alias("first_month"),
            F.sum("tries").alias("attempts"),
            F.expr(
                _STATE_SQL_TEMPLATE.format(
                    tries="sum(tries)", successes="sum(successes)"
                )
            ).alias("state"),
            F.sort_array(F.collect_list(F.struct("month", "tries", "successes"))).alias(
                "runs"
            ),
            F.bool_or("new").alias("new"),
        )
        .filter("new")
        .drop("new")
    )


def get_url_history(url_state: DataFrame) -> DataFrame:
    """Return one row per URL and run it was seen in, with its state as of that run and its previous state."""
    cumulative_window = Window.partitionBy("url").orderBy("month")
    return (
        url_state.selectExpr("url", "first_month", "inline(runs)")
        .withColumns(
            {
                "attempts": F.sum("tries").over(cumulative_window),
                "successes": F.sum("successes").over(cumulative_window),
            }
        )
        .withColumn(
            "state",
            F.expr(_STATE_SQL_TEMPLATE.format(tries="attempts", successes="successes")),
        )
        .select(
            "month",
            "url",
            "first_month",
            "attempts",
            "state",
            F.lag("state").over(cumulative_window).alias("previous_state"),
        )
    )


@job
def crawl_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LinkRule = ARTICLE_LINKS,
) -> DataFrame:
    """Apply new article fetches to the URL state in ``out_dir`` and write unfetched URLs as the next start list.

    The input table need not contain fetches from earlier runs; any that were already applied are skipped.
    """
    output_path = resolve_output_folder(spark, out_dir, "crawl_resume")
    store = UrlStateStore(spark, output_path)
    store.add(
        read_table(spark, data_dir, "crawl_pages").filter("spider = 'articles'"), rule
    )
    url_state = store.addresses.current()
    save_table(
        url_state.filter("state != 'fetched'").drop("runs"), f"{output_path}/start_list"
    )
    return get_url_history(url_state)
