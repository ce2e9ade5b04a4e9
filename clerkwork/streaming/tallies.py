"""Tables maintained by streaming aggregations. There is no watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.plans.fleet.services import host
from clerkwork.plans.games.races import compute_race_results
from clerkwork.sources.tables import stream_table
from clerkwork.sources.workspace import resolve_output_folder
from clerkwork.streaming.runner import FILES_PER_BATCH, upsert_stream_to_table


def get_latest_status(polls_df: DataFrame) -> DataFrame:
    """Return the latest status and first/last poll times per host and service. Ties prefer the smallest non-null status."""
    age = timestamp_ntz_literal("1970-01-01") - F.col("polled_at")
    latest_poll = F.min(
        F.struct(
            age.alias("age"),
            F.isnull("service_status").alias("unknown"),
            "service_status",
        )
    )
    return polls_df.groupBy(host(), F.lower("service_name").alias("service_name")).agg(
        latest_poll["service_status"].alias("service_status"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    )


def aggregate_race_results(entries_df: DataFrame) -> DataFrame:
    """Count races and wins per game and colour."""
    results_df = compute_race_results(entries_df)
    return results_df.groupBy("game", "colour").agg(
        F.count("*").alias("races"), F.count_if("won").alias("wins")
    )


@job
def stream_service_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each service's latest status from a stream of polls."""
    status_df = get_latest_status(
        stream_table(spark, data_dir, "host_services", files_per_batch)
    )
    output_path = resolve_output_folder(spark, out_dir, "stream_service_status")
    return upsert_stream_to_table(
        status_df, output_path, "status", ["host", "service_name"]
    )


@job
def stream_score_tally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain cumulative race and win counts per game and colour across job runs."""
    scores_df = aggregate_race_results(
        stream_table(spark, data_dir, "share_entries", files_per_batch)
    )
    return upsert_stream_to_table(
        scores_df,
        resolve_output_folder(spark, out_dir, "stream_score_tally"),
        "scores",
        ["game", "colour"],
    )
