"""Derive service outage periods from host polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import seconds_between
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.ordering import with_row_number, with_lag
from clerkwork.plans.fleet.services import host
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import stage

_POLL_KEY = ["host", "polled_at"]
_SERVICE_KEY = ["host", "service_name"]


def find_outages(services: DataFrame) -> DataFrame:
    """Find runs of consecutive host polls in which a service was down or missing, from its first appearance on.

    Outages are detected as gaps in the sequence of poll numbers at which the service was running,
    which avoids generating rows for polls where it is missing.
    """
    statuses = services.groupBy(
        host(), F.lower("service_name").alias("service_name"), "polled_at"
    )
    statuses = statuses.agg(F.expr("bool_or(service_status <=> 'Running') as running"))
    polls = stage(
        with_row_number(
            services.select(host(), "polled_at").distinct(),
            ["host"],
            ["polled_at"],
            "poll_no",
        )
    )
    service_polls = stage(lookup_join(statuses, polls, _POLL_KEY, "inner"))

    # Add two sentinel rows per service: one before its first appearance and one after its host's last poll.
    last_polls = polls.groupBy("host").agg(
        F.max("poll_no").alias("last_no"), F.max("polled_at").alias("polled_at")
    )
    first_polls = service_polls.groupBy(*_SERVICE_KEY).agg(
        F.min("poll_no").alias("first_no")
    )
    sentinels = lookup_join(first_polls, last_polls, ["host"], "inner").selectExpr(
        *_SERVICE_KEY,
        "polled_at",
        "false as running",
        "explode(array(first_no - 1, last_no + 1)) as poll_no",
    )
    boundaries = with_lag(
        service_polls.filter("running").unionByName(sentinels),
        _SERVICE_KEY,
        ["poll_no"],
        "poll_no",
        "before",
        service_polls,
    )
    gaps = boundaries.selectExpr("*", "before + 1 as first_down").filter(
        "first_down < poll_no"
    )
    start_times = polls.selectExpr(
        "host", "poll_no as first_down", "polled_at as down_from"
    )
    return lookup_join(gaps, start_times, ["host", "first_down"], "inner").select(
        *_SERVICE_KEY,
        "down_from",
        F.expr("if(running, polled_at, null) as restored_at"),
        F.expr("poll_no - first_down as down_polls"),
        seconds_between(F.col("down_from"), F.col("polled_at")).alias("down_seconds"),
    )


@job
def service_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's outages with their detection time, duration and recovery time."""
    return find_outages(read_table(spark, data_dir, "host_services"))
