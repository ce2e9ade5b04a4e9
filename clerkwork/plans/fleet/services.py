"""Service inventory and dependency analysis based on host polls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import build_composite_key, lower_case_set, or_empty
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.reach import sum_reachable_weights
from clerkwork.sources.sinks import run_concurrently, write_csv, write_lines
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder, stage


def host() -> Column:
    """Return the lowercase machine name as ``host`` for case-insensitive matching."""
    return F.lower("machinename").alias("host")


def get_latest_polls(services: DataFrame) -> DataFrame:
    """Return the rows from each host's most recent poll, adding a ``host`` column."""
    polls = services.select(host(), "*")
    latest_poll_times = polls.groupBy("host").agg(F.max("polled_at").alias("polled_at"))
    return lookup_join(polls, latest_poll_times, ["host", "polled_at"], "semi")


def get_service_inventory(
    services: DataFrame, hosts: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct current services on the given hosts (all hosts by default)."""
    if hosts is not None:
        services = services.filter(host().isin([name.lower() for name in hosts]))
    required = or_empty(F.array_join("requiredservices", ",")).alias("required")
    output_cols = [
        "host",
        "polled_at",
        "service_name",
        "displayname",
        "service_status",
        required,
    ]
    return get_latest_polls(services).select(*output_cols).distinct()


def resolve_dependencies(services: DataFrame) -> DataFrame:
    """Count each current service's transitive dependencies and how many are down, and flag services in a cycle."""
    current_services = stage(
        get_latest_polls(services).select(
            F.struct("host", F.lower("service_name").alias("service_name")).alias(
                "node"
            ),
            lower_case_set("requiredservices").alias("required"),
            F.expr("service_status = 'Running' as running"),
        )
    )
    direct_dependencies = current_services.selectExpr(
        "node as source", "explode(required) as service_name"
    )
    edges = stage(
        direct_dependencies.selectExpr(
            "source", "struct(source.host, service_name) as target"
        ).distinct()
    )
    nodes = stage(
        current_services.selectExpr("node", "running", "true as listed")
        .unionByName(edges.selectExpr("target as node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("if(bool_or(running), 0L, 1L) as needs_down"),
            F.expr("bool_or(listed) as listed"),
        )
        .withColumn("needs", F.lit(1))
    )
    dependency_counts = sum_reachable_weights(nodes.drop("listed"), edges).join(
        nodes.filter("listed"), "node", "semi"
    )
    return dependency_counts.selectExpr(
        "node.*", "needs", "needs_down", "in_ring as in_cycle"
    )


@job
def service_inventory_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hosts: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Export the current services as CSV sorted by host, and as a text listing sorted by status."""
    services = materialize(
        get_service_inventory(read_table(spark, data_dir, "host_services"), hosts)
    )
    columns = list(columns or services.columns)
    string_cols = [F.col(name).cast("string") for name in columns]
    text_line = F.translate(build_composite_key("\t", *string_cols), "\r\n", "  ")
    out = resolve_output_folder(spark, out_dir, "service_inventory_export")
    by_host = services.orderBy("host", "service_name").select(*columns)
    by_status = services.orderBy("service_status", "host", "service_name")
    run_concurrently(
        spark,
        lambda: write_csv(by_host, f"{out}/services_csv", delimiter=delimiter),
        lambda: write_lines(by_status, text_line, f"{out}/services_text"),
    )
    return services.select(*columns)


@job
def service_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transitive dependencies on each host to find services that depend on stopped or missing ones."""
    return resolve_dependencies(read_table(spark, data_dir, "host_services"))
