"""Retention rules for an update server's updates, inactive hosts and content files.

Deletes are applied by omitting rows from a new table. Inputs and the files they reference are never modified.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import timestamp_ntz_literal, seconds_between
from clerkwork.functions.text import lower_case_set
from clerkwork.operators.graph import find_terminal_nodes
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.fleet.services import host
from clerkwork.sources.share import files
from clerkwork.sources.sinks import save_table
from clerkwork.sources.store import VersionedTable
from clerkwork.sources.tables import read_table, read_tables
from clerkwork.sources.workspace import materialize, resolve_output_folder

APPROVED, DECLINED = "approved", "declined"
CONTENT_ROOT = "/content/"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention settings: run time, release cutoff for deleting declined updates, and maximum host inactivity."""

    run_time: datetime = datetime(2021, 1, 1)
    obsolete_before: datetime = datetime(2020, 1, 1)
    longest_silence: timedelta = timedelta(days=30)


def is_declined() -> Column:
    """Return whether an update is declined. A null approval counts as not declined."""
    return F.col("approval").eqNullSafe(DECLINED)


def is_obsolete(policy: RetentionPolicy) -> Column:
    """Return whether an update is declined and old enough to be deleted. Never null."""
    return is_declined() & (
        F.col("released_at") < timestamp_ntz_literal(policy.obsolete_before)
    ).eqNullSafe(True)


def with_decline_reason(updates: DataFrame) -> DataFrame:
    """Add ``declined_as`` for the decline steps to populate, set to 'earlier' for already declined updates."""
    return updates.withColumn("declined_as", F.when(is_declined(), "earlier"))


def with_successor(updates: DataFrame) -> DataFrame:
    """Add ``successor``: ``superseded_by`` if it references another update in the catalogue, otherwise null."""
    successor_lookup = updates.selectExpr(
        "local_update_id as superseded_by", "local_update_id as successor"
    )
    references_other = F.expr("(superseded_by != local_update_id) is true")
    resolved = lookup_join(
        updates.filter(references_other), successor_lookup, ["superseded_by"]
    )
    return updates.filter(~references_other).unionByName(
        resolved, allowMissingColumns=True
    )


def decline_expired(updates: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Decline updates that expired before the policy's run time."""
    return _decline(
        updates, F.col("expires_at") < timestamp_ntz_literal(policy.run_time), "expired"
    )


def decline_superseded(updates: DataFrame) -> DataFrame:
    """Decline superseded updates, regardless of the successor's status."""
    return _decline(
        with_successor(updates), F.isnotnull("successor"), "superseded"
    ).drop("successor")


def plan_update_actions(
    updates: DataFrame, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Apply both decline steps to the catalogue, adding ``declined_as`` and a ``deleted`` flag."""
    decisions = decline_superseded(
        decline_expired(with_decline_reason(updates), policy)
    )
    return decisions.withColumn("deleted", is_obsolete(policy))


def summarize_host_activity(
    services: DataFrame, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Return each host's last poll time, full days of inactivity, poll count and ``inactive`` flag."""
    last_seen = F.max("polled_at")
    return services.groupBy(host()).agg(
        last_seen.alias("last_seen"),
        F.floor(
            seconds_between(last_seen, timestamp_ntz_literal(policy.run_time)) / 86400
        )
        .cast("int")
        .alias("days_silent"),
        F.count_distinct("polled_at").alias("polls"),
        (
            last_seen < timestamp_ntz_literal(policy.run_time - policy.longest_silence)
        ).alias("inactive"),
    )


def without_hosts(services: DataFrame, hosts: DataFrame) -> DataFrame:
    """Exclude service rows whose ``host`` appears in ``hosts``."""
    return lookup_join(
        services.select(host(), "*"), hosts.select("host"), ["host"], "anti"
    ).drop("host")


def content_files(entries: DataFrame) -> DataFrame:
    """Return the files in the update server's content store."""
    content = files(entries).filter(F.col("full_path").startswith(CONTENT_ROOT))
    return content.select("full_path", "size_bytes", "modified_at")


def with_reference_counts(content: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each file's ``live_updates`` and ``declined_updates`` reference counts, matching paths case-insensitively."""
    reference_counts = (
        updates.select(_explode_content_paths(), "approval")
        .groupBy("path_key")
        .agg(
            F.count_if(~is_declined()).alias("live_updates"),
            F.count_if(is_declined()).alias("declined_updates"),
        )
    )
    joined = content.withColumn("path_key", F.lower("full_path")).join(
        reference_counts, "path_key", "left"
    )
    return joined.fillna(0, ["live_updates", "declined_updates"]).drop("path_key")


def find_missing_content(updates: DataFrame, content: DataFrame) -> DataFrame:
    """Find missing content files required by live (non-declined) updates, with live and approved update counts."""
    required_files = (
        updates.filter(~is_declined())
        .select(_explode_content_paths(), "approval")
        .groupBy("path_key")
        .agg(
            F.count("*").alias("live_updates"),
            F.count_if(F.col("approval") == APPROVED).alias("approved_updates"),
        )
    )
    stored_paths = content.select(F.lower("full_path").alias("path_key"))
    return required_files.join(stored_paths, "path_key", "anti").withColumnRenamed(
        "path_key", "path"
    )


def resolve_final_successors(updates: DataFrame) -> DataFrame:
    """Return each update's final successor and distance in ``hops``, or nulls if its chain contains a cycle."""
    edges = with_successor(updates.select("local_update_id", "superseded_by"))
    terminal_nodes = find_terminal_nodes(
        edges.selectExpr("local_update_id as node", "successor as next")
    )
    final_successors = terminal_nodes.toDF("local_update_id", "final_update_id", "hops")
    return updates.select("local_update_id").join(
        final_successors, "local_update_id", "left"
    )


@job
def cleanup_update_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Decline expired and superseded updates, save the catalogue without obsolete ones, and return the actions."""
    updates = read_table(spark, data_dir, "patch_updates")
    actions = materialize(plan_update_actions(updates, policy))
    out = resolve_output_folder(spark, out_dir, "cleanup_update_actions")
    catalogue = VersionedTable(spark, f"{out}/catalogue", updates.schema)
    cleaned = actions.filter("not deleted").select(*updates.columns)
    stored = catalogue.latest()
    if (
        not catalogue.versions()
        or not cleaned.exceptAll(stored).union(stored.exceptAll(cleaned)).isEmpty()
    ):
        catalogue.write(catalogue.next_version(), cleaned)
    return actions.select("local_update_id", "approval", "declined_as", "deleted")


@job
def cleanup_inactive_hosts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Find hosts that exceed the inactivity threshold, and write the service table without them."""
    services = read_table(spark, data_dir, "host_services")
    out = resolve_output_folder(spark, out_dir, "cleanup_inactive_hosts")
    inactive_hosts = save_table(
        summarize_host_activity(services, policy).filter("inactive").drop("inactive"),
        f"{out}/inactive_hosts",
    )
    save_table(without_hosts(services, inactive_hosts), f"{out}/services")
    return inactive_hosts


@job
def cleanup_unneeded_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the list of content files that no live update references, and report their total size."""
    updates, entries = read_tables(spark, data_dir, "patch_updates", "share_entries")
    unneeded_files = with_reference_counts(content_files(entries), updates).filter(
        "live_updates = 0"
    )
    out = resolve_output_folder(spark, out_dir, "cleanup_unneeded_files")
    files_to_delete = save_table(
        unneeded_files.select("full_path", "size_bytes", "declined_updates"),
        f"{out}/files_to_delete",
    )
    totals = files_to_delete.selectExpr(
        "count(*) as files", "coalesce(sum(size_bytes), 0) as bytes_freed"
    )
    _log.info(
        "Deleting %d files frees %d bytes",
        *save_table(totals, f"{out}/space_freed").first(),
    )
    return files_to_delete


@job
def update_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing content files that the server must download again for its live updates."""
    updates, entries = read_tables(spark, data_dir, "patch_updates", "share_entries")
    return find_missing_content(updates, content_files(entries))


@job
def update_replacement_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each update's supersedence chain to its final successor."""
    return resolve_final_successors(read_table(spark, data_dir, "patch_updates"))


def _explode_content_paths() -> Column:
    """Explode an update's content files into one row per distinct lowercase ``path_key``."""
    return F.explode(lower_case_set("content_files")).alias("path_key")


def _decline(updates: DataFrame, condition: Column, reason: str) -> DataFrame:
    should_decline = ~is_declined() & condition
    return updates.withColumns(
        {
            "approval": F.when(should_decline, DECLINED).otherwise(F.col("approval")),
            "declined_as": F.when(should_decline, reason).otherwise(
                F.col("declined_as")
            ),
        }
    )
