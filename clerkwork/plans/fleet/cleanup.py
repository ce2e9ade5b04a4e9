"""End-to-end cleanup pipeline for the update server.

A failed step is logged and counted, and the run continues from the last valid catalogue. The run
aborts only if the list of obsolete updates cannot be read. Inputs are never modified and outputs
are overwritten, so an interrupted run is safe to retry.
"""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.plans.fleet import retention
from clerkwork.plans.fleet.retention import RetentionPolicy
from clerkwork.plans.fleet.run_log import (
    DELETE_FAILED,
    RUN_STOPPED,
    STEP_FAILED,
    RunLog,
)
from clerkwork.sources.sinks import save_table, run_concurrently, write_lines
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder, stage_measured

STEPS = (
    "decline_expired",
    "decline_superseded",
    "delete_obsolete",
    "remove_hosts",
    "delete_content",
)

# The columns required by the decline steps. Only these are staged between steps.
_DECISION_COLUMNS = (
    "local_update_id",
    "approval",
    "released_at",
    "expires_at",
    "superseded_by",
)
_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


class CleanupAbortedError(RuntimeError):
    """Raised when the obsolete updates cannot be determined. Nothing has been deleted."""


class CleanupRun:
    """A single cleanup run that tracks update decisions and the row counts of completed steps."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out: str, policy: RetentionPolicy
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out
        self.policy = policy
        self.log = RunLog()
        self._decisions: DataFrame | None = None
        self._obsolete_counts: dict | None = None
        self._cleaned: DataFrame | None = None
        self._counts: dict[str, dict] = {}

    def run(self, skip_files: bool) -> DataFrame:
        """Run the steps in order and return a summary. Failed or skipped steps have null counts."""
        try:
            self._attempt("decline_expired", self._decline_expired)
            self._attempt("decline_superseded", self._decline_superseded)
            obsolete_counts = self._list_obsolete()
            self._attempt(
                "delete_obsolete",
                lambda: self._delete_obsolete(obsolete_counts),
                DELETE_FAILED,
            )
            self._attempt("remove_hosts", self._remove_hosts)
            if not skip_files:
                self._attempt("delete_content", self._delete_content)
        finally:
            self.log.finish()
            write_lines(
                self._one_row(), F.explode(F.lit(self.log.lines)), f"{self.out}/log"
            )
        return self._one_row().select(F.inline(F.array(*map(self._summary, STEPS))))

    def _attempt(
        self, step: str, action: Callable[[], dict], failure_event: int = STEP_FAILED
    ) -> None:
        try:
            self._counts[step] = counts = action()
        except _SPARK_EXCEPTIONS as error:
            self.log.note(f"{step} failed: {error}", failure_event)
        else:
            self.log.note(
                f"{step} affected {counts['affected']} of {counts['examined']}"
            )

    def _decline_expired(self) -> dict:
        return self._record(
            retention.decline_expired(self._decided(), self.policy), "expired"
        )

    def _decline_superseded(self) -> dict:
        return self._record(retention.decline_superseded(self._decided()), "superseded")

    def _record(self, decisions: DataFrame, reason: str) -> dict:
        obsolete_count = F.count_if(retention.is_obsolete(self.policy))
        self._decisions, counts = stage_measured(
            decisions,
            obsolete=obsolete_count,
            **_count_metrics(F.col("declined_as") == reason),
        )
        self._obsolete_counts = {
            "examined": counts["examined"],
            "affected": counts["obsolete"],
        }
        return counts

    def _list_obsolete(self) -> dict:
        metrics = _count_metrics(retention.is_obsolete(self.policy))
        try:
            return (
                self._obsolete_counts
                or self._decided().agg(*metrics.values()).first().asDict()
            )
        except _SPARK_EXCEPTIONS as error:
            self.log.note(
                f"The list of obsolete updates cannot be read: {error}", RUN_STOPPED
            )
            raise CleanupAbortedError(f"See the log in {self.out}/log.") from error

    def _delete_obsolete(self, counts: dict) -> dict:
        decisions = self._decided()
        is_obsolete = retention.is_obsolete(self.policy)
        newly_declined = decisions.filter("declined_as != 'earlier'").selectExpr(
            "local_update_id", "approval as decision"
        )
        updates = self._catalogue().join(newly_declined, "local_update_id", "left")
        updates = updates.withColumn(
            "approval", F.coalesce("decision", "approval")
        ).drop("decision")
        log_line = self.log.line_about(
            F.format_string("Deleted update %d", "local_update_id")
        )
        self._cleaned = save_table(updates.filter(~is_obsolete), f"{self.out}/updates")
        write_lines(
            decisions.filter(is_obsolete), log_line, f"{self.out}/deleted_updates_log"
        )
        return counts

    def _remove_hosts(self) -> dict:
        services = read_table(self.spark, self.data_dir, "host_services")
        hosts, counts = _stage_with_counts(
            retention.summarize_host_activity(services, self.policy).drop("polls"),
            F.col("inactive"),
        )
        save_table(
            retention.without_hosts(services, hosts.filter("inactive")),
            f"{self.out}/services",
        )
        return counts

    def _delete_content(self) -> dict:
        content = retention.content_files(
            read_table(self.spark, self.data_dir, "share_entries")
        )
        is_unused = F.expr("live_updates + declined_updates = 0")
        content_refs, counts = _stage_with_counts(
            retention.with_reference_counts(content, self._catalogue()), is_unused
        )
        run_concurrently(
            self.spark,
            lambda: save_table(
                content_refs.filter(~is_unused).select(*content.columns),
                f"{self.out}/content_files",
            ),
            lambda: save_table(
                content_refs.filter(is_unused).select(*content.columns),
                f"{self.out}/deleted_content_files",
            ),
        )
        return counts

    def _catalogue(self) -> DataFrame:
        return (
            read_table(self.spark, self.data_dir, "patch_updates")
            if self._cleaned is None
            else self._cleaned
        )

    def _decided(self) -> DataFrame:
        if self._decisions is None:
            return retention.with_decline_reason(
                self._catalogue().select(*_DECISION_COLUMNS)
            )
        return self._decisions

    def _summary(self, step: str) -> Column:
        step_counts = self._counts.get(step, {})
        count_cols = [
            F.lit(step_counts.get(name)).cast("bigint").alias(name)
            for name in ("examined", "affected")
        ]
        return F.struct(
            F.lit(STEPS.index(step) + 1).alias("step_no"),
            F.lit(step).alias("step"),
            *count_cols,
        )

    def _one_row(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1)


@job
def update_cleanup_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_files: bool = False,
    policy: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Run the full cleanup, from declining updates to deleting unused files, and summarize each step.

    Writes the cleaned updates, services and content file list, a log line for each deleted update,
    and the run log. Set ``skip_files`` to skip the content deletion step.
    """
    return CleanupRun(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir, "update_cleanup_run"),
        policy,
    ).run(skip_files)


def _count_metrics(is_affected: Column) -> dict[str, Column]:
    return {
        "examined": F.count("*").alias("examined"),
        "affected": F.count_if(is_affected).alias("affected"),
    }


def _stage_with_counts(df: DataFrame, is_affected: Column) -> tuple[DataFrame, dict]:
    return stage_measured(df, **_count_metrics(is_affected))
