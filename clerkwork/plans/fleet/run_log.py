"""Cleanup run logs, stored as tab-separated lines of timestamp, event ID, level and message."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_iso_timestamp, seconds_between
from clerkwork.sources.share import explode_file_lines, filter_files_by_name, read_share

# Event IDs and their log levels.
PROGRESS = 1
DELETE_FAILED = 8
STEP_FAILED = 99
RUN_STOPPED = 100
LEVELS = {
    PROGRESS: "Information",
    DELETE_FAILED: "Warning",
    STEP_FAILED: "Error",
    RUN_STOPPED: "Error",
}
ERROR_EVENTS = (DELETE_FAILED, STEP_FAILED, RUN_STOPPED)

_log = logging.getLogger(__name__)


class RunLog:
    """Buffers run-level events on the driver. Per-row lines are built with ``line_about`` and written by Spark."""

    def __init__(self) -> None:
        self.started = datetime.now(UTC)
        self.lines: list[str] = []
        self.errors = 0

    def note(self, message: str, event_id: int = PROGRESS) -> None:
        self.errors += event_id in ERROR_EVENTS
        self.lines.append(_format_log_prefix(event_id) + " ".join(message.split()))
        _log.log(logging.ERROR if event_id in ERROR_EVENTS else logging.INFO, message)

    def line_about(self, message: Column) -> Column:
        return F.concat(F.lit(_format_log_prefix(PROGRESS)), message)

    def finish(self) -> None:
        """Log the error count and the total elapsed time, expressed both in hours and in minutes."""
        minutes = (datetime.now(UTC) - self.started).total_seconds() / 60
        self.note(
            f"Finished with {self.errors} error(s) after {minutes / 60:.0f} hours ({minutes:.0f} minutes)"
        )


def summarize_runs(log_lines: DataFrame) -> DataFrame:
    """Return each log file's start time, event count, error count and elapsed time, skipping malformed lines."""
    events = (
        log_lines.select("full_path", F.split("line", "\t", 4).alias("fields"))
        .filter("size(fields) = 4")
        .select(
            "full_path",
            parse_iso_timestamp(F.get("fields", 0)).alias("time"),
            F.get("fields", 1).alias("event"),
        )
        .filter("time is not null")
    )
    elapsed_seconds = seconds_between(F.min("time"), F.max("time"))
    return events.groupBy("full_path").agg(
        F.min("time").alias("started_at"),
        F.count("*").alias("events"),
        F.count_if(
            F.col("event").isin([str(event_id) for event_id in ERROR_EVENTS])
        ).alias("errors"),
        F.bround(elapsed_seconds / 3600).cast("bigint").alias("elapsed_hours"),
        F.bround(elapsed_seconds / 60).cast("bigint").alias("elapsed_minutes"),
    )


@job
def cleanup_log_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Summarize each logged cleanup run with its error count and elapsed time in hours and in minutes."""
    return summarize_runs(
        explode_file_lines(
            filter_files_by_name(read_share(spark, data_dir, folder), "cleanup.log")
        )
    )


def _format_log_prefix(event_id: int) -> str:
    return f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}\t{event_id}\t{LEVELS[event_id]}\t"
