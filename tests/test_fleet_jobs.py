"""Tests for the update server cleanup and service inventory jobs."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clerkwork.plans.fleet import cleanup, outages, retention, run_log, services
from clerkwork.sources.schemas import TABLES
from clerkwork.sources.store import VersionedTable
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows,
    read_stored_rows,
    read_csv_output,
    read_text_output,
)


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


def count_logged_errors(spark, output_dir: str) -> int:
    lines_df = spark.read.text(f"{output_dir}/log").selectExpr(
        "'run' as full_path", "value as line"
    )
    return run_log.summarize_runs(lines_df).first().errors


def fail(rows, *_):
    return rows.filter(F.raise_error(F.lit("made to fail")).isNull())


def test_cleanup_outputs_match_summary(spark, data_dir, out):
    summary = {
        row.step: row
        for row in cleanup.update_cleanup_run(spark, data_dir, out).collect()
    }
    retained_ids = {
        row.local_update_id for row in spark.read.parquet(f"{out}/updates").collect()
    }
    deleted_ids = [
        int(line.split()[-1])
        for line in read_text_output(f"{out}/deleted_updates_log").splitlines()
    ]
    assert len(deleted_ids) == summary["delete_obsolete"].affected > 0
    assert sorted([*retained_ids, *deleted_ids]) == sorted(
        row["local_update_id"] for row in read_stored_rows(data_dir, "patch_updates")
    )
    host_stats = summary["remove_hosts"]
    content_stats = summary["delete_content"]
    assert (
        spark.read.parquet(f"{out}/services").select(services.host()).distinct().count()
        == host_stats.examined - host_stats.affected
    )
    assert (
        spark.read.parquet(f"{out}/content_files").count()
        == content_stats.examined - content_stats.affected
    )
    assert "0 error(s) after 0 hours" in read_text_output(f"{out}/log")


def test_failed_steps_are_logged_and_rerun_recovers(spark, data_dir, out, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(retention, "decline_superseded", fail)
        patch.setattr(retention, "without_hosts", fail)
        summary = cleanup.update_cleanup_run(spark, data_dir, out).collect()
    assert [row.affected is None for row in summary] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert count_logged_errors(spark, out) == 2
    assert_matches_sql(
        cleanup.update_cleanup_run(spark, data_dir, out), "update_cleanup_run", data_dir
    )
    assert count_logged_errors(spark, out) == 0


def test_unreadable_catalogue_aborts_cleanup(spark, data_dir, tables, out):
    tables.add("host_services", *read_stored_rows(data_dir, "host_services"))
    with pytest.raises(cleanup.CleanupAbortedError):
        cleanup.update_cleanup_run(spark, tables.path, out)
    assert [path.name for path in Path(out).iterdir()] == ["log"]
    assert f"\t{run_log.RUN_STOPPED}\tError\t" in read_text_output(f"{out}/log")


def test_file_cleanup_step_can_be_skipped(spark, data_dir, out):
    assert (
        cleanup.update_cleanup_run(spark, data_dir, out, skip_files=True)
        .collect()[-1]
        .affected
        is None
    )
    assert (
        not Path(out, "content_files").exists() and count_logged_errors(spark, out) == 0
    )


def test_cleanup_is_idempotent(spark, data_dir, out):
    for _ in range(2):
        retention.cleanup_update_actions(spark, data_dir, out)
    catalogue = VersionedTable(spark, f"{out}/catalogue", TABLES["patch_updates"])
    cleaned_df = catalogue.latest()
    assert catalogue.versions() == [0]
    assert 0 < cleaned_df.count() < len(read_stored_rows(data_dir, "patch_updates"))
    assert_rows(
        retention.plan_update_actions(cleaned_df)
        .filter("not deleted")
        .select(*cleaned_df.columns),
        cleaned_df,
    )


def test_host_and_file_cleanup_write_remaining_services_and_space_freed(
    spark, data_dir, out
):
    inactive_hosts = {
        row.host
        for row in retention.cleanup_inactive_hosts(spark, data_dir, out).collect()
    }
    expected_services = [
        row.values()
        for row in read_stored_rows(data_dir, "host_services")
        if row["machinename"].lower() not in inactive_hosts
    ]
    assert_rows(spark.read.parquet(f"{out}/services"), expected_services)
    sizes = [
        row.size_bytes or 0
        for row in retention.cleanup_unneeded_files(spark, data_dir, out).collect()
    ]
    assert inactive_hosts and sizes
    assert_rows(spark.read.parquet(f"{out}/space_freed"), [(len(sizes), sum(sizes))])


def test_elapsed_time_rounds_half_to_even(spark, tables):
    log = (
        "2020-01-01 02:30:00\t8\tWarning\t\n"
        "2020-01-01 00:00:00\t08\tx\ty\tz\r\n"
        "2020-02-30 00:00:00\t99\tx\ty\n"
        "2020-01-02 00:00:00\t99\tshort"
    )
    tables.add_files({"/a/cleanup.log": log, "/b/cleanup.log": "no events"})
    assert_rows(
        run_log.cleanup_log_summary(spark, tables.path).drop("started_at"),
        [("/a/cleanup.log", 2, 1, 2, 150)],
    )


def test_service_export_accepts_hosts_columns_and_delimiter(spark, data_dir, out):
    hosts = sorted(
        {
            row["machinename"].upper()
            for row in read_stored_rows(data_dir, "host_services")
        }
    )[:3]
    exported = services.service_inventory_export(
        spark, data_dir, out, hosts, ["service_status", "host"], ";"
    ).collect()
    assert {row.host.upper() for row in exported} == set(hosts)
    assert [
        row["host"] for row in read_csv_output(f"{out}/services_csv", ";")
    ] == sorted(row.host for row in exported)
    assert read_text_output(f"{out}/services_text").splitlines() == sorted(
        f"{row.service_status or ''}\t{row.host}" for row in exported
    )


def test_outages_include_stopped_unknown_and_missing_services(
    spark, tables, as_if_large
):
    poll_times = [NOON + timedelta(seconds=10.9 * n) for n in range(6)]
    statuses = {"R": "Running", "r": "running", "S": "Stopped", "?": None}
    polls = {
        ("PC", "steady"): "RRRRRR",
        ("pc", "Flaky"): "SR?-Rr",
        ("PC", "flaky"): "-S----",
        ("pc", "new"): "---R--",
    }
    rows = [
        {
            "machinename": machine,
            "service_name": name,
            "polled_at": polled_at,
            "service_status": statuses[status_code],
        }
        for (machine, name), status_codes in polls.items()
        for polled_at, status_code in zip(poll_times, status_codes)
        if status_code != "-"
    ]
    expected = [
        ("pc", "flaky", poll_times[0], poll_times[1], 1, 10),
        ("pc", "flaky", poll_times[2], poll_times[4], 2, 21),
        ("pc", "flaky", poll_times[5], None, 1, 0),
        ("pc", "new", poll_times[4], None, 2, 10),
    ]
    assert_rows(
        outages.service_outage_periods(spark, tables.add("host_services", *rows * 2)),
        expected,
    )
