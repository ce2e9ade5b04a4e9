"""Test the invariants shared by all jobs and the command-line interface."""

import pytest

from clerkwork.__main__ import build_parser, main
from clerkwork.catalog import get_all_jobs
from clerkwork.sources.schemas import TABLES
from tests.support import (
    TableBuilder,
    assert_matches_sql,
    started_together,
    read_csv_output,
)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    tables = TableBuilder(tmp_path_factory.mktemp("empty"))
    jobs = get_all_jobs()
    for table in TABLES:
        tables.add(table)
    with started_together(
        request, lambda name: jobs[name](spark, tables.path).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", get_all_jobs())
def test_empty_tables_produce_empty_result(empty_runs, name):
    rows = empty_runs[name].result()
    summary_row_counts = {"update_cleanup_run": 5, "hr_report_run": 9}
    assert [row[2:] for row in rows] == [(0, 0)] * summary_row_counts.get(name, 0)


def test_job_parameters_map_to_cli_options():
    parser = build_parser()
    assert parser.parse_args(
        ["ledger_pair_sum", "data", "--targets", "5", "7"]
    ).targets == [5, 7]
    options = vars(
        parser.parse_args(["site_permission_report", "data", "--item-level"])
    )
    assert options == {
        "job": "site_permission_report",
        "data_dir": "data",
        "result": None,
        "item_level": True,
    }


def test_cli_runs_job_and_writes_outputs(spark, sample_data, out):
    data_dir = str(sample_data / "sf0.001")
    main(["folder_acl_report", data_dir, "--out-dir", out, "--result", f"{out}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{out}/result"), "folder_acl_report", data_dir
    )
    assert read_csv_output(f"{out}/folder_acl_csv")
