"""Tests for physical plan properties that query results alone cannot verify."""

import re
from unittest.mock import patch

import pytest

from clerkwork.operators import graph
from clerkwork.plans.audit.sheets import audit_sheet_check
from clerkwork.plans.crawl import link_graph, news
from clerkwork.plans.feeds.merging import parse_feed_items
from clerkwork.plans.games.races import race_winners
from clerkwork.plans.inbox.probes import membership_probe
from clerkwork.plans.ledger.balances import totals
from clerkwork.plans.share.inventory import file_inventory
from clerkwork.plans.sites.report import sort_and_join_members
from clerkwork.sources.tables import read_table
from tests.support import create_folder_with_files, session_settings


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


def steps(plan: str, operator_name: str) -> list[str]:
    """Return the detail section of each operator with the given name in a formatted plan."""
    return re.findall(rf"(?ms)^\(\d+\) {operator_name}\b.*?^$", plan)


@pytest.mark.parametrize(
    "job", [audit_sheet_check, race_winners, membership_probe, file_inventory]
)
def test_per_file_jobs_do_not_shuffle(spark, data_dir, plan_of, job):
    assert steps(plan_of(job(spark, data_dir)), "Exchange") == []


def test_link_extraction_runs_in_jvm_without_shuffling_bodies(spark, data_dir, plan_of):
    plan = plan_of(link_graph.article_links(spark, data_dir))
    [scan], [shuffle] = steps(plan, "Scan"), steps(plan, "Exchange")
    assert "EqualTo(spider,articles)" in scan and "form_data" not in scan
    assert "body#" not in shuffle and "Python" not in plan


def test_all_outlets_and_all_feed_formats_share_one_scan(spark, data_dir, plan_of):
    articles_df = news.scrape_articles(
        read_table(spark, data_dir, "crawl_pages"), *news.OUTLETS
    )
    plan = plan_of(news.select_valid_news_items(articles_df))
    assert (
        len(steps(plan, "Scan"))
        == len(steps(plan, "ArrowEvalPython"))
        == plan.count("from_json")
        == 1
    )
    assert (
        len(
            steps(
                plan_of(parse_feed_items(read_table(spark, data_dir, "share_entries"))),
                "Scan",
            )
        )
        == 1
    )


def test_file_inventory_does_not_open_files(spark, tmp_path, plan_of):
    assert "Python" not in plan_of(
        file_inventory(
            spark, "unused", create_folder_with_files(tmp_path / "share", {"a": "text"})
        )
    )


def test_shortest_paths_iteration_shuffles_edges_once(spark, plan_of):
    edges_df = spark.range(100).selectExpr(
        "id as source", "id + 1 as target", "1 as length"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(
            graph, "stage_measured", wraps=graph.stage_measured
        ) as stage_spy:
            graph.find_shortest_paths(spark.range(94, 95).toDF("node"), edges_df)
        first_iteration_df = stage_spy.call_args_list[0].args[0]
        first_iteration_df.collect()
    assert len(steps(plan_of(first_iteration_df), "ReusedExchange")) == 4


def test_duplicate_events_trigger_aqe_skew_join(spark, plan_of, as_if_large):
    events_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) as event_id"
    )
    events_df = events_df.selectExpr(
        "event_id",
        "event_id % 50 as ledger_id",
        "timestamp_ntz '2020-01-01 00:00:00' as event_time",
        "if(event_id % 9 = 1, 'remove', 'add') as event_kind",
        "event_id as txn_id",
        "'text' as txn_text",
        "'1' as amount_text",
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "400",
    }
    with session_settings(spark, low_threshold_conf):
        result_df = totals(events_df)
        assert {row.ledger_id: row.entries for row in result_df.collect()}[0] == 1
    assert "skew=true" in plan_of(result_df)


def test_report_sort_and_shuffle_exclude_member_lists(spark, plan_of):
    shared_columns = ["id as site_id", "string(id) as group", "string(id) as users"]
    sort_columns = ["-id as root_id", "id as object_id", "id as entry_no"]
    grants_df = spark.range(9).selectExpr(
        *shared_columns, *sort_columns, "string(id) as principal_type"
    )
    plan = plan_of(
        sort_and_join_members(grants_df, spark.range(9).selectExpr(*shared_columns))
    )
    [sort], [shuffle] = steps(plan, "Sort"), steps(plan, "Exchange")
    assert "members#" in plan and "members#" not in sort + shuffle
