"""Check that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from decimal import Decimal
from pathlib import Path

import pytest

from clerkwork.catalog import get_all_jobs
from clerkwork.sources.journal import Journal
from clerkwork.sources.store import KeyedTable, VersionedTable
from clerkwork.streaming.crawl import stream_article_items, stream_request_dedupe
from clerkwork.streaming.ledger import stream_ledger_totals
from clerkwork.streaming.tallies import stream_score_tally, stream_service_status
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows,
    failing_after,
    make_fetch,
    read_stored_rows,
)


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_ledger_totals", "ledger_events"),
        ("stream_service_status", "host_services"),
        ("stream_score_tally", "share_entries"),
    ],
)
def test_stream_matches_sql_after_out_of_order_input_and_two_crashes(
    spark, odd_data, tables, out, name, table
):
    rows = read_stored_rows(odd_data, table)
    job = get_all_jobs()[name]
    random.Random(8).shuffle(rows)
    tables.add(table, *rows[0::4])
    assert_matches_sql(job(spark, tables.path, out), name, tables.path)

    for offset in (1, 2, 3):
        tables.add(table, *rows[offset::4])
    with failing_after(KeyedTable, "upsert"):
        job(spark, tables.path, out, files_per_batch=1)
    with failing_after(
        *(
            (Journal, "append")
            if table == "ledger_events"
            else (VersionedTable, "write")
        )
    ):
        job(spark, tables.path, out, files_per_batch=1)
    assert_matches_sql(
        job(spark, tables.path, out, files_per_batch=1), name, tables.path
    )


def test_request_deduplication_state_survives_crashes_and_restarts(spark, tables, out):
    tables.add(
        "crawl_pages",
        make_fetch("u", None, fetch_id=5),
        make_fetch("u", None, fetch_id=6, form_data=""),
    )
    stream_request_dedupe(spark, tables.path, out)
    tables.add(
        "crawl_pages",
        make_fetch("u", None, fetch_id=1),
        make_fetch("U", None, fetch_id=2),
        make_fetch("u", None, "form", fetch_id=3),
    )
    for failure_point in ((Journal, "append"), (VersionedTable, "write")):
        with failing_after(*failure_point):
            stream_request_dedupe(spark, tables.path, out)
    tables.add("crawl_pages", make_fetch("U", None, fetch_id=0))
    expected = [
        ("articles", "u", "", 5),
        ("articles", "U", "", 2),
        ("form", "u", "", 3),
    ]
    for _ in range(2):
        assert_rows(stream_request_dedupe(spark, tables.path, out), expected)
    assert not Path(out, "checkpoint/state").exists()


def test_out_of_order_remove_deletes_only_earlier_adds(spark, tables):
    def make_event(
        event_id: int,
        kind: str,
        txn_id: int,
        amount: str | None = None,
        ledger_id: int = 1,
    ) -> dict:
        txn_fields = {"txn_id": txn_id, "txn_text": "text", "amount_text": amount}
        return {
            "event_id": event_id,
            "ledger_id": ledger_id,
            "event_time": NOON,
            "event_kind": kind,
            **txn_fields,
        }

    tables.add(
        "ledger_events",
        make_event(5, "remove", 1),
        make_event(1, "add", 2, " -2.5 "),
        make_event(9, "ADD", 1, "4", 2),
    )
    tables.add(
        "ledger_events",
        make_event(4, "add", 1, "100"),
        make_event(6, "add", 1, "+7"),
        make_event(1, "add", 2, " -2.5 "),
    )
    tables.add(
        "ledger_events", make_event(7, "add", 3, "1e3"), make_event(8, "add", 3, "0")
    )
    expected = [(1, 3, Decimal("4.5"), 7, Decimal("2.5")), (2, 0, 0, 0, 0)]
    assert_rows(stream_ledger_totals(spark, tables.path, files_per_batch=1), expected)


def test_late_arriving_poll_updates_only_first_seen_time(spark, tables):
    def make_polls(*rows: tuple) -> list[dict]:
        return [
            dict(
                zip(["machinename", "service_name", "polled_at", "service_status"], row)
            )
            for row in rows
        ]

    early_ts = NOON.replace(day=2)
    late_ts = NOON.replace(day=9)
    first_batch = make_polls(
        ("PC", "Dns", late_ts, "Stopped"),
        ("pc", "DNS", late_ts, None),
        ("pc", "dns ", late_ts, None),
    )
    second_batch = make_polls(
        ("pc", "dns", late_ts, "Running"),
        ("pc", "dns", early_ts, "Paused"),
        ("pc", "gone", early_ts, "Paused"),
    )
    for batch in (first_batch, second_batch):
        tables.add("host_services", *batch)
    expected = [
        ("pc", "dns", "Running", early_ts, late_ts),
        ("pc", "dns ", None, late_ts, late_ts),
        ("pc", "gone", "Paused", early_ts, early_ts),
    ]
    assert_rows(stream_service_status(spark, tables.path, files_per_batch=1), expected)


def test_score_tally_counts_each_colour_once_per_race(spark, tables):
    tables.add_files(
        {
            "g/1.race": "red 231\nred 231\nblue 231\nRed 5",
            "g/2.race": None,
            "g/3.RACE": "red 999",
        }
    )
    tables.add_files({"g/4.race": "red 230\nblue x", "h/1.race": "red\t300 more"})
    expected = [
        ("g", "red", 2, 1),
        ("g", "blue", 1, 1),
        ("g", "Red", 1, 0),
        ("h", "red", 1, 1),
    ]
    assert_rows(stream_score_tally(spark, tables.path, files_per_batch=1), expected)


def test_article_feed_appends_only_new_items(spark, tables, out):
    html = "<h1>T</h1><li id=footer-info-lastmod>1 May 2020, at 00:00"
    tables.add(
        "crawl_pages",
        make_fetch("u", None, fetch_id=1),
        make_fetch("", html, fetch_id=2),
    )
    assert stream_article_items(spark, tables.path, out).isEmpty()
    for fetch_id in (3, 4):
        tables.add("crawl_pages", make_fetch("u", html, fetch_id=fetch_id))
        stream_article_items(spark, tables.path, out)
    assert_rows(
        stream_article_items(spark, tables.path, out).select("fetch_id"), [(3,), (4,)]
    )
