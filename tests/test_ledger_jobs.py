"""Tests for batch and streaming ledger processing, using synthetic events."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from clerkwork.plans.ledger import analysis, balances, monthly, saved_state
from clerkwork.plans.ledger.events import get_accepted_adds
from clerkwork.sources.journal import Journal
from clerkwork.sources.tables import read_table
from tests.support import (
    NOON,
    TableBuilder,
    assert_matches_sql,
    assert_rows,
    failing_after,
)

VALID_AMOUNTS = {
    "+30.00": "30",
    "\xa0-12.5\t": "-12.5",
    "-0": "0",
    "0.50": "0.5",
    "999999999999.99": "999999999999.99",
}
INVALID_AMOUNTS = [None, " ", "1e3", "1.005", ".5", "٣", "1234567890123"]


@pytest.fixture
def events(tables) -> list[dict]:
    """Generate events with few distinct transaction IDs and timestamps to force removals, collisions and ties."""
    rng = random.Random(6)
    records = [
        {
            "event_id": event_id,
            "ledger_id": rng.choice([1, 1, 2, 3]),
            "event_time": NOON + timedelta(days=20 * rng.randrange(6)),
            "event_kind": rng.choice(["add", "add", "add", "add", "remove", "ADD"]),
            "txn_id": rng.randrange(12),
            "txn_text": rng.choice([' a"\\\x1f\n', "é", "b", "\u3000"]),
            "amount_text": rng.choice([*VALID_AMOUNTS] * 3 + INVALID_AMOUNTS),
        }
        for event_id in range(500)
    ]
    records.append(
        {**records[0], "event_id": 500, "ledger_id": 4, "event_kind": "other"}
    )
    tables.add("ledger_events", *records, *records[::3])
    return sorted(records, key=lambda event: (event["event_time"], event["event_id"]))


def replay(events: list[dict]):
    """Apply each valid event and yield it with a snapshot of its ledger's resulting entries."""
    ledgers = defaultdict(list)
    for event in events:
        entries = ledgers[event["ledger_id"]]
        if event["event_kind"] == "remove":
            entries[:] = [entry for entry in entries if entry["id"] != event["txn_id"]]
        elif (
            event["event_kind"] == "add"
            and event["txn_text"].strip()
            and event["amount_text"] in VALID_AMOUNTS
        ):
            entries.append(
                {
                    "id": event["txn_id"],
                    "text": event["txn_text"],
                    "amount": json.loads(VALID_AMOUNTS[event["amount_text"]]),
                }
            )
        else:
            continue
        yield event, list(entries)


def test_running_balance_matches_sequential_replay(spark, tables, events):
    expected = []
    for event, entries in replay(events):
        amounts = [Decimal(str(entry["amount"])) for entry in entries]
        totals = (
            sum(amounts),
            sum(a for a in amounts if a > 0),
            -sum(a for a in amounts if a < 0),
        )
        expected.append(
            (event["event_id"], event["ledger_id"], event["event_time"], *totals)
        )
    assert_rows(balances.ledger_running_balance(spark, tables.path), expected)


def test_saved_state_matches_exact_json_and_round_trips(spark, tables, events):
    final_state = {4: []} | {
        event["ledger_id"]: entries for event, entries in replay(events)
    }
    chunks = [
        (ledger_id, n // 5 + 1, entries[n : n + 5])
        for ledger_id, entries in final_state.items()
        for n in range(0, len(entries) or 1, 5)
    ]
    expected = [
        (
            ledger_id,
            n,
            len(chunk),
            json.dumps(chunk, separators=(",", ":"), ensure_ascii=False),
        )
        for ledger_id, n, chunk in chunks
    ]
    assert_rows(
        saved_state.ledger_state_save(spark, tables.path, piece_size=5), expected
    )

    tables.add_files(
        {
            f"{row.ledger_id}.ledger.json": row.state
            for row in saved_state.ledger_state_save(spark, tables.path).collect()
        }
    )
    totals = [
        (f"{row.ledger_id}.ledger.json", "ok", *row[1:5])
        for row in balances.ledger_totals(spark, tables.path).collect()
    ]
    assert_rows(saved_state.ledger_state_load(spark, tables.path), totals)


def test_state_load_quarantines_corrupt_files(spark, tables, out):
    # Deliberately malformed saved state.
    edge_case_json = '[{"id":1,"text":"a","amount":-1.005},{"amount":"7"},{"amount":1e12},{"amount":999999999999.996},{}]'
    tables.add_files(
        {
            "a.ledger.json": None,
            "b.ledger.json": "null",
            "c.ledger.json": "[{}][]",
            "d.ledger.json": edge_case_json,
        }
    )
    loaded_df = saved_state.ledger_state_load(spark, tables.path, out).select(
        "status", "entries", "income", "expense"
    )
    assert_rows(
        loaded_df,
        [
            ("absent", 0, 0, 0),
            *[("broken", None, None, None)] * 2,
            ("ok", 5, 10**12, Decimal("1.01")),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{out}/quarantine"),
        [("b.ledger.json", "null"), ("c.ledger.json", "[{}][]")],
    )
    assert_rows(
        spark.read.parquet(f"{out}/entries").filter("entry_no = 1"),
        [("d.ledger.json", 1, 1, "a", Decimal("-1.01"))],
    )


def test_replay_writes_entries_and_quarantine(spark, tables, events, out):
    balances.ledger_replay(spark, tables.path, out)
    balances.ledger_replay(spark, tables.path, out)
    assert_matches_sql(
        spark.read.parquet(f"{out}/entries"), "ledger_replay", tables.path
    )
    assert_matches_sql(
        spark.read.parquet(f"{out}/quarantine"), "ledger_rejects", tables.path
    )


def test_monthly_merge_resumes_after_failure_and_is_idempotent(
    spark, tables, events, out
):
    store = monthly.open_monthly_store(spark, out)
    august_rows = monthly.ledger_monthly_merge(
        spark, tables.path, out, through="2020-08-31"
    ).collect()
    assert {row.month for row in august_rows} == {date(2020, 8, 1)}
    with failing_after(Journal, "append"):
        monthly.ledger_monthly_merge(spark, tables.path, out)
    assert_rows(monthly.build_monthly_statement(store.table.current()), august_rows)
    for _ in range(2):
        assert_matches_sql(
            monthly.ledger_monthly_merge(spark, tables.path, out),
            "ledger_monthly_merge",
            tables.path,
        )
    assert store.table.history.versions() == [0, 1]
    assert_rows(
        store.entries().select("event_id"),
        balances.ledger_replay(spark, tables.path).select("event_id"),
    )


def test_monthly_merge_applies_mid_month_and_late_arriving_events(spark, tmp_path, out):
    def remove(event_id: int, event_time: datetime, txn_id: int) -> dict:
        return {
            "event_id": event_id,
            "ledger_id": 1,
            "event_time": event_time,
            "event_kind": "remove",
            "txn_id": txn_id,
        }

    july, august, september = (datetime(2020, month, 1) for month in (7, 8, 9))
    batches = [
        [add(1, july, "a", "10"), add(2, august, "b", "15")],
        [
            add(4, august.replace(day=20), "c", "500"),
            remove(5, august.replace(day=21), 1),
            add(6, september, "d", "5"),
        ],
        [
            add(3, july.replace(day=9), "late", "7"),
            remove(7, september, 1),
            add(2, august, "b", "15"),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        merged_df = monthly.ledger_monthly_merge(
            spark,
            TableBuilder(tmp_path / str(batch_id)).add("ledger_events", *batch),
            out,
        )
    expected = [
        (july.date(), 2, 0, 2, 17),
        (august.date(), 2, 1, 3, 522),
        (september.date(), 1, 0, 4, 527),
    ]
    assert_rows(merged_df.drop("ledger_id"), expected)


def test_quantiles_are_within_rank_error_tolerance(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    amounts_by_group = defaultdict(list)
    for event in (
        get_accepted_adds(read_table(spark, data_dir, "ledger_events"))
        .filter("amount != 0")
        .distinct()
        .collect()
    ):
        amounts_by_group[
            event.event_time.date().replace(day=1),
            "income" if event.amount > 0 else "expense",
        ].append(abs(event.amount))
    estimates = analysis.ledger_amount_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in estimates],
        [(*key, len(amounts)) for key, amounts in amounts_by_group.items()],
    )
    for row in estimates:
        amounts = sorted(amounts_by_group[row.month, row.side])
        for name, quantile in analysis.QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * row.entries) <= 0.002 * row.entries + 1
                for rank in ranks
            )


def test_sign_model_meets_first_word_baseline_on_holdout(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    entries = analysis.get_labelled_entries(
        read_table(spark, data_dir, "ledger_events")
    ).collect()
    holdout = {
        row.event_id: row for row in entries if row.event_time >= datetime(2020, 11, 1)
    }
    expense_scores = Counter()
    for row in entries:
        expense_scores[row.wording.split(" ")[0]] += (row.event_id not in holdout) * (
            1 if row.is_expense else -1
        )
    baseline = sum(
        row.is_expense == (expense_scores[row.wording.split(" ")[0]] >= 0)
        for row in holdout.values()
    ) / len(holdout)

    predictions = analysis.ledger_sign_model(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in predictions],
        [(row.event_id, row.is_expense) for row in holdout.values()],
    )
    assert len(
        {(holdout[row.event_id].wording, row.predicted_expense) for row in predictions}
    ) == len({row.wording for row in holdout.values()})
    assert (
        sum(row.is_expense == row.predicted_expense for row in predictions)
        / len(predictions)
        >= baseline - 0.01
    )


def add(event_id: int, event_time: datetime, text: str, amount: str) -> dict:
    txn_fields = {"txn_id": event_id, "txn_text": text, "amount_text": amount}
    return {
        "event_id": event_id,
        "ledger_id": 1,
        "event_time": event_time,
        "event_kind": "add",
        **txn_fields,
    }


def test_quantiles_return_observed_amounts_and_ignore_duplicates_and_zeros(
    spark, tables
):
    amounts = ["0", "-0.01", "0.10", "0.20", "999999999999.99", "ten"]
    tables.add(
        "ledger_events",
        *[add(n, NOON, "x", amount) for n, amount in enumerate(amounts)] * 2,
    )
    cent = Decimal("0.01")
    max_amount = Decimal("999999999999.99")
    expected = [
        ("expense", 1, cent, cent, cent),
        ("income", 3, Decimal("0.20"), max_amount, max_amount),
    ]
    assert_rows(
        analysis.ledger_amount_quantiles(spark, tables.path).drop("month"), expected
    )


def test_sign_model_detects_wrong_sign_given_training_data(spark, tables):
    holdout_time = datetime(2020, 11, 1)
    tables.add(
        "ledger_events",
        *[add(1, holdout_time, "\tSALARY june", "-9")] * 2,
        add(2, holdout_time, "rent", "0"),
        add(3, holdout_time, "é", "4"),
    )
    assert_rows(
        analysis.ledger_sign_model(spark, tables.path),
        [(1, True, True), (3, False, True)],
    )
    training_entries = [("salary may", "9")] * 3 + [("rent", "-5")] * 4
    tables.add(
        "ledger_events",
        *[add(n, NOON, *entry) for n, entry in enumerate(training_entries, 10)],
    )
    assert_rows(
        analysis.ledger_sign_model(spark, tables.path),
        [(1, True, False), (3, False, True)],
    )
