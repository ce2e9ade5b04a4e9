"""Tests for the file share, form submission and game jobs, using synthetic data."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from clerkwork.plans.games import races, scores
from clerkwork.plans.inbox import contact, probes
from clerkwork.plans.share import attachments, inventory, texts
from tests.support import (
    TableBuilder,
    assert_rows,
    create_folder_with_files,
    read_text_output,
)

GAME_FILES = {
    "g/scores.txt": "teal 4\nnot a score\n\t amber\t-1 extra\r\nteal 0\nTeal 9",
    "g/1.race": "teal 231\namber 231\nteal 231\nplum 100\nrust 1234567890",
    "g/2.race": "teal 230",
    "g/3.race": "mint 300\nteal 299",
}


def test_filesystem_scan_includes_empty_and_hidden_entries(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path / "share",
        {"a b/é,%20.txt": "x🙂\r\n\ny", "a b/deep/_empty.txt": "", ".hidden.gz": "hi"},
    )
    Path(folder, "void.d").mkdir()
    os.utime(Path(folder, ".hidden.gz"), (0, 86400))

    files_df = inventory.file_inventory(spark, "unused", folder)
    assert_rows(
        files_df.select("file_name", "size_bytes"),
        [("é,%20.txt", 9), ("_empty.txt", 0), (".hidden.gz", 2)],
    )
    assert files_df.filter("extension = 'gz'").first().modified_at == datetime(
        1970, 1, 2
    )
    totals_df = inventory.folder_inventory(spark, "unused", folder).select(
        "folder_path", "subfolders", "files", "total_bytes"
    )
    assert_rows(
        totals_df,
        [
            (f"{folder}/a b", 1, 2, 9),
            (f"{folder}/a b/deep", 0, 1, 0),
            (f"{folder}/void.d", 0, 0, 0),
        ],
    )
    assert_rows(
        texts.text_file_lines(spark, "unused", f"file://{folder}").drop("full_path"),
        [(1, "x🙂", 2), (2, "", 0), (3, "y", 1)],
    )
    encoded_df = (
        attachments.attachment_encode(spark, "unused", folder)
        .filter("payload_bytes < 3")
        .select("disposition", "encoded")
    )
    assert_rows(
        encoded_df,
        [
            ("attachment; filename= _empty.txt", ""),
            ("attachment; filename= .hidden.gz", "aGk=\n"),
        ],
    )


def test_text_write_append_is_idempotent(spark, tables, out):
    tables.add_files(
        {
            "/d/B.txt": None,
            "/d/a.txt": "1\r\n\n1",
            "/d/é.txt": "\tlone\rCR\r",
            "/e/x.txt": "",
            "top.txt": "t",
            "/d/n.TXT": "no",
        }
    )
    for _ in range(2):
        assert_rows(
            texts.text_write_append(spark, tables.path, out),
            [("/d", "1\n\n1\n\tlone\rCR\r\n", 4), ("", "t\n", 1)],
        )
    texts.text_write_append(spark, tables.path, out, plain=True)
    assert read_text_output(f"{out}/plain_text/folder=%2Fd") == "1\n\n1\n\tlone\rCR\r\n"


def test_dropped_or_non_string_fields_do_not_invalidate_submission(spark, tables):
    duplicate_key_json = '{"a": 1, "a": 2}'
    submissions = [
        f'{{"contact": {{"{name}": {duplicate_key_json}, "message": "hi"}}, "more": {duplicate_key_json}}}'
        for name in ("x", "name")
    ]
    routed_df = contact.contact_form_routing(
        spark, tables.add_files({"contact.jsonl": "\n".join(submissions)})
    )
    assert_rows(
        routed_df.select("outcome", "name", "message"), [("success", None, "hi")] * 2
    )


def test_outbox_contains_only_permitted_fields(spark, tables, out):
    submissions = [
        '{"contact": {"name": 5, "message": "hi", "admin": true}}',
        "",
        '{"contact": {"message": "\\u00a0"}}',
        '{"contact": {"x": 1}}',
    ]
    bad_requests = [
        '{"contact": {}}',
        '{"contact": "x"}',
        '{"contact": [{"message": "m"}]}',
        '[{"contact": {"message": "m"}}]',
        " ",
        submissions[0] + "x",
    ]
    tables.add_files({"contact.jsonl": "\n".join(submissions + bad_requests)})
    routed_df = contact.contact_form_routing(spark, tables.path, out).select(
        "line_no", "outcome"
    )
    assert_rows(
        routed_df,
        [
            (1, "success"),
            (3, "error"),
            (4, "error"),
            *[(n, "bad_request") for n in range(5, 11)],
        ],
    )
    expected_message = {
        "full_path": "contact.jsonl",
        "line_no": 1,
        "subject": "New message from ",
        "name": None,
        "email": None,
        "message": "hi",
    }
    assert json.loads(read_text_output(f"{out}/outbox")) == expected_message
    assert len(read_text_output(f"{out}/rejects").splitlines()) == 8


def test_membership_probe_reports_found_not_found_and_invalid(spark, tables):
    lines = [
        "007\t9 7 7",
        "-0\t0",
        "1\t2",
        "1\t2  1",
        "1\t1 ",
        "1\t" + "1" * 19,
        "5\t" + "4 " * 100_000 + "5",
    ]
    tables.add_files({"a.nums": "\r\n".join(lines)})
    expected = [
        (7, 3, "found"),
        (0, 1, "found"),
        (1, 1, "not found"),
        *[(None, None, "invalid")] * 3,
        (5, 100_001, "found"),
    ]
    assert_rows(
        probes.membership_probe(spark, tables.path).drop("full_path", "line_no"),
        expected,
    )


def test_tied_colours_each_win_once(spark, tables):
    expected = [
        ("g/1.race", "teal", 231, 2),
        ("g/1.race", "amber", 231, 2),
        ("g/3.race", "mint", 300, 1),
    ]
    assert_rows(races.race_winners(spark, tables.add_files(GAME_FILES)), expected)


def test_score_update_writes_plain_lines_in_original_order_and_reset_overwrites(
    spark, tables, tmp_path, out
):
    tables.add_files(GAME_FILES)
    scores.score_tally_update(
        spark,
        TableBuilder(tmp_path / "other").add_files({"old/scores.txt": "red 1"}),
        out,
    )
    for _ in range(2):
        scores.score_tally_update(spark, tables.path, out)
        assert (
            read_text_output(f"{out}/scores/game=g")
            == "teal 5\namber 0\nteal 1\nTeal 9\n"
        )
    assert read_text_output(f"{out}/scores/game=old") == "red 1\n"
    scores.score_tally_reset(spark, tables.path, out)
    assert (
        read_text_output(f"{out}/scores/game=g")
        == "Teal 0\namber 0\nmint 0\nplum 0\nteal 0\n"
    )
    assert not Path(out, "scores/game=old").exists()


def test_failed_update_preserves_existing_score_files(spark, tables, out, monkeypatch):
    scores.score_tally_update(spark, tables.add_files(GAME_FILES), out)
    failing_expr = "string(raise_error(colour)) as line"
    monkeypatch.setattr(
        scores, "_with_line", lambda df, _: df.selectExpr("*", failing_expr)
    )
    with pytest.raises(Exception, match="teal|Teal|amber"):
        scores.score_tally_update(spark, tables.path, out)
    assert (
        read_text_output(f"{out}/scores/game=g") == "teal 5\namber 0\nteal 1\nTeal 9\n"
    )


def test_scores_accumulate_across_runs_for_edge_case_game_names(spark, tmp_path):
    games = ["", "007", "/a b/é+%41=" + "x/" * 200]
    files = {"scores.txt": "b 1\na 2", "1.race": "a 240"}
    initial_files = {
        f"{game}/{name}": content for game in games for name, content in files.items()
    }
    first_out_dir = str(tmp_path / "monday")
    second_out_dir = str(tmp_path / "tuesday")
    scores.score_tally_update(
        spark, TableBuilder(tmp_path / "first").add_files(initial_files), first_out_dir
    )
    second_data_dir = TableBuilder(tmp_path / "second").add_files(
        {f"{game}/2.race": "b 240" for game in games}
    )
    expected = [
        (game, *row) for game in games for row in [(1, "b", 1, 1, 2), (2, "a", 3, 0, 3)]
    ]
    assert_rows(
        scores.score_tally_update(
            spark, second_data_dir, second_out_dir, last_run=first_out_dir
        ),
        expected,
    )
    with pytest.raises(ValueError, match="out_dir"):
        scores.score_tally_update(
            spark, second_data_dir, first_out_dir, last_run=first_out_dir
        )
