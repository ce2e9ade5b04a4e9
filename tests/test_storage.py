"""Tests for readers, writers, persisted state and the shared workspace."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlsplit
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from clerkwork.sources import sinks, workspace
from clerkwork.sources.journal import Journal
from clerkwork.sources.store import KeyedTable, VersionedTable
from clerkwork.sources.tables import SchemaMismatchError, check_schema
from tests.support import (
    assert_rows,
    list_part_files,
    read_csv_output,
    read_text_output,
)

# Synthetic values that commonly break serialization in at least one format.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    'q"\\,;',
    "a\r\nb\rc\n",
    "<&>]]>",
    "é🙂",
    "\ufeffx",
    "\0\x1f",
    "_x0001_",
    "null",
    "title",
    "#",
]


@pytest.mark.parametrize("feed_format", sinks.FEED_FORMATS)
def test_feeds_round_trip_and_append(spark, out, feed_format):
    rows = [
        (title, n, datetime(2020, 3, 8, 2, 30), ["x", " <y>\x01"])
        for n, title in enumerate(EDGE_CASE_STRINGS)
    ]
    items_df = spark.createDataFrame(
        rows, "title string, n int, at timestamp_ntz, parts array<string>"
    )
    for mode in ("overwrite", "overwrite", "append"):
        sinks.write_feed(items_df, out, feed_format, mode)
    assert_rows(sinks.read_feed(spark, out, feed_format, items_df.schema), rows * 2)


def test_feeds_are_readable_by_standard_parsers(spark, out):
    items_df = spark.createDataFrame([(' a, "b" \\ <c>',)], "title string").coalesce(1)
    sinks.write_feed(items_df, f"{out}/xml", "xml")
    sinks.write_feed(items_df, f"{out}/csv", "csv")
    root = ElementTree.parse(list_part_files(f"{out}/xml")[0]).getroot()
    assert (root.tag, root.findtext("item/title")) == ("items", ' a, "b" \\ <c>')
    assert read_csv_output(f"{out}/csv") == [{"title": ' a, "b" \\ <c>'}]


def test_unknown_feed_format_raises(spark, out):
    with pytest.raises(ValueError, match="yaml"):
        sinks.write_feed(spark.range(1), out, "yaml")


def test_labelled_lines_round_trip(spark, out):
    rows = [("\ufeff/a b+%41\t\né", 1, "x\ty\r"), ("", 2, ""), ("/b", 3, "\ufeff\r z ")]
    sinks.write_labelled_lines(
        spark.createDataFrame(rows, "path string, n int, line string"), out
    )
    assert_rows(sinks.read_labelled_lines(spark, out, "path string, n int"), rows)


def test_write_lines_supports_overwrite_and_append(spark, out):
    for word, mode in (("old", "overwrite"), ("é", "overwrite"), ("more", "append")):
        sinks.write_lines(spark.range(1), F.lit(word), out, mode)
    assert sorted(read_text_output(out).splitlines()) == ["more", "é"]


def test_schema_check_reports_all_mismatches(spark, out):
    spark.range(1).selectExpr("'1' as SPEN", "1 as sper", "0 as extra").write.parquet(
        f"{out}/hr_supervisors.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="^hr_supervisors: sper should be string but is int; spsper .* missing",
    ):
        check_schema(spark, out, "hr_supervisors")


def test_failed_write_leaves_previous_version_readable(spark, out):
    table = VersionedTable(spark, out, "id bigint")
    assert table.latest().isEmpty()
    table.write(0, spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            1, spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) as id")
        )
    assert_rows(table.latest(), [(0,), (1,)])
    assert_rows(table.write(table.next_version(), spark.range(5, 6)), [(5,)])
    assert table.versions() == [0, 1]


def test_upserts_store_only_changes_and_are_compacted(spark, out):
    table = KeyedTable(spark, out, "key int, value int", ["key"], compact_every=3)
    expected = {}
    for version, changes in enumerate([{1: 0, 2: 0}, {2: 1}, {3: 2}, {1: 3}, {4: 4}]):
        table.upsert(
            version, spark.createDataFrame(changes.items(), "key int, value int")
        )
        expected |= changes
        assert_rows(table.current(), expected.items())
    table.upsert(4, spark.createDataFrame([(9, 9)], "key int, value int"))
    assert_rows(table.current(), expected.items())
    assert table.history.read([4]).count() == 1
    assert {Path(file).parent.name for file in table.current().inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_journal_compacts_batches_and_prunes_partitions(spark, out):
    journal = Journal(
        spark,
        out,
        "key bigint, id bigint",
        ["key"],
        identity=["id"],
        folder_bytes=1_000,
    )

    def make_batch(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id div 2 as key", "id"
        )

    for batch_id in range(8):
        journal.append(batch_id, make_batch(100 * batch_id, 100 * batch_id + 100))
        versions = {
            file.partition("version=")[2].split("/")[0]
            for file in journal.rows(batch_id + 1).inputFiles()
        }
        assert len(versions) == (batch_id + 1).bit_count()
    assert_rows(journal.rows(8), make_batch(0, 800))

    incoming_df = spark.createDataFrame([(3, 6), (4, -1)], "key bigint, id bigint")
    with patch.object(
        journal, "_with_keys_of", wraps=journal._with_keys_of
    ) as lookup_spy:
        new_df, existing_df = journal.compare(8, incoming_df)
    assert_rows(new_df.select("key", "id"), [(4, -1)])
    assert_rows(existing_df, [(4, 8), (4, 9)])
    assert (
        len(lookup_spy.call_args_list[0].args[1].inputFiles())
        <= 2
        < 6
        < len(journal.rows(8).inputFiles())
    )


def test_staging_uses_checkpoint_dir_and_cleans_up_temporary_data(spark):
    retained_path = Path(urlsplit(workspace.stage(spark.range(3)).inputFiles()[0]).path)
    with workspace.short_lived_stages(spark):
        temporary_path = Path(
            urlsplit(workspace.stage(spark.range(3)).inputFiles()[0]).path
        )
        assert temporary_path.exists()
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists() and not temporary_path.exists()


def test_release_staged_deletes_only_staged_data(spark, out):
    staged_df = workspace.stage(spark.range(3))
    saved_df = sinks.save_table(spark.range(3), out)
    staged_path = Path(urlsplit(staged_df.inputFiles()[0]).path)
    for df in (staged_df, staged_df, saved_df, None):
        workspace.release_staged(df)
    assert not staged_path.exists() and saved_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
