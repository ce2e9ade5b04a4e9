"""Helpers for building small input tables and comparing results regardless of row order."""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.catalog import load_sql_definition
from clerkwork.operators.skew import MIN_HOT_ROWS, MIN_JOIN_BYTES, MIN_WINDOW_BYTES
from clerkwork.sources.schemas import TABLES

# Force small inputs through the large-data code paths: disable automatic broadcast joins and split hot keys.
LARGE_DATA_SETTINGS = {
    MIN_WINDOW_BYTES: "0",
    MIN_JOIN_BYTES: "0",
    MIN_HOT_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NOON = datetime(2020, 8, 1, 12)
_ids = count(1)


class TableBuilder:
    """Build test tables in a directory. Each ``add`` appends one Parquet file to a table; omitted columns are null."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)

    def add(self, table_name: str, *rows: dict) -> str:
        schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
        assert all(set(row) <= set(schema.names) for row in rows)
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"part-{next(_ids):06}.parquet",
        )
        return self.path

    def add_files(self, contents_by_path: dict[str, str | None]) -> str:
        return self.add(
            "share_entries",
            *[entry(path, body=body) for path, body in contents_by_path.items()],
        )


def entry(path: str, **columns) -> dict:
    return {"full_path": path, "is_folder": False, "modified_at": NOON, **columns}


def make_fetch(url: str, body: str | None, spider: str = "articles", **columns) -> dict:
    defaults = {
        "fetch_id": next(_ids),
        "host": "host",
        "is_start": False,
        "http_status": 200,
        "fetched_at": NOON,
    }
    return {**defaults, "url": url, "body": body, "spider": spider, **columns}


def read_stored_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table_name}.parquet",
        columns=StructType.fromDDL(TABLES[table_name]).names,
    ).to_pylist()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(cell) if isinstance(cell, list) else cell for cell in row)
        for row in rows
    )


def assert_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert {
        "unexpected": list((actual_counts - expected_counts).items())[:5],
        "missing": list((expected_counts - actual_counts).items())[:5],
    } == {
        "unexpected": [],
        "missing": [],
    }


def assert_matches_sql(result_df, job_name: str, data_dir) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition run in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(load_sql_definition(job_name)).to_arrow_table()
    types = [
        from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
        for field in expected.schema
    ]
    assert result_df.dtypes == list(zip(expected.column_names, types))
    assert_rows(result_df, (row.values() for row in expected.to_pylist()))


def evaluate_expression(
    spark, expression, inputs: list, schema: str = "value string"
) -> list:
    """Evaluate a column expression for each input and return the values in input order."""
    rows = [
        (index, *(item if isinstance(item, tuple) else (item,)))
        for index, item in enumerate(inputs)
    ]
    df = spark.createDataFrame(rows, f"place int, {schema}").coalesce(1)
    return [value for _, value in sorted(df.select("place", expression).collect())]


def list_part_files(output_dir) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_text_output(output_dir) -> str:
    return "".join(part.read_bytes().decode() for part in list_part_files(output_dir))


def read_csv_output(output_dir, delimiter: str = ",") -> list[dict]:
    """Read records from CSV part files in filename order, using the standard library's CSV reader."""
    records = []
    for part in list_part_files(output_dir):
        with part.open(newline="", encoding="utf-8") as stream:
            records += csv.DictReader(stream, delimiter=delimiter)
    return records


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_after(owner: type, method: str):
    """Patch a method to raise after its first call completes, and assert that the block fails with that error."""
    original = getattr(owner, method)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("crash made by the test")

    with patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match="crash made by the test"
    ):
        yield


def create_folder_with_files(root: Path, contents_by_path: dict[str, str]) -> str:
    for path, body in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(body.encode())
    return str(root)


@contextmanager
def started_together(request, check):
    """Submit ``check(name)`` for every selected test that uses the calling fixture, and yield the futures by name.

    A single job on small tables leaves most cores idle, so running checks concurrently saves minutes.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
