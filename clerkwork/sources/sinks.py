"""Write tables, CSV reports, item feeds and text, and read them back losslessly.

Every writer takes the path of a single output folder. Mode ``overwrite`` replaces that output and
``append`` adds files to it.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.functions.text import replace_matches
from clerkwork.functions.xml import (
    protect_illegal_characters,
    restore_illegal_characters,
)
from clerkwork.operators.skew import get_shuffle_parallelism

FEED_FORMATS = ("csv", "json", "xml")
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Spark may percent-encode one character of a folder name as three, and most file systems limit names to 255.
_MAX_FOLDER_NAME_CHARS = 80
_FEED_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is always read as null. A custom nullValue preserves a quoted empty field as ''.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}
_FEED_WRITE_OPTIONS = {
    "csv": _CSV_WRITE_OPTIONS,
    "json": {"ignoreNullFields": False},
    "xml": {"rootTag": "items", "rowTag": "item"},
}
_FEED_READ_OPTIONS = {
    "csv": _CSV_READ_OPTIONS,
    "json": {},
    "xml": {"rowTag": "item", "ignoreSurroundingSpaces": False},
}


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back, so downstream steps avoid recomputing it."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    delimiter: str = ",",
    mode: str = "overwrite",
    folder_per: str | None = None,
) -> None:
    """Write quoted CSV with a header.

    ``headers`` selects and renames the columns. ``folder_per`` is the column to partition the output
    by. Sort order is preserved when the part files are read in file name order.
    """
    if headers:
        df = df.select(*headers).toDF(*headers.values())
    df.write.options(**_CSV_WRITE_OPTIONS, sep=delimiter).save(
        path, "csv", mode, partitionBy=folder_per
    )


def write_feed(
    items: DataFrame, path: str, feed_format: str, mode: str = "overwrite"
) -> None:
    """Write items as CSV, JSON Lines or XML ``items/item``. For CSV, array columns are serialized as JSON."""
    options = get_feed_write_options(feed_format)
    if feed_format == "xml":
        items = _transform_string_columns(items, protect_illegal_characters)
    if feed_format == "csv":
        items = items.withColumns(
            {name: F.to_json(name) for name in _get_array_columns(items.schema)}
        )
    items.write.options(**options).save(path, feed_format, mode)


def save_feed(items: DataFrame, path: str, feed_format: str) -> DataFrame:
    """Overwrite the feed at ``path`` and read the items back."""
    write_feed(items, path, feed_format)
    return read_feed(items.sparkSession, path, feed_format, items.schema)


def get_feed_write_options(feed_format: str) -> dict:
    """Return the options for a feed format, valid for both batch and streaming writers."""
    if feed_format not in FEED_FORMATS:
        raise ValueError(
            f"A feed is one of {', '.join(FEED_FORMATS)}, not {feed_format!r}."
        )
    return {**_FEED_WRITE_OPTIONS[feed_format], **_FEED_TIMESTAMP_OPTIONS}


def read_feed(
    spark: SparkSession, path: str, feed_format: str, schema: StructType
) -> DataFrame:
    """Read a feed written by ``write_feed``, including all appended runs."""
    json_cols = _get_array_columns(schema) if feed_format == "csv" else []
    read_schema = StructType()
    for field in schema:
        read_schema.add(
            field.name, "string" if field.name in json_cols else field.dataType
        )
    items = (
        spark.read.schema(read_schema)
        .options(**_FEED_READ_OPTIONS[feed_format], **_FEED_TIMESTAMP_OPTIONS)
        .load(path, feed_format)
    )
    items = items.withColumns(
        {name: F.from_json(name, schema[name].dataType) for name in json_cols}
    )
    return (
        _transform_string_columns(items, restore_illegal_characters)
        if feed_format == "xml"
        else items
    )


def write_lines(
    df: DataFrame, line: Column, path: str, mode: str = "overwrite"
) -> None:
    """Write one line of UTF-8 text for each row."""
    df.select(line).write.mode(mode).text(path, lineSep="\n")


def write_labelled_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``line`` column as UTF-8 text, using the other columns as labels that identify its document.

    Each line is prefixed with its tab-separated labels, so many small documents can share a few large files.
    """
    label_cols = df.drop("line").columns
    escaped_labels = [
        replace_matches(F.col(name).cast("string"), r"[%+\t\n\ufeff]", F.url_encode)
        for name in label_cols
    ]
    write_lines(df, F.concat_ws("\t", *escaped_labels, "line"), path, mode)


def read_labelled_lines(spark: SparkSession, path: str, label_schema: str) -> DataFrame:
    """Read lines prefixed with the labels in ``label_schema`` (DDL). A lone CR is not a line terminator."""
    fields = StructType.fromDDL(label_schema).fields
    split_lines = spark.read.text(path, lineSep="\n").select(
        F.split("value", "\t", len(fields) + 1).alias("cells")
    )
    decoded_labels = [
        F.url_decode(F.get("cells", i)).cast(f.dataType).alias(f.name)
        for i, f in enumerate(fields)
    ]
    return split_lines.select(
        *decoded_labels, F.get("cells", len(fields)).alias("line")
    )


def write_partitioned_text(
    df: DataFrame,
    label_col: str,
    order_by: Sequence[str],
    path: str,
    keep_others: bool = False,
) -> None:
    """Write one text file per value of ``label_col``, containing only ``line``, sorted by ``order_by``.

    The value names the partition folder, and is split across nested folders if too long for one name.
    ``keep_others`` enables dynamic partition overwrite: only the partitions being written are replaced,
    and only after all new files are complete.
    """
    encoded_label = replace_matches(label_col, r"[%+]|[^ -~]", F.url_encode)
    max_length = df.select(F.max(F.length(encoded_label))).first()[0] or 1
    chunk_starts = enumerate(range(1, max_length + 1, _MAX_FOLDER_NAME_CHARS))
    partition_cols = {
        f"{label_col}_{n}" if n else label_col: F.substring(
            encoded_label, start, _MAX_FOLDER_NAME_CHARS
        )
        for n, start in chunk_starts
    }
    partitioned = df.withColumns(partition_cols).repartition(
        get_shuffle_parallelism(df.sparkSession), *partition_cols
    )
    writer = (
        partitioned.sortWithinPartitions(*partition_cols, *order_by)
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
    )
    writer = writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.text(path, lineSep="\n")


def read_partitioned_text(spark: SparkSession, label_col: str, path: str) -> DataFrame:
    """Read the output of ``write_partitioned_text`` as one row per file, with ``label_col`` and the full ``body``."""
    partition_cols = spark.read.text(path).drop("value").columns
    schema = ", ".join(f"{name} string" for name in ["value", *partition_cols])
    text_files = spark.read.schema(schema).text(path, wholetext=True)
    return text_files.select(
        F.url_decode(F.concat_ws("", *partition_cols)).alias(label_col),
        F.col("value").alias("body"),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType.typeName() == "array"]


def _transform_string_columns(
    items: DataFrame, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    string_cols = {
        name: transform_fn(F.col(name))
        for name, dtype in items.dtypes
        if dtype == "string"
    }
    array_cols = {
        name: F.transform(name, transform_fn)
        for name, dtype in items.dtypes
        if dtype == "array<string>"
    }
    return items.withColumns(string_cols | array_cols)
