"""Read file share entries from the ``share_entries`` table or directly from a file system."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import or_
from os.path import abspath
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.functions.paths import file_name
from clerkwork.functions.text import lines
from clerkwork.operators.skew import get_shuffle_parallelism
from clerkwork.sources.schemas import TABLES
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import stage_measured

_LISTING_SCHEMA = (
    "full_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_ENTRIES_PER_BATCH = 10_000
_CONTENT_BYTES_PER_BATCH = 32 << 20


def read_share(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the entries under ``folder`` if given, otherwise the ``share_entries`` table in ``data_dir``."""
    return (
        read_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "share_entries")
    )


def files(entries: DataFrame) -> DataFrame:
    """Return only the entries that are files."""
    return entries.filter("not is_folder")


def filter_files_by_name(entries: DataFrame, *names: str) -> DataFrame:
    """Return the files, in any folder, whose name exactly matches one of ``names``."""
    # The suffix filter is the predicate that can be pushed down to the Parquet scan.
    return filter_files_by_suffix(entries, *names).filter(
        file_name("full_path").isin(*names)
    )


def filter_files_by_suffix(entries: DataFrame, *suffixes: str) -> DataFrame:
    """Return the files whose path ends with one of ``suffixes`` (case-sensitive)."""
    return files(entries).filter(
        reduce(or_, [F.endswith("full_path", F.lit(suffix)) for suffix in suffixes])
    )


def explode_file_lines(text_files: DataFrame) -> DataFrame:
    """Explode each file into one row per line: ``full_path``, ``line_no`` (1-based) and ``line``."""
    exploded = text_files.select("full_path", F.posexplode(lines("body")))
    return exploded.selectExpr("full_path", "pos + 1 as line_no", "col as line")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder (a mounted path or pyarrow-supported URI) into the ``share_entries`` schema.

    Spark's file sources skip empty files, empty folders and names that begin with '.' or '_',
    which an inventory must include, so the executors list the tree breadth-first, one level per pass.
    A file is opened only if a job uses its ``body`` (decoded as UTF-8) or ``payload``. Timestamps are
    in UTC, and ``acl`` is null.
    """
    folder = folder if urlsplit(folder).scheme else Path(abspath(folder)).as_uri()

    def list_children(batches):
        file_system, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for parent in batch.column("full_path").to_pylist():
                file_infos = file_system.get_file_info(FileSelector(parent))
                children = (
                    entry
                    for entry in file_infos
                    if entry.type in (FileType.File, FileType.Directory)
                )
                while chunk := list(islice(children, _ENTRIES_PER_BATCH)):
                    mtimes_us = [(entry.mtime_ns or 0) // 1000 for entry in chunk]
                    yield pa.record_batch(
                        {
                            "full_path": pa.array(
                                [entry.path for entry in chunk], pa.string()
                            ),
                            "is_folder": pa.array(
                                [not entry.is_file for entry in chunk], pa.bool_()
                            ),
                            "size_bytes": pa.array(
                                [entry.size for entry in chunk], pa.int64()
                            ),
                            "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
                        }
                    )

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, _ = FileSystem.from_uri(folder)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(paths.to_pylist(), 1):
                with file_system.open_input_stream(path, compression=None) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or files_read == len(
                    paths
                ):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    _, root = FileSystem.from_uri(folder)
    parents = spark.range(1).select(F.lit(root).alias("full_path"))
    levels = []
    while parents is not None:
        level, metrics = stage_measured(
            parents.mapInArrow(list_children, _LISTING_SCHEMA),
            folders=F.count_if("is_folder"),
        )
        levels.append(level)
        num_partitions = min(metrics["folders"], get_shuffle_parallelism(spark))
        parents = (
            level.filter("is_folder").repartition(num_partitions, "full_path")
            if num_partitions
            else None
        )

    listing = reduce(DataFrame.unionByName, levels)
    loaded_files = (
        files(listing)
        .repartition(get_shuffle_parallelism(spark), "full_path")
        .withColumn("payload", read_contents("full_path"))
    )
    entries = loaded_files.unionByName(
        listing.filter("is_folder"), allowMissingColumns=True
    )
    body = F.make_valid_utf8(F.col("payload").cast("string"))
    return entries.withColumn("body", body).to(
        StructType.fromDDL(TABLES["share_entries"])
    )
