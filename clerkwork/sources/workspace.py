"""Manage staging folders and default output folders on shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, so unlike cached blocks they survive
executor loss. ``materialize`` is the cheaper option for a result that is only written out and
returned. ``stage`` writes Parquet, so Spark can prune scans and has accurate size statistics for joins.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_FAST_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "parquet.enable.dictionary": False,
}

_log = logging.getLogger(__name__)
_application_scratch: dict[str, str] = {}
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clerkwork-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession,
    out_dir: str | None,
    job_name: str,
    last_run_dir: str | None = None,
) -> str:
    """Return ``out_dir``, or a new folder on shared storage if unset. Raise if it equals ``last_run_dir``."""
    folder = out_dir.rstrip("/") if out_dir else _new_folder_path(spark, job_name)
    if last_run_dir and last_run_dir.rstrip("/") == folder:
        raise ValueError(
            "A run must not replace the output that it starts from; give it an out_dir of its own."
        )
    _log.info("%s writes to %s", job_name, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputing them for each downstream output."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Stage ``rows`` as Parquet and read them back, truncating lineage. The files last until the application ends."""
    spark = rows.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.options(**_FAST_WRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    staged = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged] = path
    return staged


def stage_measured(
    rows: DataFrame, /, *partition_by: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return stage(observed, *partition_by), observation.get


def release_staged(rows: DataFrame | None) -> None:
    """Delete the files backing a ``stage`` result that will no longer be read. No-op for any other DataFrame."""
    if rows is not None and rows in _staged_folders:
        file_system, path = _get_fs_and_path(
            rows.sparkSession, _staged_folders.pop(rows)
        )
        file_system.delete(path, True)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. Intended for long-running applications."""
    folder = _new_folder_path(spark, "scratch")
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, on any file system that Spark can read."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def _new_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_root(spark)}/clerkwork/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        folder = _new_folder_path(spark, "scratch")
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_scratch[app_id] = folder
    return _application_scratch[app_id]


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
