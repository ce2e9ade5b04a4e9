"""Read the input tables.

A job's ``data_dir`` specifies their location in one of three forms:

- a folder containing each table as ``<name>.parquet``, either a file or a folder;
- ``catalog:<namespace>``, for tables or views with the same names in the session catalog;
- a mapping from each input name to a table or view name, optionally qualified.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clerkwork.sources.schemas import TABLES

CATALOG_PREFIX = "catalog:"

TableSource = str | Mapping[str, str]


class SchemaMismatchError(ValueError):
    """Raised when a table is missing, or a declared column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: TableSource, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if catalog_table := _resolve_catalog_name(data_dir, name):
        return spark.table(catalog_table).select(
            *StructType.fromDDL(TABLES[name]).names
        )
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: TableSource, *names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_table(spark: SparkSession, data_dir: TableSource, name: str) -> DataFrame:
    """Read a table with its actual schema instead of the declared one."""
    catalog_table = _resolve_catalog_name(data_dir, name)
    return (
        spark.table(catalog_table)
        if catalog_table
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: TableSource, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream, picking up files as they arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if catalog_table := _resolve_catalog_name(data_dir, name):
        return reader.table(catalog_table).select(
            *StructType.fromDDL(TABLES[name]).names
        )
    # The braces make the path a glob, the only form in which a streaming source also accepts a single file.
    return reader.schema(TABLES[name]).parquet(f"{data_dir}/{{{name}}}.parquet")


def check_schema(spark: SparkSession, data_dir: TableSource, *names: str) -> None:
    """Validate tables against their declared schemas and fail early, listing all mismatches. Extra columns are allowed.

    Reading with the declared schema alone would silently return a dropped column as all nulls.
    """
    mismatches = {
        name: _find_schema_mismatches(spark, data_dir, name) for name in names
    }
    if any(mismatches.values()):
        raise SchemaMismatchError(
            "\n".join(
                f"{name}: {'; '.join(errors)}"
                for name, errors in mismatches.items()
                if errors
            )
        )


def _find_schema_mismatches(
    spark: SparkSession, data_dir: TableSource, name: str
) -> list[str]:
    catalog_table = _resolve_catalog_name(data_dir, name)
    if catalog_table and not spark.catalog.tableExists(catalog_table):
        return [f"there is no table or view {catalog_table}"]
    actual_types = {
        column.lower(): dtype.lower()
        for column, dtype in read_raw_table(spark, data_dir, name).dtypes
    }
    return [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(TABLES[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def _resolve_catalog_name(data_dir: TableSource, name: str) -> str | None:
    if isinstance(data_dir, Mapping):
        return data_dir.get(name, name)
    if str(data_dir).startswith(CATALOG_PREFIX):
        return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}".lstrip(".")
    return None
