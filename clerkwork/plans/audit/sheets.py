"""Parse and validate access audit worksheets, stored as TSV files in one folder per audit.

The first non-empty line is the header. Columns are resolved by name, in any order, and extra columns
are ignored. Missing columns and missing or empty cells are parsed as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.paths import parent_path
from clerkwork.functions.text import LINE_END, or_empty
from clerkwork.sources.share import filter_files_by_suffix, read_share

# Expected headers for each kind of sheet, with the key column first.
SHEET_HEADERS = {
    "report": ("User ID", "User Name", "Report Title"),
    "users": ("User ID", "Title", "Position Number"),
    "estimated": ("Position Number", "Permission Name"),
}


def column_name(heading: str) -> str:
    """Convert a sheet heading to a snake_case column name."""
    return heading.lower().replace(" ", "_")


def parse_sheet_rows(entries: DataFrame, *kinds: str) -> DataFrame:
    """Parse the data rows of the given kinds of sheet in a single scan.

    The output columns are ``audit``, ``sheet``, ``full_path``, ``row_no``, and one for each expected
    header across the requested kinds.
    """
    column_indexes = {
        column_name(heading): _header_index(F.lit(heading))
        for kind in kinds
        for heading in SHEET_HEADERS[kind]
    }
    source_cols = ["audit", "sheet", "full_path"]
    return (
        _parse_sheets(entries, *kinds)
        .withColumns(column_indexes)
        .selectExpr(*source_cols, *column_indexes, "posexplode(data) as (row_no, line)")
        .withColumn("cells", F.split("line", "\t"))
        .selectExpr(
            *source_cols,
            "row_no",
            *[f"nullif(get(cells, {name}), '') as {name}" for name in column_indexes],
        )
    )


def validate_sheets(entries: DataFrame) -> DataFrame:
    """Report missing columns and null or duplicate keys for each sheet file, without a shuffle."""
    expected_headers = F.coalesce(
        *[
            F.when(F.col("sheet") == kind, F.lit(list(headers)))
            for kind, headers in SHEET_HEADERS.items()
        ]
    )
    keys = F.transform("data", lambda line: F.get(F.split(line, "\t"), "key_place"))
    return (
        _parse_sheets(entries, *SHEET_HEADERS)
        .withColumns(
            {
                "wanted": expected_headers,
                "key_place": _header_index(F.get(expected_headers, 0)),
            }
        )
        .withColumn("keys", F.sort_array(F.filter(keys, lambda key: key != "")))
        .selectExpr(
            "full_path",
            "audit",
            "sheet",
            "array_join(array_except(wanted, header), ',') as missing_columns",
            "bigint(size(data)) as data_rows",
            "bigint(size(data) - size(keys)) as null_keys",
            "bigint(size(array_distinct(filter(keys, (key, place) -> key = get(keys, place + 1))))) as repeated_keys",
        )
    )


@job
def audit_sheet_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check audit sheets for missing columns and for null or duplicate keys that cause join fan-out."""
    return validate_sheets(read_share(spark, data_dir, folder))


def _parse_sheets(entries: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per sheet file, with its ``header`` cells and ``data`` lines."""
    lines = F.array_remove(F.split(or_empty("body"), LINE_END), "")
    return (
        filter_files_by_suffix(entries, *[f".{kind}.tsv" for kind in kinds])
        .withColumns({"audit": parent_path("full_path"), "lines": lines})
        .selectExpr(
            "audit",
            "split_part(full_path, '.', -2) as sheet",
            "full_path",
            "split(coalesce(get(lines, 0), ''), '\t') as header",
            "slice(lines, 2, size(lines)) as data",
        )
    )


def _header_index(heading: Column) -> Column:
    """Return the zero-based index of the first column named ``heading``, or -1 if absent (``get`` then yields null)."""
    return (F.array_position("header", heading) - 1).cast("int")
