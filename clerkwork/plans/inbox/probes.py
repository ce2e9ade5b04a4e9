"""User-submitted membership queries on integer lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import is_full_match
from clerkwork.sources.share import (
    explode_file_lines,
    filter_files_by_suffix,
    read_share,
)

_INTEGER_PATTERN = "-?[0-9]{1,18}+"
_QUERY_PATTERN = rf"{_INTEGER_PATTERN}\t{_INTEGER_PATTERN}(?: {_INTEGER_PATTERN})*+"


def evaluate_probes(lines: DataFrame) -> DataFrame:
    """Evaluate each non-empty ``line`` (a probe value, a tab and a list) as found, not found or invalid."""
    valid_query = F.when(is_full_match("line", _QUERY_PATTERN), F.col("line"))
    result = "case array_contains(numbers, probe) when true then 'found' when false then 'not found' else 'invalid' end"
    return (
        lines.filter("line != ''")
        .withColumn("question", valid_query)
        .withColumn("probe", F.substring_index("question", "\t", 1).cast("bigint"))
        .withColumn(
            "numbers",
            F.split(F.substring_index("question", "\t", -1), " ").cast("array<bigint>"),
        )
        .selectExpr(
            "full_path",
            "line_no",
            "probe",
            "array_size(numbers) as list_size",
            f"{result} as result",
        )
    )


@job
def membership_probe(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse submitted integer lists and check whether each contains its probe value."""
    return evaluate_probes(
        explode_file_lines(
            filter_files_by_suffix(read_share(spark, data_dir, folder), ".nums")
        )
    )
