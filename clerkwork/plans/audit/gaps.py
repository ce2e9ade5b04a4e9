"""Compare users' granted permissions with those expected for their positions. Null join keys never match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.joins import fanout_join, lookup_join
from clerkwork.plans.audit.sheets import SHEET_HEADERS, parse_sheet_rows
from clerkwork.sources.share import read_share
from clerkwork.sources.sinks import save_table, run_concurrently, write_csv
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder, stage

_USER_KEY = ["audit", "user_id"]
_POSITION_KEY = ["audit", "position_number"]
_GRANT_KEY = [*_USER_KEY, "permission_name"]


def get_title_permissions(titles: DataFrame) -> DataFrame:
    """Return the distinct, non-null mappings from ``report_title`` to ``permission_name``."""
    return titles.select("report_title", "permission_name").dropna().distinct()


def classify_permissions(sheet_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Classify each reported user's granted and expected permissions as authorized, excess or missing.

    ``sheet_rows`` is the output of ``parse_sheet_rows`` for all three kinds of sheet.
    """

    def select_distinct(sheet: str, *columns: str) -> DataFrame:
        return (
            sheet_rows.filter(F.col("sheet") == sheet)
            .select(*columns)
            .dropna()
            .distinct()
        )

    granted = lookup_join(
        select_distinct("report", *_USER_KEY, "report_title"),
        get_title_permissions(titles),
        ["report_title"],
        "inner",
    )
    positions = select_distinct("users", *_USER_KEY, "position_number")
    audited = lookup_join(
        positions, select_distinct("report", *_USER_KEY), _USER_KEY, "semi"
    )
    estimates = select_distinct("estimated", *_POSITION_KEY, "permission_name")
    expected = fanout_join(audited, estimates, _POSITION_KEY, "inner", like=positions)
    finding_expr = "case when bool_and(held) then 'excess' when bool_or(held) then 'authorized' else 'missing' end"
    combined = granted.selectExpr(*_GRANT_KEY, "true as held").union(
        expected.selectExpr(*_GRANT_KEY, "false")
    )
    return combined.groupBy(*_GRANT_KEY).agg(F.expr(finding_expr).alias("finding"))


def find_unmapped_lines(sheet_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the report rows whose title does not map to a permission."""
    report = sheet_rows.filter("sheet = 'report'").select(
        *_USER_KEY, "user_name", "report_title", "full_path", "row_no"
    )
    return lookup_join(
        report, get_title_permissions(titles), ["report_title"], "anti"
    ).select(*report.columns)


@job
def audit_permission_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    titles: DataFrame | None = None,
) -> DataFrame:
    """Write a review list of permissions to revoke or grant, and quarantine rows with unmapped titles.

    ``titles`` maps each ``report_title`` to its ``permission_name`` and defaults to the ``audit_titles`` table.
    """
    titles = read_table(spark, data_dir, "audit_titles") if titles is None else titles
    sheet_rows = stage(
        parse_sheet_rows(read_share(spark, data_dir, folder), *SHEET_HEADERS)
    )
    out = resolve_output_folder(spark, out_dir, "audit_permission_gaps")
    findings, _ = run_concurrently(
        spark,
        lambda: save_table(classify_permissions(sheet_rows, titles), f"{out}/findings"),
        lambda: save_table(
            find_unmapped_lines(sheet_rows, titles), f"{out}/quarantine"
        ),
    )
    write_csv(
        findings.filter("finding != 'authorized'").orderBy(*_GRANT_KEY),
        f"{out}/review_csv",
    )
    return findings
