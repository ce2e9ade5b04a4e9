"""Reconcile a system's security report with its users and the permissions expected for their positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.joins import fanout_join, lookup_join
from clerkwork.operators.ordering import with_running_sums
from clerkwork.plans.audit.sheets import SHEET_HEADERS, column_name, parse_sheet_rows
from clerkwork.sources.share import read_share
from clerkwork.sources.sinks import save_table, write_csv
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import resolve_output_folder, stage

_USER_KEY = ["audit", "user_id"]
_POSITION_KEY = ["audit", "position_number"]
_LINE_KEY = ["full_path", "row_no"]


def merge_sheets(entries: DataFrame) -> DataFrame:
    """Left-join report rows to user rows, then to the expected permissions for each position.

    As in a spreadsheet merge, empty keys match each other. ``row_index`` is a zero-based index within
    each audit that follows source row order. It is derived from the fan-out of the preceding source
    rows, which is known before the joins expand them.
    """
    # Parsed cells are never '', so it is a safe null sentinel that lets null keys match in an equi-join.
    rows = stage(
        parse_sheet_rows(entries, *SHEET_HEADERS).fillna(
            "", ["user_id", "position_number"]
        )
    )
    report, users, estimated = (
        rows.filter(f"sheet = '{kind}'").select(
            "audit", *_LINE_KEY, *map(column_name, headers)
        )
        for kind, headers in SHEET_HEADERS.items()
    )
    # Treat a user missing from the users sheet as having a row of empty cells.
    unmatched_users = (
        report.select(*_USER_KEY)
        .distinct()
        .join(users.select(*_USER_KEY).distinct(), _USER_KEY, "anti")
    )
    all_users = users.unionByName(unmatched_users, allowMissingColumns=True).fillna(
        "", ["position_number"]
    )
    position_fanout = estimated.groupBy(*_POSITION_KEY).agg(F.count("*").alias("width"))
    users = stage(
        lookup_join(all_users, position_fanout, _POSITION_KEY, like=users).fillna(
            1, ["width"]
        )
    )
    user_fanout = users.groupBy(*_USER_KEY).agg(F.sum("width").alias("width"))
    report_with_fanout = lookup_join(report, user_fanout, _USER_KEY, "inner")

    with_users = fanout_join(
        _with_row_offset(report_with_fanout, ["audit"], "in_audit", report),
        _with_row_offset(users, _USER_KEY, "in_user", users),
        _USER_KEY,
        "inner",
        like=report,
        right_like=users,
    )
    permissions = _with_row_offset(
        estimated.withColumn("width", F.lit(1)), _POSITION_KEY, "in_position", estimated
    )
    return fanout_join(
        with_users, permissions, _POSITION_KEY, right_like=estimated
    ).selectExpr(
        "audit",
        "in_audit + in_user + coalesce(in_position, 0) as row_index",
        "nullif(user_id, '') as user_id",
        "user_name",
        "report_title",
        "title",
        "nullif(position_number, '') as position_number",
        "permission_name",
    )


def check_user_access(entries: DataFrame) -> DataFrame:
    """Check, per audit, whether each reported user holds a position that is expected to have access."""
    rows = stage(
        parse_sheet_rows(entries, *SHEET_HEADERS).select(
            "sheet", *_USER_KEY, "position_number", "permission_name"
        )
    )
    estimates = rows.filter("sheet = 'estimated' and permission_name is not null")
    authorized_positions = estimates.selectExpr(
        *_POSITION_KEY, "true as expected"
    ).distinct()
    user_records = lookup_join(
        rows.filter("sheet = 'users'"), authorized_positions, _POSITION_KEY
    )
    verdict_expr = """case
        when count(placed) = 0 then 'unknown_user'
        when not bool_or(placed) then 'no_position'
        when bool_or(expected) then 'authorized'
        else 'not_expected'
    end"""
    return (
        user_records.selectExpr(
            *_USER_KEY, "position_number is not null as placed", "expected"
        )
        .unionByName(
            rows.filter("sheet = 'report'").selectExpr(*_USER_KEY, "true as reported"),
            allowMissingColumns=True,
        )
        .filter("user_id is not null")
        .groupBy(*_USER_KEY)
        .agg(
            F.count("reported").alias("report_lines"),
            F.expr(verdict_expr).alias("verdict"),
        )
        .filter("report_lines > 0")
    )


def find_terminated_employees(employees: DataFrame) -> DataFrame:
    """Return the email addresses whose HR records all show a termination, with the latest termination date."""
    return (
        employees.groupBy(F.lower(F.trim("preml1")).alias("mail"))
        .agg(
            F.max("prtede").alias("left_on"),
            F.bool_and(F.expr("coalesce(prtedh, 0) != 0")).alias("gone"),
        )
        .filter("gone and contains(mail, '@')")
        .drop("gone")
    )


def find_residual_access(
    terminated: DataFrame, site_users: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return terminated employees who are still users of a team site or appear in a security report."""
    site_counts = site_users.groupBy(F.lower("login_name").alias("mail")).agg(
        F.count_distinct("site_id").alias("sites")
    )
    report = parse_sheet_rows(entries, "report")
    audit_counts = report.groupBy(F.lower("user_id").alias("login")).agg(
        F.count_distinct("audit").alias("audits")
    )
    with_login = terminated.withColumn("login", F.substring_index("mail", "@", 1))
    return (
        lookup_join(
            with_login.join(site_counts, "mail", "left"),
            audit_counts,
            ["login"],
            like=with_login,
        )
        .fillna(0, ["sites", "audits"])
        .filter("sites > 0 or audits > 0")
        .select("mail", "left_on", "sites", "audits")
    )


@job
def access_audit_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Join each security report to user records and expected permissions, and write it as indexed CSV."""
    out = resolve_output_folder(spark, out_dir, "access_audit_merge")
    merged = save_table(
        merge_sheets(read_share(spark, data_dir, folder)), f"{out}/audit"
    )
    index_first = merged.select("row_index", *merged.drop("row_index").columns)
    write_csv(index_first.orderBy("audit", "row_index"), f"{out}/audit_csv")
    return merged


@job
def audit_user_verdicts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check whether each reported user holds a position that is expected to have access."""
    return check_user_access(read_share(spark, data_dir, folder))


@job
def leavers_with_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminated employees who still have access to team sites or audited systems."""
    employees, site_users, entries = read_tables(
        spark, data_dir, "hr_employees", "site_users", "share_entries"
    )
    return find_residual_access(
        find_terminated_employees(employees), site_users, entries
    )


def _with_row_offset(
    df: DataFrame, partition_cols: list[str], output_col: str, like: DataFrame
) -> DataFrame:
    """Add ``output_col``, the exclusive running sum of ``width`` per partition, and drop ``_LINE_KEY`` and ``width``."""
    summed = with_running_sums(
        df, partition_cols, _LINE_KEY, {output_col: F.col("width")}, like
    )
    return summed.withColumn(output_col, F.col(output_col) - F.col("width")).drop(
        *_LINE_KEY, "width"
    )
