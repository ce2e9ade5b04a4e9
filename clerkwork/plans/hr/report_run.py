"""Publishing of all standard HR reports in one run, from named warehouse tables or views."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.plans.hr import locations, roster, staff
from clerkwork.sources.sinks import save_table, run_concurrently, write_csv
from clerkwork.sources.tables import check_schema, read_raw_table
from clerkwork.sources.workspace import resolve_output_folder

WAREHOUSE_TABLES = (
    "hr_employees",
    "hr_supervisors",
    "pay_employees",
    "hr_locations",
    "hr_codes",
)
REPORTS = (
    "roster",
    "open_locations",
    "access_lookup",
    "staff",
    *staff.DIRECTORIES,
    *staff.CHARTS,
)


def publish_reports(
    spark: SparkSession, tables: Mapping[str, str], out: str
) -> DataFrame:
    """Overwrite all nine reports under ``out``, and count the rows, distinct keys and duplicate keys of each.

    ``tables`` maps each of the ``WAREHOUSE_TABLES`` to its table or view name. Nothing is published if
    a table or column is missing.
    """
    check_schema(spark, tables, *WAREHOUSE_TABLES)
    # Map each publisher to the SQL expressions for its report name and its key (``subject``).
    publishers = {
        roster.roster_export: ("'roster'", "employee_id"),
        locations.open_locations_report: ("'open_locations'", "unit_code"),
        _publish_access_lookup: ("'access_lookup'", "employee_id"),
        staff.staff_supervisor_report: ("'staff'", "employee_id"),
        staff.department_directories: ("report", "employee_id"),
        staff.org_charts: ("chart", "employee_id"),
    }
    published = run_concurrently(
        spark, *[partial(publish, spark, tables, out) for publish in publishers]
    )
    report_keys = [
        report.selectExpr(*exprs, "1")
        for report, exprs in zip(published, publishers.values())
    ]
    placeholder_rows = spark.range(1).select(
        F.explode(F.lit(list(REPORTS))), F.lit(None), F.lit(0)
    )
    return (
        reduce(DataFrame.union, [*report_keys, placeholder_rows])
        .toDF("report", "subject", "rows")
        .groupBy("report", "subject")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("report")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("subject").alias("subjects"),
            F.expr("count_if(subject is not null and rows > 1) as repeated_subjects"),
        )
    )


@job
def hr_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the roster, location, access, staff, directory and chart reports, and return summary counts.

    The tables in ``data_dir`` are registered as temporary views for the reports to read.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in WAREHOUSE_TABLES}
    try:
        for name, view in views.items():
            read_raw_table(spark, data_dir, name).createTempView(view)
        return publish_reports(
            spark, views, resolve_output_folder(spark, out_dir, "hr_report_run")
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _publish_access_lookup(
    spark: SparkSession, tables: Mapping[str, str], out: str
) -> DataFrame:
    report = save_table(
        staff.employee_access_lookup(spark, tables), f"{out}/access_lookup"
    )
    write_csv(report, f"{out}/access_lookup_csv")
    return report
