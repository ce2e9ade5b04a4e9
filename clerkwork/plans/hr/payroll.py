"""Staging of the payroll master, and headcounts by payroll group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_integer_date
from clerkwork.functions.text import match_key, null_if_empty
from clerkwork.plans.hr.warehouse import (
    active_payroll_groups,
    get_payroll_group_descriptions,
)
from clerkwork.sources.sinks import save_table, run_concurrently
from clerkwork.sources.tables import check_schema, read_table, read_tables
from clerkwork.sources.workspace import resolve_output_folder

_CODE_COLUMNS = {
    "company": "emcm",
    "employee_id": "empid",
    "job_code": "emjbcd",
    "status": "emests",
}
_RAW_DATE_COLUMNS = ("emdhir", "embday")
_GROUP_KEY = ["division", "payroll_group"]


def clean_payroll(payroll: DataFrame) -> DataFrame:
    """Normalize codes, parse dates and add a validation ``verdict``.

    The raw date columns are retained. Null and 0 are treated as missing dates, not invalid ones.
    """

    def is_invalid_date(raw_col: str, parsed_col: str) -> Column:
        return (F.col(raw_col) != 0) & F.isnull(parsed_col)

    validation_status = (
        F.when(is_invalid_date("emdhir", "hire_date"), "bad_hire_date")
        .when(is_invalid_date("embday", "birth_date"), "bad_birth_date")
        .otherwise("ok")
    )
    return payroll.select(
        "emes",
        *[
            null_if_empty(F.upper(F.trim(raw_col))).alias(name)
            for name, raw_col in _CODE_COLUMNS.items()
        ],
        parse_integer_date("emdhir").alias("hire_date"),
        parse_integer_date("embday").alias("birth_date"),
        *_RAW_DATE_COLUMNS,
    ).withColumn("verdict", validation_status)


def compute_group_headcounts(payroll: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the people in each active payroll group, and how many of them belong to multiple groups.

    People without a group are counted under ''. The multi-group count is all members minus
    single-group members, which avoids joining each person back to their groups.
    """
    active_groups = F.transform(
        F.filter(
            active_payroll_groups(),
            lambda group: F.isnotnull(group["pcdiv"]) & F.isnotnull(group["pccgp"]),
        ),
        lambda group: F.array(match_key(group["pcdiv"]), match_key(group["pccgp"])),
    )
    memberships = payroll.select(
        match_key("emcm").alias("emcm"),
        "emes",
        F.explode_outer(active_groups).alias("group"),
    )
    memberships = memberships.distinct()
    members = memberships.filter("group is not null").selectExpr(
        "group", "1 as people", "1 as several"
    )
    adjustments = (
        memberships.groupBy("emcm", "emes")
        .agg(F.count("group").alias("groups"), F.min("group").alias("group"))
        .filter("groups < 2")
        .selectExpr(
            "coalesce(group, array('', '')) as group",
            "1 - groups as people",
            "-groups as several",
        )
    )
    counts = (
        members.unionByName(adjustments)
        .groupBy(
            F.get("group", 0).alias("division"),
            F.get("group", 1).alias("payroll_group"),
        )
        .agg(
            F.sum("people").alias("people"), F.sum("several").alias("people_in_several")
        )
    )
    descriptions = (
        get_payroll_group_descriptions(codes)
        .groupBy(*_GROUP_KEY)
        .agg(F.min(F.upper("description")).alias("description"))
    )
    return counts.join(descriptions, _GROUP_KEY, "left").select(
        *_GROUP_KEY, "description", "people", "people_in_several"
    )


@job
def payroll_staging_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the payroll master, and quarantine rows with an invalid date together with the raw value."""
    check_schema(spark, data_dir, "pay_employees")
    cleaned = clean_payroll(read_table(spark, data_dir, "pay_employees"))
    out = resolve_output_folder(spark, out_dir, "payroll_staging_load")
    staged, quarantined = run_concurrently(
        spark,
        lambda: save_table(
            cleaned.filter("verdict = 'ok'").drop(*_RAW_DATE_COLUMNS).distinct(),
            f"{out}/staged",
        ),
        lambda: save_table(
            cleaned.filter("verdict != 'ok'").distinct(), f"{out}/quarantine"
        ),
    )
    return staged.unionByName(quarantined.drop(*_RAW_DATE_COLUMNS).distinct())


@job
def payroll_group_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by active payroll group, including how many belong to more than one."""
    return compute_group_headcounts(
        *read_tables(spark, data_dir, "pay_employees", "hr_codes")
    )
