"""Data quality checks for warehouse issues that distort its reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import match_key, null_if_empty
from clerkwork.operators import decision_list
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.hr.warehouse import (
    TERMINATED_STATUS,
    PERSON_KEY,
    SUPERVISOR_KEY,
    is_active,
    is_code,
    payroll_person_key,
    person_key,
)
from clerkwork.sources.sinks import save_table
from clerkwork.sources.tables import read_table, read_tables
from clerkwork.sources.workspace import resolve_output_folder


def repeated_keys(
    employees: DataFrame, links: DataFrame, codes: DataFrame
) -> DataFrame:
    """Find duplicate keys. A ``value_count`` above 1 means the duplicates have conflicting values."""

    def select_key_values(df: DataFrame, source: Column, *columns: str) -> DataFrame:
        return df.select(source, *map(match_key, columns)).toDF(
            "source", "company", "code", "value"
        )

    code_source = F.when(is_code("cdtype", "LOC"), "location").when(
        is_code("cdtype", "POS"), "position"
    )
    return (
        select_key_values(employees, F.lit("employee"), "prer", "pren", "prpos")
        .unionByName(
            select_key_values(links, F.lit("supervisor"), "sper", "spen", "spspen")
        )
        .unionByName(select_key_values(codes, code_source, "cder", "cdfive", "cddesc"))
        .dropna(subset=["source", "company"])
        .groupBy("source", "company", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("value").alias("value_count"),
        )
        .filter("row_count > 1")
    )


def reconcile(employees: DataFrame, payroll: DataFrame) -> DataFrame:
    """Return people who are missing from HR or from payroll, or whose active status differs between them."""
    hr_status = employees.select(
        *person_key("prer", "pren"), is_active().eqNullSafe(True).alias("hr_active")
    )
    is_payroll_active = (~is_code("emests", TERMINATED_STATUS)).eqNullSafe(True)
    payroll_status = payroll.select(
        *payroll_person_key(), is_payroll_active.alias("payroll_active")
    )
    finding = (
        F.when(F.isnull("payroll_active"), "hr_only")
        .when(F.isnull("hr_active"), "payroll_only")
        .otherwise("status_differs")
    )
    return (
        hr_status.unionByName(payroll_status, allowMissingColumns=True)
        .groupBy(*PERSON_KEY)
        .agg(
            F.bool_or("hr_active").alias("hr_active"),
            F.bool_or("payroll_active").alias("payroll_active"),
        )
        .filter("hr_active is distinct from payroll_active")
        .select(*PERSON_KEY, finding.alias("finding"), "hr_active", "payroll_active")
    )


def find_invalid_supervisor_links(employees: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct links that cause a blank or wrong supervisor in reports, each with its first failed check."""
    employee_names = employees.select(
        *person_key("prer", "pren", SUPERVISOR_KEY),
        match_key("prcknm").alias("typed_name"),
    ).distinct()
    employee_keys = employee_names.select(*SUPERVISOR_KEY).distinct()
    normalized_links = links.select(
        *person_key("sper", "spen"),
        *person_key("spsper", "spspen", SUPERVISOR_KEY),
        match_key("spspnm").alias("typed_name"),
    )
    flagged = normalized_links.distinct()
    for flag_col, lookup in {
        "has_employee": employee_keys.toDF(*PERSON_KEY),
        "has_supervisor": employee_keys,
        "has_name": employee_names,
    }.items():
        flagged = lookup_join(
            flagged,
            lookup.withColumn(flag_col, F.lit(True)),
            lookup.columns,
            like=normalized_links,
        )
    finding = """case
        when has_employee is null then 'unknown_employee'
        when has_supervisor is null then 'unknown_supervisor'
        when company = supervisor_company and employee_no = supervisor_no then 'self_link'
        when has_name is null then 'stale_name'
    end as finding"""
    return flagged.selectExpr(*normalized_links.columns, finding).filter(
        "finding is not null"
    )


def build_classification_records(employees: DataFrame) -> DataFrame:
    """Return distinct employee records with ``title``, the ``known_class`` label and the ``hired`` date."""
    normalized_columns = [
        null_if_empty(match_key(name)) for name in ("prer", "pren", "prtitl", "prsec")
    ]
    return (
        employees.select(*normalized_columns, "prdohe")
        .toDF(*PERSON_KEY, "title", "known_class", "hired")
        .distinct()
    )


def title_features() -> dict[str, Column]:
    """Return features for the full title and its last word, which identifies the occupation even in unseen titles."""
    return {"title": F.col("title"), "occupation": F.substring_index("title", " ", -1)}


@job
def hr_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, which fan out report rows or break lookups."""
    return repeated_keys(
        *read_tables(spark, data_dir, "hr_employees", "hr_supervisors", "hr_codes")
    )


@job
def hr_payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who are missing from HR or from payroll, or are active in only one of them."""
    return reconcile(*read_tables(spark, data_dir, "hr_employees", "pay_employees"))


@job
def supervisor_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supervisor links with an unknown employee or supervisor, a self-reference or a stale supervisor name."""
    return find_invalid_supervisor_links(
        *read_tables(spark, data_dir, "hr_employees", "hr_supervisors")
    )


@job
def security_class_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date | str = "2018-01-01",
) -> DataFrame:
    """Predict a security class from job titles for recent hires and people without one."""
    records = build_classification_records(read_table(spark, data_dir, "hr_employees"))
    is_training = (
        F.isnotnull("known_class")
        & (F.col("hired") < F.lit(str(train_before)).cast("date"))
    ).eqNullSafe(True)
    rules = decision_list.fit(
        records.filter(is_training), title_features(), "known_class"
    )
    rules = save_table(
        rules, f"{resolve_output_folder(spark, out_dir, 'security_class_model')}/rules"
    )
    return decision_list.predict(
        records.filter(~is_training), rules, title_features(), "suggested_class"
    )
