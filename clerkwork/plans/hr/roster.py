"""The staff roster export for an external employee recognition service."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import parse_integer_date
from clerkwork.functions.text import match_key
from clerkwork.operators.joins import fanout_join, flag_members, lookup_join
from clerkwork.plans.hr.warehouse import (
    TERMINATED_STATUS,
    PERSON_KEY,
    is_code,
    get_parameter_values,
    normalize_join_keys,
    active_payroll_groups,
    get_payroll_group_descriptions,
    payroll_person_key,
    person_key,
    get_position_levels,
    rtrim_string_columns,
)
from clerkwork.sources.sinks import save_table, run_concurrently, write_csv
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import resolve_output_folder

# Reasons for roster eligibility, highest priority first.
ELIGIBILITY_REASONS = ("listed", "driver", "office")
# The payroll attribute that holds a person's login.
LOGIN_ATTRIBUTE = "AZUREEMAIL"
# The service's role for each job code, and its titles for drivers by job detail.
ROLES = {"DRV": "Employee", "OFF": "Group Manager", "EXE": "Executive Manager"}
DRIVER_TITLES = {"DTE": "DRIVER TRAINEE", "DTR": "DRIVER TRAINER"}
# The CSV headers that the service's import expects.
COLUMN_HEADERS = {
    "employee_id": "Employee Id",
    "first_name": "First Name",
    "last_name": "Last Name",
    "email": "Email",
    "hire_date": "Hire Date",
    "birth_date": "Birth Date",
    "role": "Role",
    "country_code": "Country Code",
    "supervisor_id": "Supervisor Id",
    "language": "Language",
    "cost_center": "#Cost Center",
    "payroll_group": "#Payroll Group",
    "payroll_group_description": "#Payroll Group Description",
    "control_group": "#ControlGroup",
    "security_group": "#Security Group",
    "job_title": "#JobTitle",
    "username": "Username",
    "password": "Password",
}


@dataclass(frozen=True)
class RosterRules:
    """Eligibility criteria for people who are not on the allow-list."""

    company: str = "01"
    excluded_job_detail: str = "DTE"
    excluded_dept: str = "SHP"
    excluded_paying_company: str = "XX"
    driver_control_group_prefix: str = "D"
    driver_payroll_groups: tuple[str, ...] = (
        "185",
        "185P",
        "112",
        "112P",
        "280",
        "303",
    )
    office_business_unit: str = "DED"
    office_locations: tuple[str, ...] = ("FFL", "WGV", "FOK", "DPF")
    office_levels: tuple[str, ...] = ("35", "31")


def find_eligible_assignments(
    payroll: DataFrame,
    employees: DataFrame,
    codes: DataFrame,
    allowed: DataFrame,
    rules: RosterRules = RosterRules(),
) -> DataFrame:
    """Return each eligible combination of payroll row, active payroll group and HR record.

    ``reason_no`` is an index into ``ELIGIBILITY_REASONS``. People who are ineligible based on payroll
    data alone are filtered out before the join to HR.
    """
    in_scope = (
        is_code("emcm", rules.company)
        & ~is_code("emests", TERMINATED_STATUS)
        & ~is_code("emjbds", rules.excluded_job_detail)
        & ~is_code("emdept", rules.excluded_dept)
        & ~is_code("empco", rules.excluded_paying_company)
    )
    candidates = (
        _flag_listed(rtrim_string_columns(payroll), allowed, "listed", payroll)
        .select("*", *payroll_person_key(), match_key("emjbcd").alias("job_code"))
        .filter(F.col("listed") | (in_scope & F.col("job_code").isin("DRV", "OFF")))
        .select("*", F.inline_outer(active_payroll_groups()))
        .drop("control_groups")
    )
    is_eligible_driver = (
        (F.col("job_code") == "DRV")
        & F.upper("emdcg").startswith(rules.driver_control_group_prefix.upper())
        & is_code("pccgp", *rules.driver_payroll_groups)
    )
    is_eligible_office_staff = (F.col("job_code") == "OFF") & F.col("office_post")
    payroll_keys = payroll.select(*payroll_person_key())
    hr_keys = employees.select(*person_key("prer", "pren"))
    return (
        fanout_join(
            candidates,
            _prepare_hr_records(employees, codes, rules),
            PERSON_KEY,
            like=payroll_keys,
            right_like=hr_keys,
        )
        .withColumn(
            "reason_no",
            F.when(F.col("listed"), 0)
            .when(is_eligible_driver, 1)
            .when(is_eligible_office_staff, 2),
        )
        .filter("reason_no is not null")
    )


def summarize_eligibility(assignments: DataFrame) -> DataFrame:
    """Return one row per eligible person, with their highest-priority reason."""
    return assignments.groupBy("emcm", "emes").agg(
        F.get(F.lit(list(ELIGIBILITY_REASONS)), F.min("reason_no")).alias("reason")
    )


def roster(
    assignments: DataFrame, payroll: DataFrame, codes: DataFrame, admins: DataFrame
) -> DataFrame:
    """Build deduplicated roster rows from the eligible assignments."""
    supervisors = payroll.select(match_key("emcm"), "emes", F.rtrim("empid")).toDF(
        "payer", "emspes", "supervisor_id"
    )
    group_key = {"division": match_key("pcdiv"), "payroll_group": match_key("pccgp")}
    people = _flag_listed(assignments, admins, "is_admin", payroll).withColumns(
        {**group_key, "payer": match_key("emcm")}
    )
    all_groups = payroll.select(F.inline_outer(active_payroll_groups())).withColumns(
        group_key
    )
    people = lookup_join(
        people,
        get_payroll_group_descriptions(codes).distinct(),
        list(group_key),
        like=all_groups,
    )
    all_supervisor_keys = payroll.select(match_key("emcm").alias("payer"), "emspes")
    people = fanout_join(
        people, supervisors.distinct(), ["payer", "emspes"], like=all_supervisor_keys
    )

    job_code = F.col("job_code")
    is_driver = job_code == "DRV"
    columns = {
        "employee_id": F.col("empid"),
        "first_name": F.col("emfn"),
        "last_name": F.col("emln"),
        "email": F.col("emmail"),
        "hire_date": F.date_format(parse_integer_date("emdhir"), "MM/dd/yyyy"),
        "birth_date": F.date_format(parse_integer_date("embday"), "MM/dd"),
        "role": F.when(F.col("is_admin"), "Admin").otherwise(
            _map_code(job_code, ROLES, "")
        ),
        "country_code": F.lit("US"),
        "supervisor_id": F.col("supervisor_id"),
        "language": F.lit("en"),
        "cost_center": F.when(is_driver, F.substring("emdcg", 1, 1))
        .when(job_code == "OFF", F.col("unit_initial"))
        .otherwise(""),
        "payroll_group": F.when(is_driver, F.rtrim("pccgp")).otherwise("OFFICE"),
        "payroll_group_description": F.when(is_driver, F.col("description")).otherwise(
            "OFFICE"
        ),
        "control_group": F.col("emdcg"),
        "security_group": F.col("emjbcd"),
        "job_title": F.when(job_code.isin("OFF", "EXE"), F.col("title")).otherwise(
            _map_code(F.when(is_driver, F.upper("emjbds")), DRIVER_TITLES, "DRIVER")
        ),
        "username": F.array_min(_extract_logins()),
        "password": F.lit(""),
    }
    return people.select(*columns.values()).toDF(*columns).distinct()


def find_people_with_multiple_logins(payroll: DataFrame) -> DataFrame:
    """Find people with multiple login attributes, within or across payroll rows. Duplicate rows count once."""
    logins = payroll.select(
        F.rtrim("emcm").alias("emcm"),
        "emes",
        F.posexplode(_extract_logins()).alias("place", "login"),
    )
    return (
        logins.distinct()
        .groupBy("emcm", "emes")
        .agg(
            F.count("*").alias("logins"),
            F.min("login").alias("smallest"),
            F.max("login").alias("largest"),
        )
        .filter("logins > 1")
    )


@job
def roster_eligibility(
    spark: SparkSession,
    data_dir: str,
    allowed: DataFrame | None = None,
    rules: RosterRules = RosterRules(),
) -> DataFrame:
    """List the people eligible for the roster, with the reason: allow-list, driver or office staff."""
    payroll, employees, codes = read_tables(
        spark, data_dir, "pay_employees", "hr_employees", "hr_codes"
    )
    allowed = get_parameter_values(codes, "ALLOW") if allowed is None else allowed
    return summarize_eligibility(
        find_eligible_assignments(payroll, employees, codes, allowed, rules)
    )


@job
def roster_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed: DataFrame | None = None,
    admins: DataFrame | None = None,
    rules: RosterRules = RosterRules(),
) -> DataFrame:
    """Export the roster as CSV, and list the people whose login is ambiguous.

    ``allowed`` and ``admins`` are single-column DataFrames of employee numbers. They default to the
    ALLOW and ADMIN lists in the code table, so they can be changed without a release.
    """
    payroll, employees, codes = read_tables(
        spark, data_dir, "pay_employees", "hr_employees", "hr_codes"
    )
    allowed = get_parameter_values(codes, "ALLOW") if allowed is None else allowed
    admins = get_parameter_values(codes, "ADMIN") if admins is None else admins
    out = resolve_output_folder(spark, out_dir, "roster_export")

    report = roster(
        find_eligible_assignments(payroll, employees, codes, allowed, rules),
        payroll,
        codes,
        admins,
    )
    saved, _ = run_concurrently(
        spark,
        lambda: save_table(report, f"{out}/roster"),
        lambda: save_table(
            find_people_with_multiple_logins(payroll), f"{out}/several_logins"
        ),
    )
    write_csv(saved, f"{out}/roster_csv", COLUMN_HEADERS)
    return saved


def _prepare_hr_records(
    employees: DataFrame, codes: DataFrame, rules: RosterRules
) -> DataFrame:
    """Select the HR columns for the roster, with ``office_post`` flagging eligible office positions."""
    senior_positions = (
        get_position_levels(codes)
        .filter(is_code("org_level", *rules.office_levels))
        .selectExpr("company", "position", "true as senior")
        .distinct()
    )
    at_office = is_code("prl02", rules.office_business_unit) & is_code(
        "prl04", *rules.office_locations
    )
    records = employees.select(
        *person_key("prer", "pren"),
        F.substring(F.rtrim("prl02"), 1, 1).alias("unit_initial"),
        F.rtrim("prtitl").alias("title"),
        match_key("prpos").alias("position"),
        at_office.alias("at_office"),
    )
    records = lookup_join(records, senior_positions, ["company", "position"])
    return records.selectExpr(
        *PERSON_KEY, "unit_initial", "title", "at_office and senior as office_post"
    ).distinct()


def _flag_listed(
    people: DataFrame, employee_numbers: DataFrame, flag_col: str, payroll: DataFrame
) -> DataFrame:
    return flag_members(
        people,
        F.upper(F.trim("empid")),
        normalize_join_keys(employee_numbers),
        flag_col,
        like=payroll,
    )


def _extract_logins() -> Column:
    login_attributes = F.filter(
        "attrs", lambda attribute: match_key(attribute["attr"]) == LOGIN_ATTRIBUTE
    )
    return F.transform(login_attributes, lambda attribute: F.rtrim(attribute["txt"]))


def _map_code(code: Column, mapping: dict[str, str], default: str) -> Column:
    return F.coalesce(
        *[F.when(code == key, value) for key, value in mapping.items()], F.lit(default)
    )
