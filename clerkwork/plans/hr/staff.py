"""Staff lists with supervisor details: lookups, reports, directories and org charts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import build_composite_key, match_key
from clerkwork.operators.joins import fanout_join, lookup_join
from clerkwork.plans.hr.warehouse import (
    PERSON_KEY,
    REPORTING_COMPANIES,
    SUPERVISOR_KEY,
    StaffFilter,
    get_parameter_values,
    normalize_join_keys,
    person_key,
    get_position_levels,
    rtrim_string_columns,
)
from clerkwork.sources.sinks import save_table, write_csv
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import resolve_output_folder

_DRIVER_EXCLUSION = {"prsec": ["DRV"]}
# The org-code filters that define each standard report.
OFFICE_STAFF = StaffFilter({"prer": REPORTING_COMPANIES}, without=_DRIVER_EXCLUSION)
DIRECTORIES = {
    "legal": StaffFilter({"prl01": ["001"], "prl02": ["ADM"], "prl03": ["LEG"]}),
    "risk": StaffFilter({"prl01": ["001"], "prl02": ["RSK"]}),
    "safety": StaffFilter({"prl02": ["SAS"]}),
}
CHARTS = {
    "ops": StaffFilter({"prl01": ["001"], "prl02": ["XTT"]}, without=_DRIVER_EXCLUSION),
    "tech": StaffFilter({"prer": ["044"], "prl03": ["ADM"]}, without=_DRIVER_EXCLUSION),
}

_SUPERVISOR_COLUMNS = [
    "supervisor",
    "supervisor_link_name",
    "supervisor_id",
    "supervisor_title",
    "supervisor_email",
]


def with_supervisors(
    people: DataFrame, links: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Join people to supervisors, returning one row per link and supervisor record, with nulls where unmatched."""
    all_employee_keys = supervisors.select(*SUPERVISOR_KEY).toDF(*PERSON_KEY)
    linked = fanout_join(people, links, PERSON_KEY, like=all_employee_keys)
    return fanout_join(linked, supervisors, SUPERVISOR_KEY, like=links)


def build_staff_details(
    selected: DataFrame, employees: DataFrame, links: DataFrame, codes: DataFrame
) -> DataFrame:
    """Enrich the ``selected`` employee rows with org codes, level, latest hire date and supervisor.

    Duplicates in any table intentionally fan out in the joins, so the report reflects the warehouse data.
    """
    people = rtrim_string_columns(selected).select(
        "*", *person_key("prer", "pren"), match_key("prpos").alias("position")
    )
    people = fanout_join(people, get_position_levels(codes), ["company", "position"])
    supervisors = rtrim_string_columns(employees).select(
        *person_key("prer", "pren", SUPERVISOR_KEY),
        F.col("prcknm").alias("supervisor"),
        _short_id().alias("supervisor_id"),
        F.col("prtitl").alias("supervisor_title"),
        F.col("preml1").alias("supervisor_email"),
    )
    people = with_supervisors(
        people,
        _select_supervisor_links(
            links, F.rtrim("spspnm").alias("supervisor_link_name")
        ),
        supervisors,
    )
    columns = {
        "company": "prer",
        "employee_id": _short_id(),
        "name": "prcnm",
        "org_company": "prl01",
        "sbu": "prl02",
        "dept": "prl03",
        "org_code": build_composite_key("-", "prl01", "prl02", "prl03", "prl04"),
        "position_number": "prpos",
        "title": "prtitl",
        "security": "prsec",
        "org_level": "org_level",
        "email": "preml1",
        "recent_hire_date": F.expr("if(prdhah = 0, prdohe, prdhae)"),
        "term_date": "prtede",
    }
    return people.select(*columns.values(), *_SUPERVISOR_COLUMNS).toDF(
        *columns, *_SUPERVISOR_COLUMNS
    )


def filter_by_first_name(employees: DataFrame, first_names: DataFrame) -> DataFrame:
    """Return the employee rows whose first name is in the single-column DataFrame ``first_names``."""
    name_keys = normalize_join_keys(first_names).toDF("first_name").distinct()
    keyed_employees = employees.withColumn("first_name", match_key("prfnm"))
    return lookup_join(keyed_employees, name_keys, ["first_name"], "semi").drop(
        "first_name"
    )


def build_staff_lists(
    employees: DataFrame,
    links: DataFrame,
    filters: Mapping[str, StaffFilter],
    label_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Build a deduplicated staff list for each filter, evaluating all filters in one scan.

    The result contains the list name in ``label_col``, ``employee_id``, the employee ``columns``
    (a mapping of output name to source column), and ``reports_to``.
    """
    list_names = F.array_compact(
        F.array(*[F.when(rule.condition(), name) for name, rule in filters.items()])
    )
    people = rtrim_string_columns(employees).select(
        *person_key("prer", "pren"),
        F.explode(list_names).alias(label_col),
        _short_id().alias("employee_id"),
        *[F.col(column).alias(name) for name, column in columns.items()],
    )
    supervisors = employees.select(
        *person_key("prer", "pren", SUPERVISOR_KEY),
        F.rtrim("prcknm").alias("reports_to"),
    )
    # Deduplicate before the joins as well, to avoid fan-out from duplicate rows.
    joined = with_supervisors(
        people.distinct(),
        _select_supervisor_links(links).distinct(),
        supervisors.distinct(),
    )
    return joined.select(label_col, "employee_id", *columns, "reports_to").distinct()


@job
def employee_access_lookup(
    spark: SparkSession, data_dir: str, first_names: DataFrame | None = None
) -> DataFrame:
    """Look up employees by first name and return the details needed for an access request.

    ``first_names`` is a single-column DataFrame and defaults to the FNAME list in the code table.
    """
    employees, links, codes = read_tables(
        spark, data_dir, "hr_employees", "hr_supervisors", "hr_codes"
    )
    first_names = (
        get_parameter_values(codes, "FNAME") if first_names is None else first_names
    )
    details = build_staff_details(
        filter_by_first_name(employees, first_names), employees, links, codes
    )
    return details.drop("term_date", *_SUPERVISOR_COLUMNS)


@job
def staff_supervisor_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staff: StaffFilter = OFFICE_STAFF,
) -> DataFrame:
    """Report active office staff with their supervisor's details, as CSV sorted by supervisor."""
    employees, links, codes = read_tables(
        spark, data_dir, "hr_employees", "hr_supervisors", "hr_codes"
    )
    out = resolve_output_folder(spark, out_dir, "staff_supervisor_report")
    report = save_table(
        build_staff_details(
            employees.filter(staff.condition()), employees, links, codes
        ),
        f"{out}/staff",
    )
    write_csv(
        report.orderBy(F.asc_nulls_first("supervisor_id"), "company", "employee_id"),
        f"{out}/staff_csv",
    )
    return report


@job
def department_directories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filters: Mapping[str, StaffFilter] = DIRECTORIES,
) -> DataFrame:
    """Write a staff directory, sorted by name, for each org-code filter: legal, risk and safety by default."""
    employees, links = read_tables(spark, data_dir, "hr_employees", "hr_supervisors")
    staff_lists = build_staff_lists(
        employees, links, filters, "report", {"name": "prcknm", "title": "prtitl"}
    )
    return _write_lists(
        staff_lists,
        "report",
        f"{resolve_output_folder(spark, out_dir, 'department_directories')}/directories",
    )


@job
def org_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filters: Mapping[str, StaffFilter] = CHARTS,
) -> DataFrame:
    """Write an org chart feed, sorted by name, for each filter: operations and technology by default."""
    employees, links = read_tables(spark, data_dir, "hr_employees", "hr_supervisors")
    staff_lists = build_staff_lists(
        employees,
        links,
        filters,
        "chart",
        {"name": "prcknm", "dept": "prl03", "title": "prtitl"},
    )
    return _write_lists(
        staff_lists,
        "chart",
        f"{resolve_output_folder(spark, out_dir, 'org_charts')}/charts",
    )


def _write_lists(staff_lists: DataFrame, label_col: str, path: str) -> DataFrame:
    saved = save_table(staff_lists, path)
    write_csv(
        saved.orderBy(label_col, F.upper("name"), "name", "employee_id"),
        f"{path}_csv",
        folder_per=label_col,
    )
    return saved


def _select_supervisor_links(links: DataFrame, *extra_columns: Column) -> DataFrame:
    return links.select(
        *person_key("sper", "spen"),
        *person_key("spsper", "spspen", SUPERVISOR_KEY),
        *extra_columns,
    )


def _short_id() -> Column:
    """Return the user-facing ID: the last six characters of an already right-trimmed employee number."""
    return F.right("pren", F.lit(6))
