"""Conventions of the fixed-width HR warehouse.

The warehouse pads strings with spaces and ignores both padding and case in comparisons. Reports
therefore trim output with ``rtrim_string_columns``, preserving its case, and join and filter on
``match_key``. Nulls never match.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import match_key

# Warehouse codes: the sentinel end date of an active row, and the payroll status of a terminated employee.
OPEN_END_DATE = "99999999"
TERMINATED_STATUS = "ZZ"
# The companies that group-wide reports cover.
REPORTING_COMPANIES = ("001", "044", "051", "065")

PERSON_KEY = ["company", "employee_no"]
SUPERVISOR_KEY = ["supervisor_company", "supervisor_no"]


@dataclass(frozen=True)
class StaffFilter:
    """Filter for active employees, with codes to include (``having``) and exclude (``without``) per column."""

    having: Mapping[str, Sequence[str]] = field(default_factory=dict)
    without: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def condition(self) -> Column:
        condition = is_active()
        for name, codes in self.having.items():
            condition &= is_code(name, *codes)
        for name, codes in self.without.items():
            condition &= ~is_code(name, *codes)
        return condition


def rtrim_string_columns(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from all string columns."""
    return df.selectExpr(
        *[
            f"rtrim({name}) as {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        ]
    )


def is_code(column: Column | str, *codes: str) -> Column:
    """Return whether the column matches one of the codes, or null for null input."""
    return match_key(column).isin([code.rstrip(" ").upper() for code in codes])


def is_active() -> Column:
    """Return whether an employee has no termination date."""
    return F.col("prtedh") == 0


def person_key(
    company_col: Column | str,
    number_col: str,
    aliases: Sequence[str] = tuple(PERSON_KEY),
) -> list[Column]:
    """Return the normalized join key for a person: company and employee number."""
    return [
        match_key(company_col).alias(aliases[0]),
        match_key(number_col).alias(aliases[1]),
    ]


def payroll_person_key() -> list[Column]:
    """Return the person join key for payroll, adding the leading zero that HR uses in company codes."""
    return person_key(F.concat(F.lit("0"), "emcm"), "empid")


def active_payroll_groups() -> Column:
    """Return the unexpired payroll groups of a payroll row."""
    return F.filter(
        "control_groups", lambda group: F.rtrim(group["pcexpd"]) == OPEN_END_DATE
    )


def get_code_list(codes: DataFrame, list_type: str) -> DataFrame:
    """Return the code table rows for ``list_type``, with trailing spaces trimmed."""
    return rtrim_string_columns(codes.filter(is_code("cdtype", list_type)))


def get_parameter_values(codes: DataFrame, list_type: str) -> DataFrame:
    """Return a parameter list, such as an allow-list, as a single-column DataFrame."""
    return get_code_list(codes, list_type).select("cdfive")


def normalize_join_keys(df: DataFrame) -> DataFrame:
    """Normalize the values of a single-column DataFrame for use as join keys."""
    return df.toDF("value").select(match_key("value"))


def get_position_levels(codes: DataFrame) -> DataFrame:
    """Return ``org_level`` by ``company`` and ``position``, without deduplicating."""
    return get_code_list(codes, "POS").select(
        match_key("cder").alias("company"),
        match_key("cdfive").alias("position"),
        F.col("cddesc").alias("org_level"),
    )


def get_payroll_group_descriptions(codes: DataFrame) -> DataFrame:
    """Return the current ``description`` by ``division`` and ``payroll_group``, without deduplicating."""
    return (
        get_code_list(codes, "PR")
        .filter(F.col("cdexpd") == OPEN_END_DATE)
        .select(match_key("cder"), match_key("cdfive"), "cddesc")
        .toDF("division", "payroll_group", "description")
    )
