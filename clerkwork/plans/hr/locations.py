"""List open establishments for equal-opportunity reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import match_key
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.hr.warehouse import (
    REPORTING_COMPANIES,
    get_code_list,
    is_code,
    rtrim_string_columns,
)
from clerkwork.sources.sinks import save_table, run_concurrently, write_csv
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import resolve_output_folder

# Fixed-width layout of elfut3, as (1-based start position, length).
FIXED_WIDTH_FIELDS = {
    "start_date": (1, 10),
    "stop_date": (11, 10),
    "training_allowed": (21, 1),
    "location_type": (22, 3),
    "orientation": (25, 1),
    "pst_required": (26, 3),
    "simulated_phone": (29, 4),
}
_LOCATION_KEY = ["company_key", "location_key"]


def get_location_descriptions(codes: DataFrame) -> DataFrame:
    """Return the minimum description and case-insensitive distinct description count per company and location."""
    return (
        get_code_list(codes, "LOC")
        .groupBy(
            match_key("cder").alias("company_key"),
            match_key("cdfive").alias("location_key"),
        )
        .agg(
            F.min("cddesc").alias("location_description"),
            F.count_distinct(F.upper("cddesc")).alias("descriptions"),
        )
        .filter("company_key is not null")
    )


def open_locations(
    locations: DataFrame,
    codes: DataFrame,
    companies: Sequence[str] = REPORTING_COMPANIES,
) -> DataFrame:
    """Return the given companies' establishments that have no stop date, with the fixed-width fields parsed."""
    parsed_fields = {
        name: F.rtrim(F.substring("elfut3", *field_spec))
        for name, field_spec in FIXED_WIDTH_FIELDS.items()
    }
    active_locations = (
        rtrim_string_columns(locations.filter(is_code("eler", *companies)))
        .withColumns(
            {
                **parsed_fields,
                "company_key": match_key("eler"),
                "location_key": match_key("ellocation"),
            }
        )
        .filter("stop_date = ''")
    )
    return lookup_join(
        active_locations, get_location_descriptions(codes), _LOCATION_KEY
    ).selectExpr(
        "eler as company",
        "ellocation as location_code",
        "location_description",
        "eladdress as address",
        "eladd2 as address2",
        "elcity as city",
        "elstate as state",
        "elzip as zip_code",
        "elcounty as county",
        "elactivity as activity",
        *FIXED_WIDTH_FIELDS,
        "eltl1 as future_phone",
        "eludlp as unit",
        "elfut2 as naics",
        "elsic as sic",
        "elunt as unit_code",
    )


@job
def open_locations_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    companies: Sequence[str] = REPORTING_COMPANIES,
) -> DataFrame:
    """Write the open establishments as CSV sorted by location code, and list codes with conflicting descriptions."""
    locations, codes = read_tables(spark, data_dir, "hr_locations", "hr_codes")
    out = resolve_output_folder(spark, out_dir, "open_locations_report")
    report, _ = run_concurrently(
        spark,
        lambda: save_table(
            open_locations(locations, codes, companies), f"{out}/locations"
        ),
        lambda: save_table(
            get_location_descriptions(codes).filter("descriptions > 1"),
            f"{out}/ambiguous_codes",
        ),
    )
    write_csv(
        report.orderBy(F.upper("location_code"), "company", "unit_code"),
        f"{out}/locations_csv",
    )
    return report
