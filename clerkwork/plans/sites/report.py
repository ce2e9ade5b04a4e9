"""Build the permission report for each site collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.operators.joins import fanout_join
from clerkwork.operators.skew import can_broadcast
from clerkwork.plans.hr.warehouse import get_parameter_values
from clerkwork.plans.sites.grants import (
    DIRECT_GRANT_LABEL,
    GROUP_KEY,
    headcount,
    joined_titles,
    explode_memberships,
    get_effective_grants,
    with_members,
)
from clerkwork.plans.sites.objects import (
    description,
    has_unique_permissions,
    is_root,
    get_objects_in_scope,
    is_reported_as_unique,
    with_permission_source,
)
from clerkwork.sources.sinks import save_table, run_concurrently, write_csv
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import resolve_output_folder, stage

# Column headers of the CSV report, and the constant values of a collection's administrators row.
HEADINGS = {
    "object_type": "Object",
    "title": "Title",
    "url": "URL",
    "has_unique": "HasUniquePermissions",
    "users": "Users",
    "principal_type": "Type",
    "permissions": "Permissions",
    "granted_through": "GrantedThrough",
}
_SITE_ADMIN_VALUES = {
    "object_type": "Site Collection",
    "has_unique": True,
    "principal_type": "Site Collection Administrators",
    "permissions": "Site Owner",
    "granted_through": DIRECT_GRANT_LABEL,
    "users": "",
    # Real group names are lowercased, so this sentinel cannot collide with them.
    "group": "ADMINISTRATORS",
}
_REPORT_SORT_COLUMNS = ["root_id", "object_id", "entry_no"]


def get_group_members(users: DataFrame) -> DataFrame:
    """Return the members of every site group, plus each collection's administrators as a synthetic group."""
    administrators = users.filter("is_site_admin").withColumn(
        "group", F.lit(_SITE_ADMIN_VALUES["group"])
    )
    return (
        explode_memberships(users)
        .select(*GROUP_KEY, "title")
        .unionByName(administrators.select(*GROUP_KEY, "title"))
    )


def build_report_grants(
    objects: DataFrame,
    system_lists: DataFrame,
    recursive: bool = False,
    item_level: bool = False,
    include_inherited: bool = False,
) -> DataFrame:
    """Build the report rows without the member lists (by far the widest values), which ``with_members`` adds.

    ``system_lists`` is a single-column DataFrame of list titles to exclude. ``object_id`` and ``entry_no``
    define the sort order and are null in a collection's administrators row.
    """
    report_cols = ["root_id", "object_id", *description(), "has_unique"]
    if include_inherited:
        source_grants = get_effective_grants(
            objects.filter(has_unique_permissions()),
            F.col("object_id").alias("source_id"),
        )
        scoped_objects = get_objects_in_scope(
            objects.drop("assignments"), system_lists, recursive, item_level
        )
        resolved_objects = with_permission_source(
            scoped_objects.select(*report_cols, "parent_id"), objects
        ).drop("parent_id", "distance")
        grants = fanout_join(
            resolved_objects, source_grants, ["source_id"], "inner"
        ).drop("source_id")
    else:
        grants = get_effective_grants(
            get_objects_in_scope(objects, system_lists, recursive, item_level).filter(
                is_reported_as_unique()
            ),
            *report_cols,
        )
    roots = objects.filter(is_root()).selectExpr(
        "site_id", "object_id as root_id", "title", "web_url as url"
    )
    administrators = roots.withColumns(
        {name: F.lit(value) for name, value in _SITE_ADMIN_VALUES.items()}
    )
    return grants.unionByName(administrators, allowMissingColumns=True)


def sort_and_join_members(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Sort the report rows, then join the member lists. ``members`` must be small enough to broadcast."""
    # Spark would eliminate a sort directly below a join; the generated column acts as an optimizer barrier.
    sorted_grants = grants.orderBy(*_REPORT_SORT_COLUMNS).withColumn(
        "group", prevent_filter_pushdown(F.col("group"))
    )
    return with_members(sorted_grants, F.broadcast(members))


@job
def site_permission_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recursive: bool = False,
    item_level: bool = False,
    include_inherited: bool = False,
    members_apart: bool = False,
) -> DataFrame:
    """Write each site collection's permission report as CSV, with its administrators first.

    By default the report covers the root web and its lists with unique permissions.
    ``recursive`` adds sub-sites, ``item_level`` adds folders, files and items, and
    ``include_inherited`` reports every object with its effective grants.

    Set ``members_apart`` when a group is too large to list in one cell. The report then shows
    each group's member count, and the members are written to separate tables, one per row.
    """
    objects, users, codes = read_tables(
        spark, data_dir, "site_objects", "site_users", "hr_codes"
    )
    out_path = resolve_output_folder(spark, out_dir, "site_permission_report")
    if members_apart:
        save_table(explode_memberships(users), f"{out_path}/group_members")
        save_table(
            users.filter("is_site_admin").select("site_id", "login_name", "title"),
            f"{out_path}/administrators",
        )
    aggregate_members = headcount if members_apart else joined_titles
    system_lists = get_parameter_values(codes, "XLIST")
    grants, members = run_concurrently(
        spark,
        lambda: stage(
            build_report_grants(
                objects, system_lists, recursive, item_level, include_inherited
            )
        ),
        lambda: stage(aggregate_members(get_group_members(users), GROUP_KEY)),
    )
    if can_broadcast(members):
        report, _ = run_concurrently(
            spark,
            lambda: save_table(
                with_members(grants, members), f"{out_path}/permissions"
            ),
            lambda: write_csv(
                sort_and_join_members(grants, members),
                f"{out_path}/permissions_csv",
                HEADINGS,
            ),
        )
    else:
        report = save_table(with_members(grants, members), f"{out_path}/permissions")
        write_csv(
            report.orderBy(*_REPORT_SORT_COLUMNS),
            f"{out_path}/permissions_csv",
            HEADINGS,
        )
    return report.select("root_id", *HEADINGS)


@job
def site_permission_report_recursive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members_apart: bool = False,
) -> DataFrame:
    """Write the permission report for objects with unique permissions, including sub-sites and items."""
    return site_permission_report(
        spark,
        data_dir,
        out_dir,
        recursive=True,
        item_level=True,
        members_apart=members_apart,
    )


@job
def site_permission_report_inherited(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members_apart: bool = False,
) -> DataFrame:
    """Write the full permission report: every site, visible list and item with its effective grants."""
    return site_permission_report(
        spark,
        data_dir,
        out_dir,
        recursive=True,
        item_level=True,
        include_inherited=True,
        members_apart=members_apart,
    )
