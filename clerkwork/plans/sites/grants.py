"""Flatten role assignments to rows and resolve site groups to their members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.functions.text import lower_case_set
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.sequences import compute_subset_support
from clerkwork.sources.tables import read_table, read_tables

# SharePoint principal types, the permission level that grants no access on its own, and report labels.
USER = "User"
SITE_GROUP = "SharePointGroup"
LIMITED_ACCESS = "Limited Access"
GROUP_GRANT_PREFIX = "SharePoint Group: "
DIRECT_GRANT_LABEL = "Direct Permissions"

GROUP_KEY = ["site_id", "group"]


def effective_levels(levels: Column | str) -> Column:
    """Return the permission levels excluding Limited Access, which grants no access on its own."""
    return F.filter(levels, lambda level: F.lower(level) != LIMITED_ACCESS.lower())


def explode_memberships(users: DataFrame) -> DataFrame:
    """Return one row per user and site group membership, with the ``group`` name lowercased."""
    return users.select(
        "site_id",
        F.explode(lower_case_set("group_names")).alias("group"),
        "login_name",
        "title",
    )


def joined_titles(users: DataFrame, key: list[str]) -> DataFrame:
    """Aggregate non-null user titles per key into a sorted, comma-separated ``users`` string.

    The report shows each group in one cell, so this is the only step that collects a whole group into a row.
    Duplicate titles are pre-aggregated to counts to reduce shuffle size.
    """
    title_counts = users.groupBy(*key, "title").agg(
        F.count("*").cast("int").alias("holders")
    )
    sorted_titles = F.sort_array(
        F.collect_list(F.when(F.isnotnull("title"), F.struct("title", "holders")))
    )
    expanded_titles = F.flatten(
        F.transform(
            sorted_titles,
            lambda entry: F.array_repeat(entry["title"], entry["holders"]),
        )
    )
    return title_counts.groupBy(*key).agg(
        F.array_join(expanded_titles, ",").alias("users")
    )


def headcount(users: DataFrame, key: list[str]) -> DataFrame:
    """Format the user count per key as a ``users`` string, for groups too large to list in one cell."""
    return users.groupBy(*key).agg(
        F.format_string("%d user(s)", F.count("*")).alias("users")
    )


def get_effective_grants(
    objects: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Return one row per assignment with an effective permission level, plus its object's ``passthrough_columns``.

    ``group`` holds the lowercased name of a site group; ``users`` holds the title of any other principal.
    """
    is_group_grant = f"grant.principal_type <=> '{SITE_GROUP}'"
    assignments = objects.select(
        *passthrough_columns,
        "site_id",
        F.posexplode("assignments").alias("place", "grant"),
    )
    return (
        assignments.withColumn(
            "permissions",
            prevent_filter_pushdown(
                F.array_join(effective_levels("grant.levels"), ",")
            ),
        )
        .filter("permissions != ''")
        .selectExpr(
            "*",
            "place + 1 as entry_no",
            "grant.principal_type",
            f"if({is_group_grant}, lower(grant.login_name), null) as group",
            f"if({is_group_grant}, null, grant.title) as users",
            f"if({is_group_grant}, '{GROUP_GRANT_PREFIX}' || grant.login_name, '{DIRECT_GRANT_LABEL}') as granted_through",
        )
        .drop("place", "grant")
    )


def with_members(
    grants: DataFrame, members: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Populate ``users`` from ``members`` for site group grants, dropping grants to unmatched site groups."""
    return (
        lookup_join(
            grants, members.withColumnRenamed("users", "members"), GROUP_KEY, like=like
        )
        .filter(
            f"members is not null or principal_type is distinct from '{SITE_GROUP}'"
        )
        .withColumn("users", F.coalesce("members", "users"))
        .drop(*GROUP_KEY, "members")
    )


def find_empty_group_grants(objects: DataFrame, users: DataFrame) -> DataFrame:
    """Count the objects on which each empty site group has an effective permission level."""
    group_grants = get_effective_grants(objects, "object_id").filter(
        "group is not null"
    )
    object_counts = group_grants.groupBy(*GROUP_KEY).agg(F.count_distinct("object_id"))
    empty_groups = object_counts.join(
        explode_memberships(users).select(*GROUP_KEY).distinct(), GROUP_KEY, "anti"
    )
    return empty_groups.toDF("site_id", "group_name", "objects")


def count_level_combinations(objects: DataFrame) -> DataFrame:
    """Return each subset of permission levels granted together, with the number of assignments containing it."""
    assignments = objects.select(F.explode("assignments").alias("grant")).filter(
        "grant is not null"
    )
    subsets = compute_subset_support(
        assignments.select(lower_case_set("grant.levels").alias("levels")), "levels"
    )
    return subsets.select("levels", F.size("levels").alias("level_count"), "support")


@job
def site_grant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each object's role assignments to rows, without Limited Access and with groups expanded."""
    objects, users = read_tables(spark, data_dir, "site_objects", "site_users")
    grants = with_members(
        get_effective_grants(objects, "object_id"),
        joined_titles(explode_memberships(users), GROUP_KEY),
    )
    return grants.select(
        "object_id",
        "entry_no",
        "users",
        "principal_type",
        "permissions",
        "granted_through",
    )


@job
def site_empty_group_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants to empty groups, which the permission report omits until the group has a member."""
    return find_empty_group_grants(
        *read_tables(spark, data_dir, "site_objects", "site_users")
    )


@job
def permission_level_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every combination of permission levels that is granted together."""
    return count_level_combinations(read_table(spark, data_dir, "site_objects"))
