"""Count the objects each user can access, and those on which they have Full Control.

Joining every member of a group to every object granted to that group is quadratic in a large site,
so the counts are computed without that join:

* Objects are counted per *permission source*, the object whose grants apply to them.
* Sources granted to the same set of groups are pre-aggregated, and users' group sets are deduplicated.
* A user's groups are ordered from most to least used, and each contributes only the sources that no
  preceding group covers. That increment depends only on the prefix of the ordering, so it is shared
  between users; a site's most used group is aggregated once, regardless of its member count.
* A direct grant contributes its source unless one of the user's groups already covers it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.functions.text import lower_case_set
from clerkwork.operators.joins import fanout_join, lookup_join
from clerkwork.plans.sites.grants import GROUP_KEY, SITE_GROUP, USER, effective_levels
from clerkwork.plans.sites.objects import has_unique_permissions, with_permission_source
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import stage

FULL_CONTROL = "Full Control"

_MEASURES = {
    "objects": lambda levels: F.size(effective_levels(levels)) > 0,
    "full_control_objects": lambda levels: F.exists(
        levels, lambda level: F.lower(level) == FULL_CONTROL.lower()
    ),
}
_MEMBERSHIP_KEY = ["site_id", "member_of"]
_ACCOUNT_KEY = ["site_id", "login_name"]


def count_accessible_objects(objects: DataFrame, users: DataFrame) -> DataFrame:
    """Return the counts of accessible ``objects`` and ``full_control_objects`` for each site user."""
    sources = stage(_build_weighted_sources(objects))
    accounts = users.select(
        *_ACCOUNT_KEY,
        prevent_filter_pushdown(lower_case_set("group_names")).alias("member_of"),
    )

    group_access = lookup_join(
        accounts, _aggregate_membership_access(accounts, sources), _MEMBERSHIP_KEY
    )
    user_grants = sources.select(
        "site_id", F.explode("logins").alias("login"), "groups", *_MEASURES
    )
    direct_access = fanout_join(
        accounts.withColumn("login", F.lower("login_name")),
        user_grants,
        ["site_id", "login"],
        "inner",
    )
    return (
        group_access.unionByName(
            direct_access.filter(~F.arrays_overlap("member_of", "groups")),
            allowMissingColumns=True,
        )
        .groupBy(*_ACCOUNT_KEY)
        .agg(*_sum_measures())
        .fillna(0, list(_MEASURES))
    )


@job
def site_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's accessible and Full Control objects, across direct and group grants."""
    return count_accessible_objects(
        *read_tables(spark, data_dir, "site_objects", "site_users")
    )


def _build_weighted_sources(objects: DataFrame) -> DataFrame:
    """Return one row per source and measure, with the qualifying ``groups`` and ``logins`` and the object count."""
    tree = objects.select("object_id", "parent_id", "has_unique")
    weights = (
        with_permission_source(tree, tree)
        .groupBy(F.col("source_id").alias("object_id"))
        .count()
    )

    def get_principals(principal_type: str, measure: str) -> Column:
        matching_grants = F.filter(
            "assignments",
            lambda grant: (grant["principal_type"] == principal_type)
            & _MEASURES[measure](grant["levels"]),
        )
        return lower_case_set(matching_grants["login_name"])

    measure_structs = [
        F.struct(
            F.lit(measure),
            get_principals(SITE_GROUP, measure),
            get_principals(USER, measure),
        )
        for measure in _MEASURES
    ]
    sources = objects.filter(has_unique_permissions()).select(
        "object_id",
        "site_id",
        F.inline(F.array(*measure_structs)).alias("measure", "groups", "logins"),
    )
    count_exprs = [f"if(measure = '{name}', count, 0) as {name}" for name in _MEASURES]
    granted_sources = sources.filter("size(groups) + size(logins) > 0")
    return granted_sources.join(weights, "object_id").selectExpr(
        "site_id", "groups", "logins", *count_exprs
    )


def _aggregate_membership_access(accounts: DataFrame, sources: DataFrame) -> DataFrame:
    """Aggregate the access measures for each distinct set of groups."""
    group_grants = (
        sources.groupBy("site_id", "groups")
        .agg(*_sum_measures())
        .withColumn("group", F.explode("groups"))
    )
    usage_counts = group_grants.groupBy(*GROUP_KEY).count()
    memberships = (
        accounts.select(*_MEMBERSHIP_KEY)
        .distinct()
        .withColumn("group", F.explode("member_of"))
    )
    prefixes = (
        lookup_join(memberships, usage_counts, GROUP_KEY, "inner")
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "group")), asc=False)[
                "group"
            ].alias("ordered")
        )
        .select(
            *_MEMBERSHIP_KEY, "ordered", F.posexplode("ordered").alias("turn", "group")
        )
        .select(
            *_MEMBERSHIP_KEY, "group", F.slice("ordered", 1, "turn").alias("earlier")
        )
    )
    prefixes = stage(prefixes)
    prefix_key = [*GROUP_KEY, "earlier"]
    increments = (
        fanout_join(
            prefixes.select(*prefix_key).distinct(), group_grants, GROUP_KEY, "inner"
        )
        .filter(~F.arrays_overlap("earlier", "groups"))
        .groupBy(*prefix_key)
        .agg(*_sum_measures())
    )
    return (
        lookup_join(prefixes, increments, prefix_key, "inner")
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(*_sum_measures())
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]
