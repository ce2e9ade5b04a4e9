"""Classify securable objects and resolve their URLs, scan scope and permission inheritance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.text import match_key
from clerkwork.operators.graph import find_terminal_nodes
from clerkwork.operators.joins import lookup_join
from clerkwork.plans.hr.warehouse import get_parameter_values, normalize_join_keys
from clerkwork.sources.tables import read_table, read_tables

_PATH_COLUMNS = ["root_id", "web_depth", "inheriting_webs"]


def has_unique_permissions() -> Column:
    """Check whether an object has unique permissions. A null flag is treated as inherited."""
    return F.col("has_unique").eqNullSafe(True)


def is_root() -> Column:
    """Check whether an object is the root web of a site collection."""
    return F.expr("kind = 'Web' and parent_id is null")


def description() -> list[Column]:
    """Return ``object_type``, ``title`` and absolute ``url`` columns. Requires the list's form path in ``list_form``."""
    object_type = (
        F.when(F.col("kind") == "Web", "Site")
        .when(F.col("kind") != "ListItem", "List or Library")
        .when(F.col("fs_type") == "Folder", "Folder")
        .when(F.isnotnull("file_name"), "File")
        .otherwise("List Item")
    )
    origin = F.replace("web_url", "web_path")
    url = (
        F.when(object_type == "Site", F.col("web_url"))
        .when(
            object_type == "List Item",
            F.concat_ws("", origin, "list_form", F.lit("?ID="), "item_no"),
        )
        .otherwise(F.concat_ws("", origin, "object_path"))
    )
    title = F.when(object_type.isin("Folder", "File"), F.col("file_name")).otherwise(
        F.col("title")
    )
    return [object_type.alias("object_type"), title.alias("title"), url.alias("url")]


def build_object_catalog(objects: DataFrame) -> DataFrame:
    """Return each object's type, title and URL. Only non-file items need the list's form path, so others skip the join."""
    needs_form = F.expr("kind = 'ListItem' and file_name is null")
    list_forms = objects.filter("form_path is not null").selectExpr(
        "object_id as list_id", "form_path as list_form"
    )
    items_with_forms = lookup_join(objects.filter(needs_form), list_forms, ["list_id"])
    all_objects = items_with_forms.unionByName(
        objects.filter(~needs_form), allowMissingColumns=True
    )
    return all_objects.select("object_id", *description())


def with_permission_source(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``source_id``, the nearest ancestor (or the object itself) with unique permissions, and its ``distance``.

    Both are null if the parent chain ends or cycles before reaching one. Most objects are leaves, so only
    parents of inheriting objects are traversed, and each row is then joined to its parent's result.
    """
    inherits_from = F.when(~has_unique_permissions(), F.col("parent_id"))
    parent_ids = objects.select(inherits_from.alias("node"))
    edges = (
        objects.filter(has_unique_permissions() | F.isnotnull("parent_id"))
        .select("object_id", inherits_from)
        .toDF("node", "next")
    )
    parent_sources = find_terminal_nodes(
        edges.join(parent_ids.distinct(), "node", "semi")
    )
    has_unique = has_unique_permissions()
    return (
        lookup_join(
            df.withColumn("node", inherits_from),
            parent_sources,
            ["node"],
            like=parent_ids,
        )
        .withColumn(
            "source_id", F.when(has_unique, F.col("object_id")).otherwise(F.col("end"))
        )
        .withColumn("distance", F.when(has_unique, 0).otherwise(F.col("hops") + 1))
        .drop(*parent_sources.columns)
    )


def get_objects_in_scope(
    objects: DataFrame, system_lists: DataFrame, recursive: bool, item_level: bool
) -> DataFrame:
    """Return the objects in scan scope: webs, their visible lists and, with ``item_level``, those lists' items.

    Only root webs are included unless ``recursive`` is set. Adds ``root_id``, ``web_depth``, ``list_form``
    and ``inheriting_webs``, the number of non-root webs on the path from the root that inherit permissions.
    """
    webs = objects.filter("kind = 'Web'")
    web_paths = _find_paths_from_roots(webs, recursive)
    visible_lists = _get_visible_lists(objects, system_lists)
    all_lists = objects.filter("kind = 'List'")
    lists = lookup_join(
        visible_lists,
        web_paths.toDF("parent_id", *_PATH_COLUMNS),
        ["parent_id"],
        "inner",
        like=all_lists,
    )
    webs_and_lists = (
        webs.join(web_paths, "object_id")
        .unionByName(lists)
        .withColumn("list_form", F.lit(None).cast("string"))
    )
    if not item_level:
        return webs_and_lists
    parent_lists = lists.selectExpr(
        "object_id as list_id", "form_path as list_form", *_PATH_COLUMNS
    )
    return webs_and_lists.unionByName(
        lookup_join(
            objects.filter("kind = 'ListItem'"), parent_lists, ["list_id"], "inner"
        )
    )


def is_reported_as_unique() -> Column:
    """Check whether a scanned object appears in a report that excludes inherited permissions.

    Such a report skips webs that inherit permissions, so all their descendants are excluded too.
    """
    return is_root() | (has_unique_permissions() & (F.col("inheriting_webs") == 0))


@job
def site_object_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every object as site, list, folder, file or list item, with its title and URL."""
    return build_object_catalog(
        read_table(spark, data_dir, "site_objects").drop("assignments")
    )


@job
def site_permission_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each object's permission source: itself or its nearest ancestor with unique permissions."""
    objects = read_table(spark, data_dir, "site_objects").select(
        "object_id", "parent_id", "has_unique"
    )
    return with_permission_source(objects, objects).select(
        "object_id", "source_id", "distance"
    )


@job
def site_scan_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the objects that the permission report covers by default and in a recursive, item-level scan."""
    objects, codes = read_tables(spark, data_dir, "site_objects", "hr_codes")
    pruned_objects = objects.drop(
        "file_name", "web_url", "web_path", "object_path", "assignments"
    )
    return get_objects_in_scope(
        pruned_objects,
        get_parameter_values(codes, "XLIST"),
        recursive=True,
        item_level=True,
    ).select(
        "object_id",
        "root_id",
        "web_depth",
        (
            is_reported_as_unique() & F.expr("web_depth = 0 and kind != 'ListItem'")
        ).alias("in_default"),
        is_reported_as_unique().alias("in_recursive"),
    )


def _find_paths_from_roots(webs: DataFrame, recursive: bool) -> DataFrame:
    """Return the ``object_id`` of each web in scope, with its root, depth and count of inheriting webs."""
    if not recursive:
        return (
            webs.filter(is_root())
            .selectExpr("object_id", "object_id", "0", "0")
            .toDF("object_id", *_PATH_COLUMNS)
        )
    edges = webs.select(
        "object_id", "parent_id", (~has_unique_permissions()).cast("int")
    ).toDF("node", "next", "inherits")
    return (
        find_terminal_nodes(edges, ["inherits"])
        .select("node", "end", "hops", "inherits")
        .toDF("object_id", *_PATH_COLUMNS)
    )


def _get_visible_lists(objects: DataFrame, system_lists: DataFrame) -> DataFrame:
    visible_lists = objects.filter("kind = 'List' and not is_hidden").withColumn(
        "title_key", match_key("title")
    )
    excluded_titles = normalize_join_keys(system_lists).toDF("title_key").distinct()
    return lookup_join(visible_lists, excluded_titles, ["title_key"], "anti").drop(
        "title_key"
    )
