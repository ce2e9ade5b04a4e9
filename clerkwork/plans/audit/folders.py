"""Audit the access control lists (ACLs) of folders on a file share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.paths import parent_path
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.share import read_share
from clerkwork.sources.sinks import write_csv
from clerkwork.sources.workspace import resolve_output_folder

# Column headers for the CSV report.
COLUMN_HEADERS = {
    "folder_path": "Folder Path",
    "identity_ref": "IdentityReference",
    "access_type": "AccessControlType",
    "is_inherited": "IsInherited",
    "inheritance_flags": "InheritanceFlags",
    "propagation_flags": "PropagationFlags",
}


def get_access_entries(entries: DataFrame, root: str | None = None) -> DataFrame:
    """Return one row per folder ACL entry, optionally limited to ``root`` and its subfolders."""
    folders = entries.filter("is_folder")
    if root is not None:
        path = F.col("full_path")
        root_path = root.rstrip("/")
        folders = folders.filter((path == root_path) | path.startswith(f"{root_path}/"))
    return (
        folders.select("full_path", F.posexplode("acl"))
        .filter("col is not null")
        .selectExpr("full_path as folder_path", "pos + 1 as entry_no", "col.*")
    )


def find_inheritance_drift(entries: DataFrame) -> DataFrame:
    """Find ACL entries that are out of sync with the parent folder.

    An entry is ``missing`` if the folder should inherit it but does not, and ``stale`` if it is
    marked as inherited but the parent does not propagate it.
    """
    folders = entries.filter("is_folder and acl is not null")
    parents = folders.select(
        F.col("full_path").alias("parent"),
        _filter_acl_entries(
            lambda entry: entry["inheritance_flags"].contains("ContainerInherit")
        ).alias("expected"),
    )
    children = folders.filter("contains(full_path, '/')").select(
        F.col("full_path").alias("folder_path"),
        parent_path("full_path").alias("parent"),
        _filter_acl_entries(lambda entry: entry["is_inherited"]).alias("inherited"),
    )
    missing = F.array_except("expected", "inherited")
    stale = F.array_except("inherited", "expected")
    differences = F.create_map(F.lit("missing"), missing, F.lit("stale"), stale)
    return (
        lookup_join(children, parents, ["parent"], "inner")
        .select("folder_path", F.explode(differences).alias("finding", "entries"))
        .select("folder_path", F.inline("entries"), "finding")
    )


@job
def folder_acl_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write the ACL entries of every folder, or of those under ``root``, as one flat CSV report."""
    report = get_access_entries(read_share(spark, data_dir), root)
    write_csv(
        report,
        f"{resolve_output_folder(spark, out_dir, 'folder_acl_report')}/folder_acl_csv",
        COLUMN_HEADERS,
    )
    return report


@job
def folder_acl_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each folder's ACL with its parent's to detect broken inheritance and stale entries."""
    return find_inheritance_drift(read_share(spark, data_dir))


def _filter_acl_entries(predicate: Callable[[Column], Column]) -> Column:
    """Return the lowercased identity and the access type of matching ``acl`` entries where both are non-null."""
    matching = F.filter(
        "acl",
        lambda entry: predicate(entry)
        & F.isnotnull(entry["identity_ref"])
        & F.isnotnull(entry["access_type"]),
    )
    return F.transform(
        matching,
        lambda entry: F.struct(
            F.lower(entry["identity_ref"]).alias("identity_ref"),
            entry["access_type"].alias("access_type"),
        ),
    )
