"""File and folder inventories for a file share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.paths import (
    depth,
    extension,
    file_name,
    parent_path,
    self_and_ancestors,
)
from clerkwork.sources.share import files, read_share


def list_files(entries: DataFrame) -> DataFrame:
    """List each file with its path components, size and modification time."""
    return files(entries).select(
        "full_path",
        parent_path("full_path").alias("folder"),
        file_name("full_path").alias("file_name"),
        extension("full_path").alias("extension"),
        "size_bytes",
        "modified_at",
    )


def compute_folder_totals(entries: DataFrame) -> DataFrame:
    """Compute each folder's recursive subfolder and file counts, total bytes and latest file modification time.

    Entries are pre-aggregated by parent folder, then rolled up to the ancestors derived from the path.
    This avoids a tree traversal and works even if an intermediate folder has no row.
    """
    is_file = ~F.col("is_folder")
    direct_totals = (
        entries.filter("contains(full_path, '/')")
        .groupBy(parent_path("full_path").alias("folder_path"))
        .agg(
            F.count_if("is_folder").alias("subfolders"),
            F.count_if(is_file).alias("files"),
            F.sum(F.when(is_file, F.col("size_bytes"))).alias("total_bytes"),
            F.max(F.when(is_file, F.col("modified_at"))).alias("newest_file"),
        )
    )
    sum_columns = ["subfolders", "files", "total_bytes"]
    listed_folders = entries.filter("is_folder").selectExpr(
        "full_path as folder_path", "true as listed"
    )
    return (
        direct_totals.withColumn(
            "folder_path", F.explode(self_and_ancestors("folder_path"))
        )
        .unionByName(listed_folders, allowMissingColumns=True)
        .groupBy("folder_path")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            *[F.max(name).alias(name) for name in ("newest_file", "listed")],
        )
        .filter("listed")
        .fillna(0, sum_columns)
        .select(
            "folder_path",
            depth("folder_path").alias("depth"),
            *sum_columns,
            "newest_file",
        )
    )


@job
def file_inventory(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List every file in the share or a filesystem ``folder``, with its name, extension, size and modification time."""
    return list_files(read_share(spark, data_dir, folder))


@job
def folder_inventory(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List every folder with its recursive file count and total size."""
    return compute_folder_totals(read_share(spark, data_dir, folder))
