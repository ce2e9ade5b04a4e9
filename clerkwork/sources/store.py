"""Persist job state between runs as versioned Parquet folders.

A version is committed only once Spark has written its ``_SUCCESS`` marker. An interrupted run leaves
earlier versions readable, and the next run overwrites the incomplete one. Each table supports only
one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.operators.latest import get_latest_per_key
from clerkwork.sources.sinks import SUCCESS_MARKER_OPTIONS
from clerkwork.sources.workspace import glob_paths


class VersionStore:
    """A folder of numbered versions, in which only committed versions are visible."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class VersionedTable(VersionStore):
    """A version store whose versions all share one schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as the given version and read it back."""
        df.select(*self.schema.names).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.folder(version), mode="overwrite"
        )
        return self.read([version]).drop("version")

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions with an added ``version`` column. ``versions`` may be empty."""
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            return (
                self.spark.range(0)
                .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, versions))
        )

    def read_all(self) -> DataFrame:
        return self.read(self.versions())

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self.read(self.versions()[-1:]).drop("version")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table.
    A full snapshot is written every ``compact_every`` versions, which bounds how many a reader merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.history = VersionedTable(spark, path, schema)
        self.key = list(key)
        self.compact_every = compact_every

    def has_version(self, version: int) -> bool:
        return version in self.history.versions()

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` by key. This is a no-op if ``version`` is already committed."""
        committed_versions = self.history.versions()
        if version in committed_versions:
            return
        if committed_versions and version % self.compact_every == 0:
            existing = self.history.read(self._in_force(committed_versions))
            combined = existing.unionByName(df.withColumn("version", F.lit(version)))
            df = get_latest_per_key(combined, self.key, ["version"])
        self.history.write(version, df)

    def current(self) -> DataFrame:
        active_versions = self._in_force(self.history.versions())
        df = self.history.read(active_versions)
        return (
            get_latest_per_key(df, self.key, ["version"])
            if len(active_versions) > 1
            else df
        ).drop("version")

    def _in_force(self, versions: list[int]) -> list[int]:
        latest_snapshot = max(
            (version for version in versions if version % self.compact_every == 0),
            default=0,
        )
        return [version for version in versions if version >= latest_snapshot]
