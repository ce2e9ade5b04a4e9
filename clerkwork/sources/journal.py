"""An append-only table for deduplicating new batches against history without a full scan.

Batches are stored as LSM-style runs that are compacted like carries in a binary counter, so n batches
occupy at most log2(n) + 1 runs and a row is rewritten at most that many times. A compacted run is
partitioned by key hash, and a batch reads only the partitions that can contain its keys.

The caller tracks the batch count, so a batch is committed only by the caller's final write. Until
then the append can be retried with the same batch number.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.operators.joins import lookup_join
from clerkwork.operators.skew import estimate_size_bytes
from clerkwork.sources.sinks import SUCCESS_MARKER_OPTIONS
from clerkwork.sources.store import VersionedTable
from clerkwork.sources.workspace import glob_paths, stage, stage_measured

FOLDER_BYTES = 128 << 20

_HASH_SLOTS = 1 << 16


class Journal:
    """A table with lookup key ``key`` and deduplication key ``identity`` (default: ``key``). Both must be non-null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        identity: Sequence[str] = (),
        folder_bytes: int = FOLDER_BYTES,
    ):
        self.spark = spark
        self.runs = VersionedTable(spark, path, schema)
        self.key = list(key)
        self.identity = list(identity or key)
        self.folder_bytes = folder_bytes

    def rows(self, num_batches: int) -> DataFrame:
        """Return all rows in the first ``num_batches`` batches."""
        return self._read(_get_run_ids(num_batches))

    def compare(
        self, num_batches: int, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``incoming`` rows not in the first ``num_batches`` batches, and stored rows sharing their keys."""
        incoming = incoming.select(*self.runs.schema.names)
        if not num_batches:
            return incoming, self.rows(0)
        incoming, metrics = stage_measured(incoming, slots=F.collect_set(self._slot()))
        existing = stage(
            self._with_keys_of(
                incoming, self._read(_get_run_ids(num_batches), metrics["slots"])
            )
        )
        new_rows = stage(
            lookup_join(
                incoming,
                existing.select(*self.identity).distinct(),
                self.identity,
                "anti",
            )
        )
        return new_rows, self._with_keys_of(new_rows, existing)

    def append(self, batch_id: int, new_rows: DataFrame) -> DataFrame:
        """Store the new rows from ``compare`` as batch ``batch_id`` (0, 1, 2, ...) and return them for reuse."""
        runs_to_compact = set(_get_run_ids(batch_id)) - set(_get_run_ids(batch_id + 1))
        if not runs_to_compact:
            return self.runs.write(batch_id, new_rows)
        merged = self._read(runs_to_compact).unionByName(new_rows)
        slots_per_partition = ceil(
            _HASH_SLOTS / (estimate_size_bytes(merged) // self.folder_bytes + 1)
        )
        partitioned = merged.withColumn(
            "first_slot", self._slot() - self._slot() % slots_per_partition
        ).hint("rebalance", "first_slot")
        partitioned.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.runs.folder(batch_id), "overwrite", "first_slot"
        )
        return new_rows

    def _read(
        self, run_ids: Iterable[int], slots: Sequence[int] | None = None
    ) -> DataFrame:
        folders = [
            folder for run_id in run_ids for folder in self._folders(run_id, slots)
        ]
        if not folders:
            return self.runs.read([]).drop("version")
        return (
            self.spark.read.schema(self.runs.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def _folders(self, run_id: int, slots: Sequence[int] | None) -> set[str]:
        folders = glob_paths(self.spark, f"{self.runs.folder(run_id)}/first_slot=*")
        folder_by_slot = {int(folder.rpartition("=")[2]): folder for folder in folders}
        if slots is None or not folder_by_slot:
            return {self.runs.folder(run_id)}
        lower_bounds = sorted(folder_by_slot)
        return {
            folder_by_slot[lower_bounds[bisect_right(lower_bounds, slot) - 1]]
            for slot in slots
            if slot >= lower_bounds[0]
        }

    def _with_keys_of(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        return lookup_join(
            existing, incoming.select(*self.key).distinct(), self.key, "semi"
        )

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(_HASH_SLOTS))


def _get_run_ids(num_batches: int) -> list[int]:
    """Return the IDs of the runs containing the first ``num_batches`` batches. A run's ID is its last batch ID."""
    return [
        (num_batches >> bit << bit) - 1
        for bit in range(num_batches.bit_length())
        if num_batches >> bit & 1
    ]
