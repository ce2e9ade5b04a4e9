"""Remove substrings that occur in an earlier document, using a logarithmic family of suffix arrays.

Texts are split into passages (``passages.py``) and partitioned into fixed-size shards, with identical
windows in the same shard. Within a shard, each batch of documents gets a suffix array, is merge-scanned
against the existing levels for long matches, and becomes a level; levels of equal size are merged
(``suffix_levels.py``). Matched passages are compared byte by byte, and the duplicate spans are joined back
to their documents.

Identical passages are deduplicated map-side before the shuffle, and again as they stream into their shard.
A shard's memory usage therefore stays bounded even if one text makes up a third of the corpus.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import prevent_filter_pushdown, let
from clerkwork.llm.arrays import split_batches_by_size, flatten_to_bytes
from clerkwork.llm.corpus import unpack_row, pack_row
from clerkwork.llm.passages import (
    ANCHOR_BUCKET_BITS,
    PassageParams,
    anchor_buckets,
    anchor_hashes,
    extract_passages,
    pack_blocks,
    pack_headers,
    unpack_blocks,
    unpack_headers,
)
from clerkwork.llm.staging import ensure_deterministic_order, shuffles_released
from clerkwork.llm.suffix_levels import (
    LevelFamily,
    deduplicate_passages,
    is_later_duplicate,
)
from clerkwork.operators.skew import get_shuffle_parallelism
from clerkwork.sources.store import VersionedTable
from clerkwork.sources.workspace import stage

MIN_REPEAT_BYTES = 50
SHARD_BYTES = 4 << 20

_BATCH_BYTES = 4 << 20
_PASSAGES_HELD = 400_000
_COMMON_ANCHOR_SAMPLE_COUNT = 32
_MAX_SAMPLE_FRACTION = 0.05
_MAX_COMMON_ANCHORS = 1 << 18
_MIN_DOC_ID_SENTINEL = np.iinfo(np.int64).min
_SOURCE_POSITION_FIELDS = ("doc_id", "variant", "start")
_SHARD_PLAN_SCHEMA = "min_bytes int, shards int, common_anchors array<int>"
_BLOCK_SCHEMA = "shard int, heads binary, texts binary, positions binary"
_BLOCK_TYPE = pa.struct(
    [
        ("shard", pa.int32()),
        *[(name, pa.binary()) for name in ("heads", "texts", "positions")],
    ]
)


@dataclass(frozen=True)
class _ShardPlan:
    min_bytes: int
    shards: int
    common_anchors: Sequence[int]


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    batches: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every span of at least ``min_bytes`` in ``text`` that also occurs under a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal duplicate spans as ``start`` and ``end`` byte offsets; ``kept_bytes``,
    the remaining bytes; and ``kept_text``, the remaining text without partial UTF-8 characters at span
    boundaries. Existing columns with these names are overwritten. Duplicates within a single document are
    kept, and matching uses the original input rather than the deduplicated text.

    Null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching. Rows that share an
    id, identical or not, are not deduplicated against each other, and each gets its own result. ``batches``
    and ``shard_bytes`` only affect performance.
    """
    docs = ensure_deterministic_order(docs)
    total_bytes, variant = _size_and_variant(docs)
    shard_plan = _plan_shards(docs, min_bytes, total_bytes, total_bytes, shard_bytes)
    with shuffles_released(docs.sparkSession):
        duplicate_blocks = stage(
            _find_duplicate_blocks(
                _shard_passages(docs, variant, shard_plan), min_bytes, batches
            )
        )
    return _remove_spans(docs, variant, duplicate_blocks, min_bytes)


class SuffixIndex:
    """An incremental suffix array index persisted under ``path``, for a corpus ingested over multiple runs.

    Batch n writes a level whose size in batches is the value of the lowest set bit of n, merging the
    preceding smaller levels; larger levels are read but not rewritten. The first batch fixes
    ``min_bytes`` and the shard count, which is sized for a total of ``planned_bytes`` of text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        planned_bytes: int,
        min_bytes: int = MIN_REPEAT_BYTES,
    ):
        self.sharding = VersionedTable(spark, f"{path}/sharding", _SHARD_PLAN_SCHEMA)
        self.levels = VersionedTable(spark, f"{path}/levels", _BLOCK_SCHEMA)
        self.planned_bytes = planned_bytes
        self.min_bytes = min_bytes

    def add(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Index a batch and deduplicate it as in ``remove_duplicate_spans``.

        Batches are numbered consecutively from 1, and documents in earlier batches are treated as having
        smaller ids. A batch that is already stored is not reindexed, so failed runs are safe to retry.
        """
        stored_versions = self.levels.versions()
        if not 1 <= batch_id <= len(stored_versions) + 1:
            raise ValueError(
                f"The next batch is number {len(stored_versions) + 1}, not {batch_id}."
            )
        docs = ensure_deterministic_order(docs)
        total_bytes, variant = _size_and_variant(docs)
        if not self.sharding.versions():
            initial_plan = _plan_shards(
                docs, self.min_bytes, total_bytes, self.planned_bytes, SHARD_BYTES
            )
            self.sharding.write(
                0,
                docs.sparkSession.createDataFrame(
                    [vars(initial_plan)], self.sharding.schema
                ),
            )
        shard_plan = _ShardPlan(*self.sharding.latest().first())
        if batch_id not in stored_versions:
            stored_levels = self.level_sizes(batch_id - 1)
            stored_blocks = self.levels.read(list(stored_levels)).filter(
                F.isnotnull("positions")
            )
            blocks = _shard_passages(docs, variant, shard_plan).unionByName(
                stored_blocks, allowMissingColumns=True
            )
            self.levels.write(
                batch_id,
                _find_duplicate_blocks(blocks, shard_plan.min_bytes, 1, stored_levels),
            )
        return _remove_spans(
            docs,
            variant,
            self.levels.read([batch_id]).filter(F.isnull("texts")),
            shard_plan.min_bytes,
        )

    @staticmethod
    def level_sizes(batches: int) -> dict[int, int]:
        """Return ``{last batch id: batch count}`` for the levels active after ``batches`` batches, largest first."""
        set_bits = [
            bit for bit in reversed(range(batches.bit_length())) if batches >> bit & 1
        ]
        return {batches >> bit << bit: 1 << bit for bit in set_bits}


def _size_and_variant(docs: DataFrame) -> tuple[int, Column]:
    """Return the total text size in bytes and a column that distinguishes texts with the same id.

    The column is a constant 0, which avoids hashing, if no id has more than one distinct text.
    """
    text_hash = F.xxhash64("text")
    by_id = docs.filter(F.isnotnull("doc_id")).groupBy("doc_id")
    id_stats = by_id.agg(
        F.sum(F.octet_length("text")).alias("size"),
        (F.min(text_hash) != F.max(text_hash)).alias("shared"),
    )
    total_bytes, has_variants = id_stats.select(
        F.sum("size"), F.bool_or("shared")
    ).first()
    return total_bytes or 0, (
        text_hash if has_variants else F.lit(0).cast("long")
    ).alias("variant")


def _plan_shards(
    docs: DataFrame,
    min_bytes: int,
    total_bytes: int,
    planned_bytes: int,
    shard_bytes: int,
) -> _ShardPlan:
    """Choose the shard count and sample for common anchors that could each fill an eighth of a shard."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            data, _ = flatten_to_bytes(batch["text"])
            for offset in range(0, len(data), _BATCH_BYTES):
                buckets = anchor_buckets(
                    anchor_hashes(data[offset : offset + _BATCH_BYTES])
                )
                yield pa.record_batch(
                    list(np.unique(buckets, return_counts=True)),
                    ["anchor", "sightings"],
                )

    num_shards = max(
        ceil(planned_bytes / shard_bytes), get_shuffle_parallelism(docs.sparkSession)
    )
    input_fraction = min(total_bytes / max(planned_bytes, 1), 1)
    common_threshold = max(
        input_fraction * shard_bytes / 8 / PassageParams(min_bytes).max_windows, 1
    )
    sample = docs.select("text").sample(
        min(_COMMON_ANCHOR_SAMPLE_COUNT / common_threshold, _MAX_SAMPLE_FRACTION),
        seed=1,
    )
    common_anchors = (
        sample.mapInArrow(count_anchors, "anchor long, sightings long")
        .groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .filter(F.col("sightings") >= _COMMON_ANCHOR_SAMPLE_COUNT)
        .orderBy(F.desc("sightings"), "anchor")
        .limit(_MAX_COMMON_ANCHORS)
    )
    return _ShardPlan(
        min_bytes, num_shards, common_anchors.toArrow()["anchor"].to_pylist()
    )


def _shard_passages(
    docs: DataFrame, variant: Column, shard_plan: _ShardPlan
) -> DataFrame:
    """Partition passages into compressed blocks by shard. Blocks with null ``texts`` list known duplicates.

    Which duplicates are found here depends on row order, so ``docs`` must come from ``ensure_deterministic_order``.
    """
    params = PassageParams(shard_plan.min_bytes)

    def partition_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(1 << ANCHOR_BUCKET_BITS, bool)
        is_common[shard_plan.common_anchors] = True
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            source_positions, unique_indices = np.unique(
                [batch[name].to_numpy() for name in _SOURCE_POSITION_FIELDS],
                return_index=True,
                axis=1,
            )
            passages, row_indices, hashes = extract_passages(
                *flatten_to_bytes(batch["text"].take(unique_indices)), params, is_common
            )
            for name, source_values in zip(_SOURCE_POSITION_FIELDS, source_positions):
                passages[name] += source_values[row_indices]
            shard_ids = (hashes >> 8) % shard_plan.shards
            is_duplicate = is_later_duplicate(passages)
            yield _block_batch(
                [
                    (
                        int(shard_ids.sum() % shard_plan.shards),
                        pack_headers(passages[is_duplicate]),
                        None,
                        None,
                    )
                ]
            )
            order = np.flatnonzero(~is_duplicate)[
                shard_ids[~is_duplicate].argsort(kind="stable")
            ]
            unique_shards, shard_starts = np.unique(shard_ids[order], return_index=True)
            blocks = pack_blocks(passages.take(order), shard_starts.tolist(), params)
            yield _block_batch(
                (shard, *block, None)
                for shard, block in zip(unique_shards.tolist(), blocks)
            )

    # Split long texts into overlapping slices, each containing the windows that start in its first _BATCH_BYTES.
    slice_starts = F.explode(
        F.sequence(
            F.lit(0), F.octet_length("text") - params.min_bytes, F.lit(_BATCH_BYTES)
        )
    )
    eligible_docs = docs.filter(
        F.isnotnull("doc_id") & (F.octet_length("text") >= params.min_bytes)
    )
    sliced = eligible_docs.select(
        F.col("doc_id").cast("long"), variant, slice_starts.alias("start"), "text"
    )
    text = F.substring(
        F.col("text").cast("binary"),
        F.col("start") + 1,
        _BATCH_BYTES + params.min_bytes - 1,
    )
    return sliced.withColumn("text", text).mapInArrow(partition_passages, _BLOCK_SCHEMA)


def _find_duplicate_blocks(
    blocks: DataFrame,
    min_bytes: int,
    batches: int,
    stored_levels: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return each shard's duplicates as blocks with null ``texts``, plus its newest level if given ``stored_levels``."""
    params = PassageParams(min_bytes)

    def process_shard(
        key: tuple[pa.Scalar], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        level_data = {}
        buffer = []
        buffer_limit = _PASSAGES_HELD
        for batch in split_batches_by_size(record_batches, "texts", _BATCH_BYTES):
            yield batch.filter(batch["texts"].is_null()).select(_BLOCK_TYPE.names)
            for level in batch.filter(batch["positions"].is_valid()).to_pylist():
                passages = unpack_blocks([level["heads"]], [level["texts"]], params)
                level_data[level["version"]] = passages, np.frombuffer(
                    level["positions"], "<i8"
                )
            new_blocks = (
                batch.filter(batch["positions"].is_null())
                .select(["heads", "texts"])
                .drop_null()
                .to_pydict()
            )
            buffer.append(
                unpack_blocks(new_blocks["heads"], new_blocks["texts"], params)
            )
            if sum(map(len, buffer)) > buffer_limit:
                compacted = deduplicate_passages(np.concatenate(buffer))
                is_duplicate = is_later_duplicate(compacted)
                yield _block_batch(
                    [(shard, pack_headers(compacted[is_duplicate]), None, None)]
                )
                buffer = [compacted[~is_duplicate]]
                buffer_limit = max(
                    buffer_limit, 2 * (len(compacted) - is_duplicate.sum())
                )

        family = LevelFamily(
            np.concatenate(
                [*(level_data[version][0] for version in sorted(level_data)), *buffer]
            ),
            params,
        )
        buffer.clear()
        yield _block_batch(
            (shard, *block)
            for block in _scan_shard(family, batches, stored_levels, level_data)
        )

    return blocks.groupBy("shard").applyInArrow(process_shard, _BLOCK_SCHEMA)


def _scan_shard(
    family: LevelFamily,
    batches: int,
    stored_levels: Mapping[int, int] | None,
    level_data: Mapping[int, tuple],
) -> Iterator[tuple]:
    """Index ``family`` and yield its output blocks. Its passages must start with those in ``level_data``."""
    params = family.geometry
    level_starts = [0]
    for version, level_batches in (stored_levels or {}).items():
        passages, positions = level_data.get(version, ((), np.empty(0, np.int64)))
        family.restore(level_batches, positions + level_starts[-1] * params.width)
        level_starts.append(level_starts[-1] + len(passages))
    doc_ids = family.passages["doc_id"]
    num_stored = level_starts[-1]
    doc_ids[:num_stored] = _MIN_DOC_ID_SENTINEL
    for passage_indices in np.array_split(
        num_stored + doc_ids[num_stored:].argsort(), batches
    ):
        family.add(passage_indices)

    yield pack_headers(family.repeats()), None, None
    if stored_levels is not None:
        level_start = level_starts[len(family.levels) - 1]
        positions = family.levels[-1].positions - level_start * params.width
        [(headers, texts)] = pack_blocks(family.passages[level_start:], [0], params)
        yield headers, texts, positions.astype("<i8").tobytes()


def _block_batch(blocks: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(blocks), _BLOCK_TYPE))


def _remove_spans(
    docs: DataFrame, variant: Column, repeats: DataFrame, min_bytes: int
) -> DataFrame:
    runs = repeats.select("heads").mapInArrow(
        partial(_encode_byte_ranges, min_bytes), "doc_id long, variant long, run long"
    )
    # Use a struct as the join key so that both sides are co-partitioned.
    join_key = F.struct(F.col("doc_id").cast("long"), "variant").alias("key")
    runs_by_key = runs.select(join_key, "run").repartition("key").groupBy("key")
    spans = runs_by_key.agg(
        let(F.sort_array(F.collect_list("run")), _merge_spans).alias("spans")
    )
    keyed_docs = docs.select(pack_row(), "doc_id", variant).select("row", join_key)
    joined = keyed_docs.join(spans.hint("shuffle_hash"), "key", "left")

    spans_or_empty = F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    docs_with_spans = joined.select(
        "row", spans_or_empty.alias("spans"), text_bytes.alias("data")
    )
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.octet_length("data"))
    # Cast to string: strings can hold arbitrary bytes and, unlike binary values, work with array_join.
    kept_pieces = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    docs_with_pieces = docs_with_spans.select(
        "row", "spans", prevent_filter_pushdown(kept_pieces).alias("pieces")
    )
    output_columns = {
        "removed_spans": F.col("spans"),
        "kept_bytes": F.array_join("pieces", "").cast("binary"),
        "kept_text": F.array_join(F.transform("pieces", _trim_partial_utf8), ""),
    }
    return unpack_row(docs_with_pieces, output_columns)


def _encode_byte_ranges(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the byte range of each run of windows as a long: start in the high 32 bits, end in the low 32."""
    for batch in split_batches_by_size(batches, "heads", _BATCH_BYTES):
        headers = unpack_headers(batch["heads"].to_pylist())
        starts = headers["start"].astype(np.int64)
        runs = starts << 32 | starts + headers["windows"] + min_bytes - 1
        yield pa.record_batch(
            {
                "doc_id": headers["doc_id"].copy(),
                "variant": headers["variant"].copy(),
                "run": runs,
            }
        )


def _merge_spans(runs: Column) -> Column:
    """Merge sorted runs that overlap or are adjacent. Runs never share a window, so their ends are sorted too."""

    def get_start(run: Column) -> Column:
        return F.shiftright(run, 32).cast("int")

    def get_end(run: Column) -> Column:
        return run.bitwiseAND(0xFFFFFFFF).cast("int")

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(get_end(left) < get_start(right), F.lit(True))

    start_runs = F.filter(runs, lambda run, i: has_gap(F.get(runs, i - 1), run))
    end_runs = F.filter(runs, lambda run, i: has_gap(run, F.get(runs, i + 1)))
    return F.arrays_zip(
        F.transform(start_runs, get_start).alias("start"),
        F.transform(end_runs, get_end).alias("end"),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(piece), F.btrim(F.make_valid_utf8(piece), F.lit("�"))
    )
