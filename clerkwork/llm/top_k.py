"""Exact top-k search by inner product, with the three-phase uniform threshold method (Cao and Wang, 2004).

A score is the sum of partial scores over ``m`` slices of the dimensions, and each block of vectors has
one list of partial scores per slice and query.

1. Each block returns the top k entries of its lists. The k-th highest of their full scores is a lower
   bound on the final k-th score and is used as the cutoff.
2. The cutoff is sent to all blocks. A vector can reach it only if some partial score is at least
   ``cutoff / m``, so the blocks keep only those candidates.
3. Full scores are computed for the candidates, and those that reach the cutoff are ranked.

Queries and vectors are cogrouped by block pair, so neither side has to fit in a broadcast or a task.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.operators.skew import get_shuffle_parallelism
from clerkwork.sources.workspace import stage_measured

_NUM_SLICES = 2
_SCORES_PER_BATCH = 1 << 20
_MIN_BLOCK_ROWS = 1_000
_MAX_EXACT_DOUBLE_INT = 2.0**53
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min
_BLOCK_PAIR_COLUMNS = ("query_block", "vector_block")
_HIT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if it is null, not finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k_inner_product(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_size: int = 1 << 21
) -> DataFrame:
    """Return up to ``k`` highest-scoring ``vectors`` per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller ``vec_id``. A block holds about ``block_size`` components.

    Rows with a null id, vector or component are dropped, as are vectors with a norm of 2**31 or more, whose
    scores could overflow a long. Vectors with fewer dimensions are zero-padded. Rows are deduplicated, but
    different vectors with the same id are separate queries and candidates. An empty input yields no rows.
    """
    queries, query_stats = _stage_valid_vectors(queries)
    vectors, vector_stats = _stage_valid_vectors(vectors)
    num_query_blocks = ceil(query_stats["values"] / block_size)
    min_vector_blocks = min(
        ceil(get_shuffle_parallelism(vectors.sparkSession) / num_query_blocks),
        vector_stats["rows"] // _MIN_BLOCK_ROWS,
    )
    num_vector_blocks = max(
        ceil(vector_stats["values"] / block_size), min_vector_blocks
    )

    def search(asked: DataFrame, select_candidates: Callable) -> DataFrame:
        left = asked.withColumns(
            dict(
                zip(
                    _BLOCK_PAIR_COLUMNS,
                    [
                        _assign_block(num_query_blocks),
                        _explode_block_ids(num_vector_blocks),
                    ],
                )
            )
        )
        right = vectors.withColumns(
            dict(
                zip(
                    _BLOCK_PAIR_COLUMNS,
                    [
                        _explode_block_ids(num_query_blocks),
                        _assign_block(num_vector_blocks),
                    ],
                )
            )
        )
        block_pairs = left.groupBy(*_BLOCK_PAIR_COLUMNS).cogroup(
            right.groupBy(*_BLOCK_PAIR_COLUMNS)
        )
        hits = block_pairs.applyInArrow(
            lambda query_block, vector_block: _search_block(
                query_block, vector_block, select_candidates, k
            ),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
        rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )

    initial_hits = search(queries, partial(_top_k_candidates, k=k))
    cutoffs = initial_hits.filter(F.col("rank") == k).selectExpr(
        "query_id as vec_id", "query_hash as hash", "score as cutoff"
    )
    final_hits = search(
        queries.join(cutoffs, ["vec_id", "hash"], "left"), _threshold_candidates
    )
    return final_hits.select("query_id", "rank", "vec_id", "score")


def _stage_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Stage the distinct valid rows and return them with counts of ``rows`` and ``values`` (components, at least 1)."""
    df = vectors.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<bigint>) as vector"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    ).distinct()
    num_values = F.greatest(F.sum(F.size("vector")), F.lit(1))
    return stage_measured(
        df.withColumn("hash", F.xxhash64("vec_id", "vector")),
        rows=F.count("*"),
        values=num_values,
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod("hash", F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_block(
    queries: pa.Table, block: pa.Table, select_candidates: Callable, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits among the block's entries chosen by ``select_candidates``."""
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    vec_ids = block["vec_id"].to_numpy()
    for query_batch, partial_scores in _iter_partial_scores(queries, block):
        query_ids = query_batch["vec_id"].to_numpy()
        query_idx, row_idx = select_candidates(
            query_batch, partial_scores, query_ids[:, None] != vec_ids
        )
        scores = partial_scores[:, query_idx, row_idx].sum(axis=0)
        order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        query_idx = query_idx[top_idx]
        row_idx = row_idx[top_idx]
        hits.append(
            np.stack(
                [
                    query_ids[query_idx],
                    query_batch["hash"].to_numpy()[query_idx],
                    vec_ids[row_idx],
                    scores[top_idx],
                ]
            )
        )
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))


def _top_k_candidates(
    _: pa.Table, lists: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eligible (query, row) indices in the top ``k`` of any partial score list."""
    num_skipped = max(lists.shape[2] - k, 0)
    candidate_mask = np.zeros_like(eligible)
    for partial_scores in lists:
        top_idx = np.argpartition(
            np.where(eligible, partial_scores, _NO_SCORE), num_skipped
        )[:, num_skipped:]
        np.put_along_axis(candidate_mask, top_idx, True, axis=1)
    return np.nonzero(candidate_mask & eligible)


def _threshold_candidates(
    asked: pa.Table, lists: np.ndarray, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices that meet the uniform threshold in any list and whose full score meets the cutoff."""
    cutoffs = asked["cutoff"].fill_null(_NO_SCORE).to_numpy()
    query_idx, row_idx = np.nonzero(
        (lists >= cutoffs[:, None] // len(lists)).any(axis=0) & eligible
    )
    meets_cutoff = lists[:, query_idx, row_idx].sum(axis=0) >= cutoffs[query_idx]
    return query_idx[meets_cutoff], row_idx[meets_cutoff]


def _iter_partial_scores(
    queries: pa.Table, block: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of queries with their partial scores, indexed by slice, query and row."""
    if not queries.num_rows or not block.num_rows:
        return
    left, right = _to_matrix(queries["vector"]), _to_matrix(block["vector"])
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        < _MAX_EXACT_DOUBLE_INT / 2
    ):
        left, right = left.astype(np.float64), right.astype(np.float64)
    num_dims = min(left.shape[1], right.shape[1])
    slices = [
        slice(num_dims * n // _NUM_SLICES, num_dims * (n + 1) // _NUM_SLICES)
        for n in range(_NUM_SLICES)
    ]
    batch_size = max(_SCORES_PER_BATCH // len(right), 1)
    for start in range(0, len(left), batch_size):
        partial_scores = [
            left[start : start + batch_size, dimensions] @ right[:, dimensions].T
            for dimensions in slices
        ]
        yield queries.slice(start, batch_size), np.array(partial_scores, np.int64)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
