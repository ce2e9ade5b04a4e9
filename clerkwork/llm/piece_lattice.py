"""Subword segmentation with a join-based lattice and Viterbi decoding, using only built-in Spark functions.

Costs are relative to encoding a word one character at a time. Single characters are therefore zero-cost
edges that need no rows, and a path is represented by the *markers* of its multi-character pieces.
"""

import json
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.llm.piece_model import (
    PIECE_MARKER_BASE,
    PIECE_MARKER_SIZE_SHIFT,
    POSITION_SHIFT,
    PieceModel,
)

# Terminates every BPE path, so a path that stops merging early sorts after one that continues.
_PATH_END_SENTINEL = 2**63 - 1
# Length of the suffix used to look up the maximum length of candidate substrings.
_SUFFIX_CHARS = 4


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of the lowest-cost path for each distinct, non-empty ``word`` under 2048 characters.

    Every substring no longer than the longest piece with the same suffix is joined to the piece table, whose size
    depends only on the model. The matches are the edges of the word's lattice. If ``words`` is partitioned by
    ``word``, the edges are grouped within each partition and no shuffle is needed.
    """
    edges = _build_lattice_edges(words, model)
    lattices = edges.groupBy(*words.columns).agg(F.collect_list("edge").alias("edges"))
    markers = (_bpe_path if model.is_bpe else _unigram_path)(F.sort_array("edges"))
    return lattices.select(
        *words.columns,
        let(markers, lambda path: _path_to_ids(path, model)).alias("ids"),
    )


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Build each word's ``edge`` rows: sort ``order``, lookback to the path being extended (``back``) and ``cost``.

    The Viterbi aggregate is interpreted while this step uses codegen, so all per-edge values are precomputed here.
    """
    spark = words.sparkSession
    max_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py() or 2
    matches = (
        words.selectExpr(
            "*", "explode(sequence(least(2, length(word)), length(word))) as end"
        )
        .withColumn(
            "ending",
            F.expr(
                f"if(end < {_SUFFIX_CHARS}, null, substring(word, end - {_SUFFIX_CHARS - 1}, {_SUFFIX_CHARS}))"
            ),
        )
        .join(
            F.broadcast(spark.createDataFrame(_max_piece_length_by_suffix(model))),
            "ending",
            "left",
        )
        .selectExpr(
            "*",
            f"explode(sequence(2, least(greatest(end, 2), nvl(longest, {_SUFFIX_CHARS - 1})))) as size",
        )
        .withColumn(
            "piece", F.expr("substring(word, end - size + 1, least(size, end))")
        )
        .join(F.broadcast(spark.createDataFrame(model.pieces)), "piece", "left")
        # Keep the shortest substring even if unmatched: it advances the Viterbi state to its position.
        .filter("cost is not null or size = 2")
    )
    offset = F.expr(f"shiftleft(bigint(end - size), {POSITION_SHIFT})")
    if model.is_bpe:
        cost = F.slice(
            F.array(*[F.get("cost", i) + offset for i in range(max_length)]),
            1,
            F.array_size("cost"),
        )
    else:
        cost = F.col("cost").withField("mark", F.col("cost.mark") + offset)
    order = F.expr("shiftleft(end, 16) + size as order")
    lookback = F.expr("if(size = 2, 0, size - 1) as back")
    return matches.select(
        *words.columns, F.struct(order, lookback, cost.alias("cost")).alias("edge")
    )


def _max_piece_length_by_suffix(model: PieceModel) -> pa.Table:
    """Return the maximum piece length (``longest``) for each ``_SUFFIX_CHARS``-character suffix (``ending``)."""
    pieces = model.pieces["piece"]
    suffixes = pa.table(
        {
            "ending": pc.utf8_slice_codeunits(pieces, -_SUFFIX_CHARS),
            "size": pc.utf8_length(pieces),
        }
    )
    max_lengths = (
        suffixes.filter(pc.field("size") >= _SUFFIX_CHARS)
        .group_by("ending")
        .aggregate([("size", "max")])
    )
    return max_lengths.rename_columns({"size_max": "longest"})


def _viterbi(
    edges: Column, empty_path: Column, extend_path: Callable[[Column, Column], Column]
) -> Column:
    """Find the lowest-cost path through a word. ``extend_path(path, cost)`` adds an edge; null means no path."""

    def make_state(best: Column, history: Column) -> Column:
        return F.struct(best.alias("best"), history.alias("earlier"))

    def relax_edge(state: Column, edge: Column) -> Column:
        best, history = state["best"], state["earlier"]
        candidate = extend_path(F.get(history, edge["back"]), edge["cost"])
        next_history = F.when(
            edge["back"] == 0, F.array_prepend(history, best)
        ).otherwise(history)
        return make_state(F.least(best, candidate), next_history)

    return F.aggregate(edges, make_state(empty_path, F.array(empty_path)), relax_edge)[
        "best"
    ]


def _bpe_path(edges: Column) -> Column:
    """Return the BPE path's markers. A path is one sorted array in which markers sort after all merges."""
    empty_path = F.array(F.lit(_PATH_END_SENTINEL)).cast("array<long>")
    best = _viterbi(
        edges, empty_path, lambda path, cost: F.sort_array(_concat_arrays(path, cost))
    )
    return F.filter(
        best, lambda entry: entry.between(PIECE_MARKER_BASE, _PATH_END_SENTINEL - 1)
    )


def _unigram_path(edges: Column) -> Column:
    """Return the likeliest path's markers. Paths store them negated and reversed, so ties favour a longer last piece."""

    def extend_path(path: Column, cost: Column) -> Column:
        markers = F.array_prepend(path["marks"], -cost["mark"])
        return F.when(
            F.isnotnull(cost),
            F.struct(
                (path["loss"] + cost["loss"]).alias("loss"), markers.alias("marks")
            ),
        )

    best = _viterbi(
        edges,
        F.expr("struct(0D as loss, cast(array() as array<long>) as marks)"),
        extend_path,
    )
    return F.transform(F.reverse(best["marks"]), lambda marker: -marker)


def _path_to_ids(markers: Column, model: PieceModel) -> Column:
    """Convert piece markers to token ids, including the single characters before, between and after the pieces."""

    def decode_end(marker: Column) -> Column:
        return F.coalesce(
            F.shiftright(marker - PIECE_MARKER_BASE, POSITION_SHIFT).cast("int"),
            F.lit(0),
        )

    def prepend_char_ids(start: Column, end: Column, ids: Column) -> Column:
        characters = F.transform(
            F.sequence(start + 1, end),
            lambda position: F.substring("word", position, 1),
        )
        char_ids = F.flatten(
            F.transform(characters, lambda character: _character_ids(character, model))
        )
        return F.when(start < end, _concat_arrays(char_ids, ids)).otherwise(ids)

    def encode_gap_and_piece(marker: Column, index: Column) -> Column:
        piece_start = decode_end(marker) - F.shiftright(
            marker, PIECE_MARKER_SIZE_SHIFT
        ).bitwiseAND(0xFF).cast("int")
        piece_id = (marker % (1 << PIECE_MARKER_SIZE_SHIFT)).cast("int")
        return prepend_char_ids(
            decode_end(F.get(markers, index - 1)), piece_start, F.array(piece_id)
        )

    tail_ids = prepend_char_ids(
        decode_end(F.try_element_at(markers, F.lit(-1))),
        F.length("word"),
        F.array().cast("array<int>"),
    )
    return _concat_arrays(
        F.flatten(F.transform(markers, encode_gap_and_piece)), tail_ids
    )


def _character_ids(character: Column, model: PieceModel) -> Column:
    """Return a character's piece id, falling back to its byte ids or, without byte fallback, the unknown id."""
    id_lookup = F.from_json(
        F.lit(json.dumps([None, *zip(model.characters.values())])), "array<array<int>>"
    )
    ids = F.get(id_lookup, F.position(character, F.lit("".join(model.characters))))
    if model.first_byte_id is None:
        return F.coalesce(ids, F.array(F.lit(model.unknown_id)))
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.coalesce(
        ids,
        F.transform(
            hex_bytes,
            lambda byte: F.conv(byte, 16, 10).cast("int") + model.first_byte_id,
        ),
    )


def _concat_arrays(first: Column, second: Column) -> Column:
    """Concatenate two arrays. Inside a lambda this is faster than ``concat``."""
    return F.flatten(F.array(first, second))
