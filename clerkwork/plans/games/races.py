"""Parse race files and determine their winners.

Each game is a folder containing race files and a score file. A valid line holds a colour and an
integer; all other lines are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.evaluation import let
from clerkwork.functions.paths import parent_path
from clerkwork.functions.text import lines
from clerkwork.sources.share import filter_files_by_suffix, read_share

# A colour has finished once its position exceeds this value.
FINISH_LINE = 230

_COLOUR_NUMBER_PATTERN = r"\A[ \t]*+([^ \t]++)[ \t]++(-?[0-9]{1,9})(?![^ \t])"


def parse_valid_lines(body: Column | str) -> Column:
    """Parse a file's valid lines into an array of (``line_no``, ``colour``, ``number``) structs."""
    parsed = F.transform(
        lines(body),
        lambda line, index: F.struct(
            (index + 1).alias("line_no"),
            F.regexp_extract(line, _COLOUR_NUMBER_PATTERN, 1).alias("colour"),
            F.regexp_extract(line, _COLOUR_NUMBER_PATTERN, 2)
            .try_cast("int")
            .alias("number"),
        ),
    )
    return F.filter(parsed, lambda line: F.isnotnull(line["number"]))


def compute_race_results(
    entries: DataFrame, finish_line: int = FINISH_LINE
) -> DataFrame:
    """Return one row per race and colour with a ``won`` flag, the leading ``position`` and the ``winners`` count.

    Each race is one file and so one input row, which lets the same logic run in batch and streaming.
    """
    results = let(
        parse_valid_lines("body"), lambda runners: _score_race(runners, finish_line)
    )
    exploded_results = F.inline(results).alias("colour", "won", "position", "winners")
    return filter_files_by_suffix(entries, ".race").select(
        "full_path", parent_path("full_path").alias("game"), exploded_results
    )


@job
def race_winners(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    finish_line: int = FINISH_LINE,
) -> DataFrame:
    """Find the winners of each race: every colour tied at the furthest position past the finish line."""
    results = compute_race_results(read_share(spark, data_dir, folder), finish_line)
    return results.filter("won").select("full_path", "colour", "position", "winners")


def _score_race(runners: Column, finish_line: int) -> Column:
    """Return an array with one result struct per colour in the race."""

    def build_results(max_position: Column, winning_colours: Column) -> Column:
        colours = F.array_distinct(runners["colour"])
        return F.transform(
            colours,
            lambda colour: F.struct(
                colour,
                F.array_contains(winning_colours, colour),
                max_position,
                F.size(winning_colours),
            ),
        )

    def score_runners(max_position: Column) -> Column:
        winners = F.filter(
            runners,
            lambda runner: (runner["number"] == max_position)
            & (max_position > finish_line),
        )
        return let(
            F.array_distinct(winners["colour"]),
            lambda winning_colours: build_results(max_position, winning_colours),
        )

    return let(F.array_max(runners["number"]), score_runners)
