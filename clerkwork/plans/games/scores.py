"""Update and reset game score files.

New scores are derived only from a run's inputs, which are never modified. The previous scores
therefore stay readable during a write, and reruns do not double-count wins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.paths import parent_path
from clerkwork.plans.games.races import parse_valid_lines, compute_race_results
from clerkwork.sources.share import filter_files_by_name, read_share
from clerkwork.sources.sinks import read_partitioned_text, write_partitioned_text
from clerkwork.sources.workspace import materialize, resolve_output_folder

_PLAYER_KEY = ["game", "colour"]


def parse_saved_scores(
    entries: DataFrame, previous_files: DataFrame | None = None
) -> DataFrame:
    """Parse each game's valid score lines. ``previous_files`` (``game``, ``body``) override files on the share."""
    score_files = filter_files_by_name(entries, "scores.txt").select(
        parent_path("full_path").alias("game"), "body"
    )
    if previous_files is not None:
        score_files = score_files.join(previous_files, "game", "anti").unionByName(
            previous_files
        )
    scores = score_files.select("game", F.inline(parse_valid_lines("body")))
    return scores.selectExpr("game", "line_no", "colour", "bigint(number) as old_score")


def update_scores(
    entries: DataFrame, previous_files: DataFrame | None = None
) -> DataFrame:
    """Add each colour's wins to its saved score. Winners without a score line are ignored."""
    wins = (
        compute_race_results(entries)
        .filter("won")
        .groupBy(*_PLAYER_KEY)
        .agg(F.count("*").alias("wins"))
    )
    scores = (
        parse_saved_scores(entries, previous_files)
        .join(wins, _PLAYER_KEY, "left")
        .fillna(0, ["wins"])
    )
    return scores.selectExpr(
        "game",
        "line_no",
        "colour",
        "old_score",
        "wins",
        "old_score + wins as new_score",
    )


def initialize_scores(entries: DataFrame) -> DataFrame:
    """Return a zero score for every colour in each game's score or race files."""
    colours = (
        parse_saved_scores(entries)
        .select(*_PLAYER_KEY)
        .unionByName(compute_race_results(entries).select(*_PLAYER_KEY))
    )
    return colours.distinct().withColumn("score", F.lit(0).cast("bigint"))


@job
def score_tally_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Add race wins to each game's saved scores, and write the 'colour score' lines in their original order.

    Writes one file per game. For an incremental update, pass a previous run's ``out_dir`` as ``last_run``. Its
    files then override ``scores.txt``, and the share should contain only the races since that run.
    """
    out = resolve_output_folder(spark, out_dir, "score_tally_update", last_run)
    previous_files = (
        read_partitioned_text(spark, "game", f"{last_run}/scores") if last_run else None
    )
    scores = materialize(
        update_scores(read_share(spark, data_dir, folder), previous_files)
    )
    write_partitioned_text(
        _with_line(scores, "new_score"),
        "game",
        ["line_no"],
        f"{out}/scores",
        keep_others=True,
    )
    return scores


@job
def score_tally_reset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite all output scores, resetting every colour in each game to zero."""
    scores = materialize(initialize_scores(read_share(spark, data_dir, folder)))
    out = resolve_output_folder(spark, out_dir, "score_tally_reset")
    write_partitioned_text(
        _with_line(scores, "score"), "game", ["colour"], f"{out}/scores"
    )
    return scores


def _with_line(scores: DataFrame, score: str) -> DataFrame:
    return scores.withColumn("line", F.concat_ws(" ", "colour", score))
