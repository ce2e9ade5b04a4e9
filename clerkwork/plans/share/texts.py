"""Read text files by line, concatenate them per folder, and check document words for vowel alternation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.paths import parent_path
from clerkwork.functions.text import alternates
from clerkwork.operators.joins import flag_members
from clerkwork.sources.share import (
    explode_file_lines,
    filter_files_by_suffix,
    read_share,
)
from clerkwork.sources.sinks import (
    read_labelled_lines,
    write_labelled_lines,
    write_partitioned_text,
)
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder

_LINE_KEY_SCHEMA = "full_path string, line_no int"


def write_then_append(text_files: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the lines of each folder's first file, then append the remaining files."""
    first_paths = (
        text_files.groupBy(parent_path("full_path"))
        .agg(F.min("full_path").alias("first"))
        .select("first")
    )
    flagged_files = materialize(
        flag_members(
            text_files.select("full_path", "body"),
            F.col("full_path"),
            first_paths,
            "is_first",
        )
    )
    write_labelled_lines(
        explode_file_lines(flagged_files.filter("is_first")), path, "overwrite"
    )
    write_labelled_lines(
        explode_file_lines(flagged_files.filter("not is_first")), path, "append"
    )


def concatenate_folder_texts(lines: DataFrame) -> DataFrame:
    """Concatenate each folder's lines into one string, ordered by file path and line number.

    A folder's text is a single value, so it must fit in one task's memory. For larger folders, use the
    line-level output, which includes the file path and line number.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    file_text = F.array_join(sorted_lines, "\n").alias("text")
    texts_by_file = lines.groupBy("full_path").agg(
        file_text, F.count("*").alias("lines")
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("full_path", "text")))["text"]
    return texts_by_file.groupBy(parent_path("full_path").alias("folder")).agg(
        F.concat(F.array_join(sorted_texts, "\n"), F.lit("\n")).alias("content"),
        F.sum("lines").alias("line_count"),
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct word, preserving case and punctuation."""
    words = documents.select(
        F.explode(F.split("text", "[ \t\r\n]+")).alias("word")
    ).filter("word != ''")
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


@job
def text_file_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read UTF-8 text files into one row per line, with its file path, line number and length."""
    return explode_file_lines(
        filter_files_by_suffix(read_share(spark, data_dir, folder), ".txt")
    ).withColumn("chars", F.length("line"))


@job
def text_write_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    plain: bool = False,
) -> DataFrame:
    """Write each folder's first text file, append the others, and read the result back as one string per folder.

    Output lines include their file path and line number. ``plain`` also writes an unlabelled text file per folder.
    """
    output_path = resolve_output_folder(spark, out_dir, "text_write_append")
    write_then_append(
        filter_files_by_suffix(read_share(spark, data_dir, folder), ".txt"),
        f"{output_path}/combined_text",
    )
    lines = read_labelled_lines(spark, f"{output_path}/combined_text", _LINE_KEY_SCHEMA)
    if plain:
        lines_with_folder = lines.withColumn("folder", parent_path("full_path"))
        write_partitioned_text(
            lines_with_folder,
            "folder",
            ["full_path", "line_no"],
            f"{output_path}/plain_text",
        )
    return concatenate_folder_texts(lines)


@job
def alternating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each word in the documents strictly alternates between vowels and non-vowels."""
    return count_words(read_table(spark, data_dir, "documents")).withColumn(
        "alternates", alternates("word")
    )
