"""Load stored feeds, which may contain appended output from multiple runs or be truncated.

Each file is parsed within a single row, so loading and numbering records requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.catalog import job
from clerkwork.functions.json import parse_json_object_array, string_value
from clerkwork.functions.paths import file_name
from clerkwork.functions.text import lines, is_full_match, null_if_empty
from clerkwork.functions.xml import extract_child_texts, extract_complete_elements
from clerkwork.sources.share import explode_file_lines, filter_files_by_name, read_share
from clerkwork.sources.sinks import save_table
from clerkwork.sources.workspace import resolve_output_folder

FEED_RECORD_SCHEMA = (
    "full_path string, record_no int, title string, url string, last_updated string"
)

# CSV headers, which are repeated by every appended run.
ARTICLES_HEADER = "lastUpdated,title,url"
COUNTS_HEADER = "url,count"

_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 3)
_XML_PROLOG_PATTERN = r"<\?xml\s"
_XML_ROOT_END_PATTERN = r"</items\s*>|<items\s*/>"
_COUNT_RECORD_PATTERN = r"([^,]*article-([0-9]{4})-[0-9]{2}\.xml),([0-9]{1,9})"


def csv_records() -> Column:
    """Parse the CSV lines that have three well-formed fields, skipping headers."""

    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )

    def parse_record(line: Column) -> Column:
        date, title, url = (
            F.regexp_extract(line, _CSV_RECORD_PATTERN, group) for group in (1, 2, 3)
        )
        return F.transform(F.array(title, url, date), unquote)

    valid_lines = F.filter(
        lines("body"),
        lambda line: (line != ARTICLES_HEADER)
        & is_full_match(line, _CSV_RECORD_PATTERN),
    )
    return F.transform(valid_lines, parse_record)


def json_records() -> Column:
    """Parse a file as a single JSON array of objects (null if malformed). Older runs use ``last_edited`` for the date."""
    field_names = ("title", "url", "lastUpdated", "last_edited")

    def parse_record(item: Column) -> Column:
        title, url, last_updated, last_edited = (
            string_value(item[name]) for name in field_names
        )
        return F.array(title, url, F.coalesce(null_if_empty(last_updated), last_edited))

    return F.transform(
        parse_json_object_array(
            "body", ", ".join(f"{name}: variant" for name in field_names)
        ),
        parse_record,
    )


def xml_records() -> Column:
    """Parse the items that open and close within the same XML document. Each run appends one document."""
    items = F.flatten(
        F.transform(
            F.split("body", _XML_PROLOG_PATTERN),
            lambda doc: extract_complete_elements(doc, "item"),
        )
    )
    return F.transform(
        items, lambda item: extract_child_texts(item, "title", "url", "lastUpdated")
    )


# Each reader parses a file's body into an array of [title, url, date] records.
FEED_READERS = {
    "articles.csv": csv_records,
    "articles.json": json_records,
    "articles.xml": xml_records,
}


def parse_feed_records(entries: DataFrame, *file_names: str) -> DataFrame:
    """Parse the named feed files into ``FEED_RECORD_SCHEMA`` rows in a single scan. Empty fields become null."""
    records = F.coalesce(
        *[
            F.when(file_name("full_path") == name, FEED_READERS[name]())
            for name in file_names
        ]
    )
    field_exprs = [
        f"nullif(col[{index}], '') as {name}"
        for index, name in enumerate(["title", "url", "last_updated"])
    ]
    exploded = filter_files_by_name(entries, *file_names).select(
        "full_path", F.posexplode(records)
    )
    return exploded.selectExpr("full_path", "pos + 1 as record_no", *field_exprs).to(
        StructType.fromDDL(FEED_RECORD_SCHEMA)
    )


def find_malformed_csv_lines(entries: DataFrame) -> DataFrame:
    """Return non-empty lines that are neither a valid record nor a header, with their file and line number."""
    return explode_file_lines(filter_files_by_name(entries, "articles.csv")).filter(
        ~is_full_match("line", f"|{_CSV_RECORD_PATTERN}")
    )


def find_malformed_json_files(entries: DataFrame) -> DataFrame:
    """Return the path and body of each JSON feed that is not a single array of objects."""
    feeds = filter_files_by_name(entries, "articles.json")
    return feeds.filter(
        F.isnull(parse_json_object_array("body", "url: variant"))
    ).select("full_path", "body")


def find_truncated_xml_files(entries: DataFrame) -> DataFrame:
    """Return the XML feeds that contain truncated documents, with the number of such documents in each."""
    truncated_docs = F.filter(
        F.split("body", _XML_PROLOG_PATTERN),
        lambda doc: doc.rlike(r"\w") & ~doc.rlike(_XML_ROOT_END_PATTERN),
    )
    feeds = filter_files_by_name(entries, "articles.xml")
    return feeds.select(
        "full_path", F.size(truncated_docs).alias("cut_off_runs")
    ).filter("cut_off_runs > 0")


def parse_sitemap_counts(count_lines: DataFrame) -> DataFrame:
    """Parse ``url``, ``year`` and ``articles`` from each valid monthly sitemap count line."""
    url, year, article_count = (
        F.regexp_extract("line", _COUNT_RECORD_PATTERN, group) for group in (1, 2, 3)
    )
    records = count_lines.filter(is_full_match("line", _COUNT_RECORD_PATTERN))
    return records.select(url, year.cast("int"), article_count.cast("bigint")).toDF(
        "url", "year", "articles"
    )


def compute_yearly_totals(counts: DataFrame) -> DataFrame:
    """Aggregate counts by year, deduplicating sitemaps by keeping the maximum count for each."""
    max_counts = counts.groupBy("year", "url").agg(F.max("articles").alias("articles"))
    return max_counts.groupBy("year").agg(
        F.count("*").alias("sitemaps"),
        F.sum("articles").alias("articles"),
        F.max("articles").alias("largest"),
    )


@job
def feed_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load CSV article feeds, skipping repeated headers, and quarantine malformed lines."""
    entries = read_share(spark, data_dir, folder)
    save_table(
        find_malformed_csv_lines(entries),
        f"{resolve_output_folder(spark, out_dir, 'feed_csv_load')}/quarantine",
    )
    return parse_feed_records(entries, "articles.csv")


@job
def feed_json_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load JSON article feeds, accepting the current or legacy date field, and quarantine malformed files."""
    entries = read_share(spark, data_dir, folder)
    save_table(
        find_malformed_json_files(entries),
        f"{resolve_output_folder(spark, out_dir, 'feed_json_load')}/quarantine",
    )
    return parse_feed_records(entries, "articles.json")


@job
def feed_xml_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load multi-document XML article feeds, and report the files that contain truncated documents."""
    entries = read_share(spark, data_dir, folder)
    save_table(
        find_truncated_xml_files(entries),
        f"{resolve_output_folder(spark, out_dir, 'feed_xml_load')}/quarantine",
    )
    return parse_feed_records(entries, "articles.xml")


@job
def counts_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate the stored sitemap counts by year, and quarantine lines that are neither counts nor headers."""
    count_lines = explode_file_lines(
        filter_files_by_name(read_share(spark, data_dir, folder), "counts.csv")
    )
    malformed_lines = count_lines.filter(
        ~is_full_match("line", f"{COUNTS_HEADER}|{_COUNT_RECORD_PATTERN}")
    )
    save_table(
        malformed_lines,
        f"{resolve_output_folder(spark, out_dir, 'counts_csv_load')}/quarantine",
    )
    return compute_yearly_totals(parse_sitemap_counts(count_lines))
