"""Validation and routing of contact-form posts. No messages are sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.evaluation import let
from clerkwork.functions.json import parse_json_object, string_value
from clerkwork.functions.text import is_blank, or_empty
from clerkwork.sources.share import explode_file_lines, filter_files_by_name, read_share
from clerkwork.sources.sinks import run_concurrently, write_feed
from clerkwork.sources.workspace import materialize, resolve_output_folder

# The fields that a post may set, the notice shown for each outcome, and the subject line prefix.
PERMITTED_FIELDS = ("name", "email", "message")
NOTICES = {"error": "Please enter a message.", "success": "Your message has been sent."}
SUBJECT_PREFIX = "New message from "


def route_posts(lines: DataFrame) -> DataFrame:
    """Parse the permitted fields of each non-empty ``line`` and assign an outcome: success, error or bad_request."""
    # Parse only permitted fields as typed values, so bad values in other fields cannot invalidate a post.
    post_schema = (
        f"contact: struct<{', '.join(f'{name}: variant' for name in PERMITTED_FIELDS)}>"
    )
    contact_map = parse_json_object("line", "contact: map<string, string>")["contact"]
    # An empty object always parses as a map, so an object that does not must be non-empty.
    has_fields = let(
        contact_map,
        lambda parsed: F.nvl2(parsed, F.size(parsed) > 0, F.isnotnull("post.contact")),
    )
    fields = {
        name: string_value(F.col(f"post.contact.{name}")) for name in PERMITTED_FIELDS
    }
    message_outcome = F.when(is_blank("message"), "error").otherwise("success")
    outcome = F.col("outcome")
    return (
        lines.filter("line != ''")
        .withColumn("post", parse_json_object("line", post_schema))
        .withColumns(fields)
        .withColumn(
            "outcome", F.when(has_fields, message_outcome).otherwise("bad_request")
        )
        .select(
            *lines.columns,
            "outcome",
            *PERMITTED_FIELDS,
            F.coalesce(
                *[F.when(outcome == name, notice) for name, notice in NOTICES.items()]
            ).alias("notice"),
            F.when(
                outcome == "success", F.concat(F.lit(SUBJECT_PREFIX), or_empty("name"))
            ).alias("subject"),
        )
    )


@job
def contact_form_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Validate contact-form posts; write valid ones to an outbox and the rest, as raw lines, to a rejects feed."""
    posts = materialize(
        route_posts(
            explode_file_lines(
                filter_files_by_name(
                    read_share(spark, data_dir, folder), "contact.jsonl"
                )
            )
        )
    )
    is_valid = F.col("outcome") == "success"
    outbox = posts.filter(is_valid).select(
        "full_path", "line_no", "subject", *PERMITTED_FIELDS
    )
    rejects = posts.filter(~is_valid).select(
        "full_path", "line_no", "outcome", "notice", "line"
    )
    out = resolve_output_folder(spark, out_dir, "contact_form_routing")
    run_concurrently(
        spark,
        lambda: write_feed(outbox, f"{out}/outbox", "json"),
        lambda: write_feed(rejects, f"{out}/rejects", "json"),
    )
    return posts.drop("line")
