"""Encode binary files as email attachments. No email is sent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.paths import file_name
from clerkwork.sources.share import files, read_share

# Attachment header values and the maximum MIME line length.
CONTENT_TYPE = "application/octet-stream"
DISPOSITION = "attachment; filename= "
LINE_LENGTH = 76


def mime_base64(payload: Column | str) -> Column:
    """Base64-encode ``payload`` as LF-terminated lines, regardless of the session's base64 chunking setting."""
    return F.regexp_replace(
        F.base64(payload), rf"([^\r]{{1,{LINE_LENGTH}}})(?:\r\n)?", "$1\n"
    )


def build_attachments(entries: DataFrame) -> DataFrame:
    """Build the attachment headers and encoded body for each file with a non-null payload."""
    return (
        files(entries)
        .filter("payload is not null")
        .select(
            "full_path",
            F.lit(CONTENT_TYPE).alias("content_type"),
            F.concat(F.lit(DISPOSITION), file_name("full_path")).alias("disposition"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            mime_base64("payload").alias("encoded"),
        )
    )


@job
def attachment_encode(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode binary files as email attachments with a base64 body and MIME headers."""
    return build_attachments(read_share(spark, data_dir, folder))
