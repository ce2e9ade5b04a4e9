"""Replace PII with realistic surrogates, using only built-in Spark functions.

Mentions are detected in the full text and parsed into entities (``pii_entities.py``). Each distinct entity
in the corpus maps to one surrogate (``surrogates.py``), which is formatted to match each mention. As a result,
'Maria Lopez', 'Ms Lopez' and 'Lopez' still refer to the same person, and distinct people remain distinct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.llm.corpus import row_key, unpack_row, pack_row
from clerkwork.llm.pii_entities import (
    ANY_MENTION,
    normalize_entity_value,
    is_numeric_kind,
    may_contain_mention,
    mention_parts,
    mention_pattern,
    extract_surnames,
)
from clerkwork.llm.surrogates import build_surrogate_table
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.workspace import stage, stage_measured

SECRET_CONFIG_KEY = "spark.clerkwork.pii.secret"


def replace_pii(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite ``n_mentions`` and the sorted ``pii_kinds``.

    Detects names, secrets, email, IP and MAC addresses, and phone, card, bank and social security numbers.
    The same ``key`` gives the same surrogates, except where a collision had to be resolved. It defaults to the
    session config ``SECRET_CONFIG_KEY``, falling back to a digest that can only be computed by knowing every
    entity. The key appears in the query plan, and mentions remain in the shared scratch directory until the
    application ends, so treat event logs and that directory as being as sensitive as the corpus.

    Texts without mentions, including null and empty ones, are unchanged. Each input row produces exactly one
    output row, including duplicate rows and rows with a duplicate or null ``doc_id``.

    Only texts that pass the prefilter are searched and shuffled; the rest bypass the shuffle.
    ``docs`` is scanned three times, so materialize it first if it is expensive to compute.
    """
    is_candidate = may_contain_mention(F.col("text"))
    candidate_docs = docs.filter(is_candidate)
    clean_docs = docs.filter(~is_candidate)
    parts = stage(_extract_mention_parts(candidate_docs))
    digest = F.bit_xor(F.xxhash64("kind", "value"))
    entities, metrics = stage_measured(
        parts.select("kind", "value").dropna().distinct(), digest=digest
    )
    surrogates = build_surrogate_table(
        entities,
        key or docs.sparkSession.conf.get(SECRET_CONFIG_KEY, str(metrics["digest"])),
    )

    matched_parts = lookup_join(
        parts.filter(F.isnotnull("kind")), surrogates, ["kind", "value"], "inner"
    )
    formatted_parts = (
        matched_parts.withColumn("text", _format_surrogate())
        .drop("surrogate")
        .unionByName(parts.filter(F.isnull("kind")))
    )
    # Deduplicate with collect_set, because duplicate rows emit the same parts.
    ordered_parts = F.sort_array(F.collect_set(F.struct("part_no", "text")))["text"]
    mentions = formatted_parts.groupBy("row_key", "mention_no").agg(
        F.array_join(ordered_parts, "").alias("text"),
        F.collect_set("kind").alias("kinds"),
        F.max("surnames").alias("surnames"),
    )
    replacements = mentions.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("mention_no", "text")))["text"].alias(
            "replacements"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias(
            "kinds"
        ),
        F.max("surnames").alias("surnames"),
    )

    joined_docs = candidate_docs.select(row_key(), pack_row()).join(
        replacements.hint("shuffle_hash"), "row_key", "left"
    )
    rewritten_text = _interleave(
        F.split("row.text", mention_pattern(F.col("surnames"))), F.col("replacements")
    )
    output_columns = {
        "text": F.when(F.isnull("replacements"), F.col("row.text")).otherwise(
            rewritten_text
        ),
        "n_mentions": F.coalesce(F.array_size("replacements"), F.lit(0)),
        "pii_kinds": F.coalesce("kinds", F.array().cast("array<string>")),
    }
    return unpack_row(
        joined_docs.unionByName(
            clean_docs.select(pack_row()), allowMissingColumns=True
        ),
        output_columns,
    )


def _extract_mention_parts(docs: DataFrame) -> DataFrame:
    """Return one row per mention part. The first row for each text also holds the ``surnames`` found in that text."""
    first_pass = prevent_filter_pushdown(
        F.regexp_extract_all("text", F.lit(ANY_MENTION), 0)
    ).alias("mentions")
    with_mentions = docs.select(row_key(), "text", first_pass).filter(
        F.size("mentions") > 0
    )
    with_surnames = with_mentions.withColumn(
        "surnames", prevent_filter_pushdown(extract_surnames(F.col("mentions")))
    )
    second_pass = F.regexp_extract_all("text", mention_pattern(F.col("surnames")), 0)
    all_mentions = F.when(F.size("surnames") > 0, second_pass).otherwise(
        F.col("mentions")
    )
    mentions = with_surnames.select(
        "row_key", "surnames", F.posexplode(all_mentions).alias("mention_no", "mention")
    )
    parts = mentions.select(
        "*", F.posexplode(mention_parts(F.col("mention"))).alias("part_no", "part")
    )
    return parts.select(
        "row_key",
        "mention_no",
        "part_no",
        "part.*",
        normalize_entity_value(F.col("part.kind"), F.col("part.text")).alias("value"),
        F.expr("if(mention_no = 0 and part_no = 0, surnames, null) as surnames"),
    )


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match the separators or letter case of the original ``text``."""
    kind = F.col("kind")
    text = F.col("text")
    surrogate = F.col("surrogate")

    def match_case(char: Column, index: Column) -> Column:
        return F.when(
            F.substring(text, index + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    return (
        F.when(
            is_numeric_kind(kind),
            _interleave(F.split(text, r"[A-Z\d]"), F.split(surrogate, "")),
        )
        .when(kind == "secret", surrogate)
        .otherwise(F.array_join(F.transform(F.split(surrogate, ""), match_case), ""))
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
