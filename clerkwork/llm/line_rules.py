"""Quality rules that filter a document's lines, then accept or reject it based on how much text was removed."""

from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.llm.corpus import unpack_row, pack_row

LineRule = Callable[[Column], Column]

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW_WORDS = 8

_ASCII_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SENTENCE_MARK = "[.!?…。！？؟।]"
_SENTENCE_END = rf"""(?:{_SENTENCE_MARK}|[:;,])["'”’»)\]]*\z"""
_MENU_SEPARATOR = " [|>»›·•/] "
_MENU_LABEL = (
    r"(?i)^\W*+(?:home|menu|search|log ?(?:in|out)|sign ?(?:in|up|out)|(?:next|previous)(?: page)?|back to top"
    r"|read more|skip to (?:main )?content|(?:contact|about) us|share (?:this|on \w+))\W*+\z"
)
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|©|copyright (?:\(c\)|\d{4})|(?:licensed|released) under|privacy policy|cookie policy"
    r"|terms of (?:use|service)|uses? cookies|enable javascript|our newsletter|lorem ipsum"
)
# Longer lines are paragraphs: quoting a notice or ending mid-sentence does not make them boilerplate or fragments.
_PARAGRAPH_BYTES = 160


def badly_punctuated(line: Column) -> Column:
    """Flag short lines without final punctuation, paragraphs without a sentence terminator, and symbol-heavy lines."""
    is_unterminated = F.when(
        F.octet_length(line) < _PARAGRAPH_BYTES, ~line.rlike(_SENTENCE_END)
    )
    n_consecutive_symbols = F.regexp_count(
        line, F.lit(f"[{_SYMBOLS}!?](?<=[#*$%&!?]{{2}})")
    )
    is_symbol_heavy = n_consecutive_symbols > F.greatest(
        F.octet_length(line) / 20, F.lit(1)
    )
    return is_unterminated.otherwise(~line.rlike(_SENTENCE_MARK)) | is_symbol_heavy


def navigation(line: Column) -> Column:
    """Flag menus or breadcrumbs of short delimited entries, and standalone labels such as 'Back to top'."""
    is_menu = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) >= F.greatest(
        F.octet_length(line) / 40, F.lit(2)
    )
    return is_menu | line.rlike(_MENU_LABEL)


def boilerplate(line: Column) -> Column:
    """Flag short lines containing a legal, cookie or subscription notice, or placeholder text."""
    return (F.octet_length(line) < _PARAGRAPH_BYTES) & line.rlike(_BOILERPLATE_NOTICE)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_percent: int = 50,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove the lines that fail a rule from each full ``text`` and flag the documents to keep, without a shuffle.

    Rules are applied to trimmed lines, and blank lines are always kept. The following columns are added,
    replacing any with the same name:

    - the ``TEXT_METRICS`` of the original text (see ``compute_text_metrics``);
    - ``clean_text``, and ``removed_lines``: the 1-based ``line_no`` and first failed ``rule`` of each removed line;
    - ``base_failed``: the original text has too few words, or too many in repeated n-grams;
    - ``kept``: not ``base_failed``, and at most ``max_removed_percent`` of the characters were removed.

    A null text is treated as empty and therefore fails. Rows are evaluated independently, including duplicates.
    """

    def check_line(line: Column, index: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_ASCII_WHITESPACE))
        failed_rule = F.when(trimmed == "", F.lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(trimmed), name)
        return F.struct(
            line.alias("line"), (index + 1).alias("line_no"), failed_rule.alias("rule")
        )

    text = F.coalesce("text", F.lit(""))
    checked = docs.select(
        pack_row(),
        prevent_filter_pushdown(F.transform(F.split(text, "\n"), check_line)).alias(
            "lines"
        ),
    )
    valid_lines = F.filter("lines", lambda line: F.isnull(line.rule))
    removed_lines = F.filter("lines", lambda line: F.isnotnull(line.rule))
    cleaned = checked.select(
        "row",
        compute_text_metrics(F.col("row.text")).alias("measures"),
        F.array_join(valid_lines["line"], "\n").alias("clean_text"),
        F.transform(removed_lines, lambda line: line.dropFields("line")).alias(
            "removed_lines"
        ),
    )

    metrics = F.col("measures")
    length = F.coalesce(F.length("row.text"), F.lit(0)).cast("long")
    is_repetitive = 100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    base_failed = (metrics.n_words < min_words) | is_repetitive
    new_columns = {name: metrics[name] for name in TEXT_METRICS} | {
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * (length - F.length("clean_text")) <= max_removed_percent * length),
        "clean_text": F.col("clean_text"),
        "removed_lines": F.col("removed_lines"),
    }
    return unpack_row(cleaned, new_columns)


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of ``TEXT_METRICS``, splitting words on ASCII whitespace.

    The metrics count words, code points in words, characters from ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by 8-grams that occur more than once.
    """
    result_type = pa.struct([(name, pa.int64()) for name in TEXT_METRICS])

    @F.arrow_udf(", ".join(f"{name} long" for name in TEXT_METRICS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_metrics(data.as_py() or b"") for data in texts], result_type
        )

    # Mark the UDF nondeterministic so Spark does not copy it into a pushed-down filter and evaluate it twice.
    return metrics_udf.asNondeterministic()(text.cast("binary"))


def _compute_metrics(data: bytes) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(
        data.translate(None, _ASCII_WHITESPACE.encode() + _UTF8_CONTINUATIONS)
    )
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS.encode()))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*[words[offset:] for offset in range(REPEAT_WINDOW_WORDS)]))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_repeated = 0
    prev_end = 0
    for end, ngram in enumerate(ngrams, REPEAT_WINDOW_WORDS):
        if counts[ngram] > 1:
            n_repeated += min(REPEAT_WINDOW_WORDS, end - prev_end)
            prev_end = end
    return n_repeated
