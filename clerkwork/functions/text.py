"""String expressions for key normalization, whitespace handling, line splitting and regex replacement."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LINE_END = r"\r?\n"
_VOWEL_OR_CONSONANT_PAIR = "[aeiou]{2}|[^aeiou]{2}"


def match_key(text: ColumnOrName) -> Column:
    """Normalize text for fixed-width warehouse comparison, which ignores trailing spaces and case."""
    return F.upper(F.rtrim(text))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return ~F.regexp_like(or_empty(text), F.lit(r"\P{IsWhite_Space}"))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null. Unlike ``nullif``, this evaluates the input only once."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, this does not ignore a trailing line terminator."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def build_composite_key(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate the parts of a composite key. Null parts become '' to preserve their position."""
    return F.concat_ws(separator, *map(or_empty, parts))


def lower_case_set(names: ColumnOrName) -> Column:
    """Lowercase, deduplicate and sort an array's non-null names. A null array becomes empty."""
    lowercased = F.transform(F.coalesce(names, F.array()), lambda name: F.lower(name))
    return F.sort_array(F.array_distinct(F.array_compact(lowercased)))


def lines(text: ColumnOrName) -> Column:
    """Split text into lines terminated by LF or CRLF. Null and '' return an empty array."""
    return let(
        F.split(or_empty(text), LINE_END),
        lambda parts: F.slice(
            parts, 1, F.size(parts) - (F.element_at(parts, -1) == "").cast("int")
        ),
    )


def replace_matches(
    text: ColumnOrName, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` with ``replacement(match)``."""

    def replace_all(value: Column) -> Column:
        replacements = F.transform(
            F.regexp_extract_all(value, F.lit(pattern), 0),
            lambda match: replacement(match),
        )
        parts = F.zip_with(
            F.split(value, pattern),
            replacements,
            lambda prefix, repl: F.concat_ws("", prefix, repl),
        )
        return F.when(
            F.regexp_like(value, F.lit(pattern)), F.array_join(parts, "")
        ).otherwise(value)

    return let(text, replace_all)


def code_point_to_char(code_point: Column) -> Column:
    """Convert a Unicode code point to its character."""
    byte_order_mark = F.lit("0000FEFF")
    return F.decode(
        F.unhex(F.concat(byte_order_mark, F.lpad(F.hex(code_point), 8, "0"))), "UTF-32"
    )


def alternates(word: ColumnOrName) -> Column:
    """Return whether the word strictly alternates between lowercase vowels (a, e, i, o, u) and other characters."""
    return ~F.regexp_like(word, F.lit(_VOWEL_OR_CONSONANT_PAIR))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``alternates(word)`` and ``match_key(text)`` as temporary SQL functions in the session."""
    create = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"{create} alternates(word STRING) RETURNS BOOLEAN RETURN NOT (word RLIKE '{_VOWEL_OR_CONSONANT_PAIR}')"
    )
    spark.sql(
        f"{create} match_key(text STRING) RETURNS STRING RETURN upper(rtrim(text))"
    )
