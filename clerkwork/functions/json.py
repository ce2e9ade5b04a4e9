"""Strict JSON parsing and exact JSON serialization.

Spark's JSON parser is lenient: it ignores text after the first value, accepts an object where an
array is expected, and coerces numbers to strings. These parsers require the entire input to be a
single value of the expected schema. Fields declared as ``variant`` keep their JSON type.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.functions.text import ColumnOrName, replace_matches

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The parser's default limits reject valid JSON with very long strings or numbers, or very deep nesting.
_UNLIMITED_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_ESCAPES = {
    char: json.dumps(char)[1:-1] for char in ['"', "\\", *map(chr, range(0x20))]
}


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse the declared ``fields`` into a struct, or return null unless the text is exactly one JSON object."""
    return _parse_with_sentinel(
        text,
        f"struct<{fields}, _seal: bigint>",
        ('{"_seal":', "}"),
        lambda last: last["_seal"],
    )


def parse_json_object_array(text: ColumnOrName, fields: str) -> Column:
    """Parse each element's declared ``fields``, or return null unless the text is exactly one array of objects."""
    schema = f"array<struct<{fields}, _seal: bigint>>"
    parsed = _parse_with_sentinel(
        text, schema, ('[{"_seal":', "}]"), lambda last: F.get(last, 0)["_seal"]
    )
    return let(parsed, lambda objects: F.when(F.forall(objects, F.isnotnull), objects))


def string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def number_value(variant: Column, data_type: str) -> Column:
    """Cast the variant to ``data_type`` if it is a JSON number that fits, otherwise return null."""
    is_number = F.regexp_like(
        F.schema_of_variant(variant), F.lit("^(BIGINT|DECIMAL|DOUBLE)")
    )
    return F.when(is_number, variant.try_cast(data_type))


def quote_json_string(text: ColumnOrName) -> Column:
    """Quote text as a JSON string with browser-style escapes: short forms where available, else lowercase hex."""
    escapes = F.from_json(F.lit(json.dumps(_ESCAPES)), "map<string, string>")
    escaped = replace_matches(
        text, r'["\\\x00-\x1f]', lambda char: F.try_element_at(escapes, char)
    )
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _parse_with_sentinel(
    text: ColumnOrName, schema: str, sentinel_affixes: tuple[str, str], get_sentinel
) -> Column:
    """Parse ``[text, sentinel]``. The sentinel, a hash of the text, is second only if the text is exactly one value."""
    sentinel = F.xxhash64(text)
    prefix, suffix = sentinel_affixes
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f",{prefix}"),
        sentinel.cast("string"),
        F.lit(f"{suffix}]"),
    )
    return let(
        F.from_json(wrapped, f"array<{schema}>", _STRICT_OPTIONS | _UNLIMITED_OPTIONS),
        lambda values: F.when(
            get_sentinel(F.get(values, 1)) == sentinel, F.get(values, 0)
        ),
    )
