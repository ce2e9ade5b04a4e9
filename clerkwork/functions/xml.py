"""Extract records from possibly truncated XML that a validating parser would reject entirely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.functions.text import ColumnOrName, code_point_to_char, replace_matches

# The predefined XML entities.
_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}
_NUMERIC_REFERENCE = "&#(?:[0-9]+|[xX][0-9a-fA-F]+)"
_ATTRIBUTES = r"""(?:\s(?:[^<>"'/]++|"[^"<]*+"|'[^'<]*+')*+)?"""
_COMMENT_OR_CDATA = r"(?s)<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:]]>|\z)"
_ILLEGAL_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_ESCAPE_SEQUENCE = "_x00[0-7][0-9A-F]_|_xFFF[EF]_"


def extract_complete_elements(xml: ColumnOrName, tag: str) -> Column:
    """Return an array with the content of each ``tag`` element, skipping unclosed elements."""
    content_pattern = rf"(?:[^<]++|<(?!/?{tag}[\s/>]))*+"
    pattern = rf"<{tag}{_ATTRIBUTES}(?:/>|>({content_pattern})</{tag}\s*>)"
    return F.regexp_extract_all(
        replace_matches(xml, _COMMENT_OR_CDATA, _normalize_comment_or_cdata),
        F.lit(pattern),
        1,
    )


def extract_child_texts(content: ColumnOrName, *tags: str) -> Column:
    """Return an array with the decoded text of the first child matching each tag, using '' for missing children."""

    def extract_child(tag: str) -> Column:
        sibling = (
            rf"<(?!{tag}[\s/>])([^\s/>]++){_ATTRIBUTES}(?:/>|>.*?</\1\s*>)|<\?.*?\?>"
        )
        return F.regexp_extract(
            content,
            rf"(?s)\A(?:[^<]++|{sibling})*+<{tag}{_ATTRIBUTES}>(.*?)</{tag}\s*>",
            2,
        )

    children = F.array(*map(extract_child, tags))
    return F.transform(
        children,
        lambda inner_xml: decode_entities(F.regexp_replace(inner_xml, "<[^>]*+>", "")),
    )


def decode_entities(text: ColumnOrName) -> Column:
    """Decode the predefined entities and numeric character references."""
    entity_map = F.create_map(
        *[F.lit(part) for entity in _ENTITIES.items() for part in entity]
    )
    return replace_matches(
        text,
        "|".join([*_ENTITIES, f"{_NUMERIC_REFERENCE};"]),
        lambda entity: F.coalesce(
            F.try_element_at(entity_map, entity), decode_numeric_reference(entity)
        ),
    )


def decode_numeric_reference(entity: Column) -> Column:
    """Decode a reference such as ``&#233;`` or ``&#xE9;``, returning U+FFFD for an invalid code point."""
    digits = F.regexp_extract(entity, "[0-9a-fA-F]+", 0)
    parsed_hex = F.conv(
        F.regexp_extract(digits, r"\A0*([0-9a-fA-F]{1,6})\z", 1), 16, 10
    )
    code_point = (
        F.when(F.regexp_like(entity, F.lit("[xX]")), parsed_hex)
        .otherwise(digits)
        .try_cast("int")
    )

    def decode_code_point(code: Column) -> Column:
        return F.when(
            code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF),
            code_point_to_char(code),
        ).otherwise("\ufffd")

    return let(code_point, decode_code_point)


def protect_illegal_characters(text: Column) -> Column:
    """Escape characters that are illegal in XML 1.0 as ``_xHHHH_``, following the SQL/XML convention."""
    return replace_matches(
        text,
        f"{_ILLEGAL_CHARS}|_(?=x[0-9A-F]{{4}})",
        lambda char: F.format_string("_x%04X_", F.ascii(char)),
    )


def restore_illegal_characters(text: Column) -> Column:
    """Unescape the characters escaped by ``protect_illegal_characters``."""
    return replace_matches(
        text,
        _ESCAPE_SEQUENCE,
        lambda match: code_point_to_char(
            F.conv(F.substring(match, 3, 4), 16, 10).cast("int")
        ),
    )


def _normalize_comment_or_cdata(section: Column) -> Column:
    """Convert a comment to an empty string and a CDATA section to escaped text."""
    cdata = F.regexp_extract(section, r"(?s)\A<!\[CDATA\[(.*)]]>\z", 1)
    return F.replace(
        F.replace(cdata, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )
