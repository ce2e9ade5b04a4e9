"""Filter URLs by host and path rules and by a blocklist of any size, using only built-in functions.

The blocklist is summarised in a blocked Bloom filter (Putze, Sanders and Singler, 2007): a URL sets one
bit in each of the eight words of one 512-bit block. Pages that do not match the filter are never shuffled.
Possible matches are hash joined with the blocklist itself to remove false positives.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import prevent_filter_pushdown
from clerkwork.llm.corpus import unpack_row, pack_row
from clerkwork.operators.joins import lookup_join
from clerkwork.sources.workspace import stage_measured

MAX_FILTER_BYTES = 64 << 20

_BLOCK_WORDS = 8
_URLS_PER_BLOCK = 32
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid|ref)(?:=|\z)|^\z"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Allow or block a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to ``pages``, replacing columns of those names.

    Both inputs have a ``url``. ``listed`` is true if its canonical form is on the blocklist. The longest
    matching rule applies, with 'block' winning ties; if none matches, listed pages are blocked and the rest
    allowed. A null URL, or one without ``://``, has an empty host and path and is never listed.
    Each page row yields one output row, regardless of duplicates in either input; either may be empty.

    The Bloom filter is broadcast and never exceeds ``max_filter_bytes``. At two bytes per entry the false
    positive rate is about 0.1%; a longer blocklist sends more pages to the join, with the same result.
    """
    entries = (
        blocklist.select(canonical_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    entries, stats = stage_measured(entries, urls=F.count("*"))
    num_blocks = max(
        min(
            stats["urls"] // _URLS_PER_BLOCK + 1, max_filter_bytes // (8 * _BLOCK_WORDS)
        ),
        1,
    )

    keyed = pages.select(
        pack_row(),
        prevent_filter_pushdown(canonical_url(F.col("url"))).alias("canonical"),
    )
    probed = probe_bloom_filter(
        keyed, build_bloom_filter(entries, num_blocks), num_blocks
    )
    blocklist_lookup = entries.withColumn("listed", F.lit(True))
    checked = lookup_join(
        probed.filter("possible"), blocklist_lookup, ["canonical"], hint="shuffle_hash"
    )
    flagged = checked.unionByName(
        probed.filter("not possible"), allowMissingColumns=True
    )

    url = F.coalesce("row.url", F.lit(""))
    parsed = flagged.select(
        "row",
        F.isnotnull("listed").alias("listed"),
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    rule = _match_longest_rule(rules)
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["text"],
        "verdict": F.coalesce(rule["verdict"], F.expr("if(listed, 'block', 'allow')")),
        "listed": F.col("listed"),
    }
    return unpack_row(parsed, output_cols)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user, default port, leading ``www.``, trailing slashes, fragment and tracking parameters
    are removed. The host is lower-cased and the remaining parameters are sorted.
    """
    host = F.regexp_replace(
        _extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        F.nullif(host, F.lit("")),
        F.concat_ws("?", F.rtrim(_extract_url_part(url, 2), F.lit("/")), query),
    )


def build_bloom_filter(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``canonical``, with one row per non-empty ``block`` holding its ``words``."""
    words = [F.bit_or(mask) for mask in _bits()]
    return entries.groupBy(_block_index(num_blocks)).agg(F.array(*words).alias("words"))


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``possible``: whether the ``canonical`` URL may be in the filter. False positives can occur."""
    all_bits_set = reduce(
        Column.__and__,
        [F.get("words", n).bitwiseAND(mask) != 0 for n, mask in enumerate(_bits())],
    )
    with_words = df.select("*", _block_index(num_blocks)).join(
        F.broadcast(bloom_filter), "block", "left"
    )
    return with_words.select(
        *df.columns,
        (F.isnotnull("canonical") & all_bits_set).eqNullSafe(True).alias("possible"),
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(num_blocks)).alias("block")


def _bits() -> list[Column]:
    """Return a URL's single-bit mask for each word, each derived from six bits of a second hash."""
    positions = [
        f"int(shiftright(xxhash64(1, canonical), {6 * word}) & 63)"
        for word in range(_BLOCK_WORDS)
    ]
    return [F.expr(f"shiftleft(1L, {position})") for position in positions]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("text"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in by_priority
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<text: string, verdict: string>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())
