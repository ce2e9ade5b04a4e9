"""URL expressions for RFC 3986 link resolution, host extraction and domain matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.functions.text import ColumnOrName

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_URL_PARTS_PATTERN = rf"(?s)\A((?:{_SCHEME})?(?://[^/?#]*+)?)([^?#]*+)(.*)"
_ORIGIN, _PATH, _REST = 1, 2, 3
_BASE_DIRECTORY_PATTERN = rf"(?s)\A((?:{_SCHEME})?(?://[^/?#]*+)?+)(?:([^?#]*)/)?.*"


def resolve_urls(base_url: ColumnOrName, links: ColumnOrName) -> Column:
    """Resolve an array of links against ``base_url``, trimming them and dropping fragments but nothing else."""
    # Compute the prefix for each type of relative link once per base URL, rather than once per link.
    base_prefixes = F.struct(
        F.substring_index(base_url, "#", 1).alias("page"),
        F.regexp_extract(base_url, r"\A[^?#]*+", 0).alias("before_query"),
        F.regexp_extract(base_url, rf"\A{_SCHEME}", 0).alias("scheme"),
        F.regexp_extract(base_url, _URL_PARTS_PATTERN, _ORIGIN).alias("origin"),
        F.regexp_replace(base_url, _BASE_DIRECTORY_PATTERN, "$1$2/").alias("folder"),
    )

    def resolve_link(prefixes: Column, link: Column) -> Column:
        prefix = (
            F.when(F.startswith(link, F.lit("//")), prefixes["scheme"])
            .when(F.startswith(link, F.lit("/")), prefixes["origin"])
            .when(F.regexp_like(link, F.lit(rf"\A{_SCHEME}")), "")
            .otherwise(prefixes["folder"])
        )
        return (
            F.when(link == "", prefixes["page"])
            .when(
                F.startswith(link, F.lit("?")), F.concat(prefixes["before_query"], link)
            )
            .otherwise(let(F.concat(prefix, link), _remove_dot_segments))
        )

    cleaned_links = F.transform(
        links, lambda link: F.substring_index(F.btrim(link, F.lit(" \t\n\f\r")), "#", 1)
    )
    return let(
        base_prefixes,
        lambda prefixes: F.transform(
            cleaned_links, lambda link: resolve_link(prefixes, link)
        ),
    )


def extract_http_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info or port. Return '' for other URLs."""
    return F.lower(
        F.regexp_extract(
            url, r"\A(?i:https?)://(?:[^/?#]*@)?(\[[^\]/?#]*+]|[^:/?#]*+)", 1
        )
    )


def is_in_domain(host: Column, domain: Column) -> Column:
    """Return whether ``host`` is ``domain`` or one of its subdomains."""
    dot = F.lit(".")
    return F.endswith(F.concat(dot, host), F.concat(dot, domain)) & (domain != "")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    path = F.regexp_replace(
        F.regexp_extract(url, _URL_PARTS_PATTERN, _PATH), r"/\.\.?\z", "$0/"
    )
    normalized_path = F.aggregate(
        F.regexp_extract_all(path, F.lit("/([^/]*+)"), 1),
        F.substring_index(path, "/", 1),
        apply_segment,
    )
    normalized_url = F.concat(
        F.regexp_extract(url, _URL_PARTS_PATTERN, _ORIGIN),
        normalized_path,
        F.regexp_extract(url, _URL_PARTS_PATTERN, _REST),
    )
    return F.when(F.contains(url, F.lit("/.")), normalized_url).otherwise(url)
