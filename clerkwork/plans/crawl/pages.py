"""Deduplicate fetches into pages and extract the links that a crawl may follow.

A URL may have been fetched many times; its *page* is the latest successful fetch. Jobs extract the
fields they need from each body before deduplicating, so that response bodies, which make up nearly
all of the data, are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.functions.html import FieldSelectors, extract_hrefs, select_html
from clerkwork.functions.urls import is_in_domain, resolve_urls, extract_http_host
from clerkwork.operators.latest import get_latest_per_key

_FETCH_ORDER = ["fetched_at", "fetch_id"]


@dataclass(frozen=True)
class LinkRule:
    """Rule for following HTTP(S) links that contain a match for ``pattern`` and are within ``domain``.

    If ``domain`` is None, it defaults to the host of the linking page.
    """

    pattern: str
    domain: str | None = None

    def matches(self, url: Column | str) -> Column:
        return F.regexp_like(url, F.lit(self.pattern))

    def links(self) -> Column:
        """Return an array of the URLs to follow from a fetch, including duplicates."""
        domain = (
            extract_http_host("url")
            if self.domain is None
            else F.lit(self.domain.lower())
        )
        return F.filter(extract_domain_links(domain), self.matches)


def extract_domain_links(domain: Column) -> Column:
    """Return an array of a fetch's HTTP(S) links that are within ``domain``."""
    links = resolve_urls("url", extract_hrefs("body"))
    return let(
        domain,
        lambda allowed_domain: F.filter(
            links, lambda link: is_in_domain(extract_http_host(link), allowed_domain)
        ),
    )


def filter_successful_fetches(fetches: DataFrame, *spiders: str) -> DataFrame:
    """Return the given spiders' fetches with HTTP status 200."""
    return fetches.filter(
        F.col("spider").isin(*spiders) & (F.col("http_status") == 200)
    )


def get_latest_fetches(
    fetches: DataFrame, key: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the ``fetch_id`` and given columns of the latest fetch for each ``key``."""
    return get_latest_per_key(
        fetches.select(*key, *_FETCH_ORDER, *columns), key, _FETCH_ORDER
    ).drop("fetched_at")


def get_latest_pages(
    fetches: DataFrame, spider: str, *columns: Column | str
) -> DataFrame:
    """Return the ``url``, ``fetch_id`` and given columns of a spider's latest successful fetch per URL."""
    return get_latest_fetches(
        filter_successful_fetches(fetches, spider), ["url"], *columns
    )


def scrape(
    fetches: DataFrame,
    spider: str,
    selectors: FieldSelectors,
    key: Sequence[str] = ("url",),
) -> DataFrame:
    """Scrape a spider's pages into one row per ``key``, with a column for each field in ``selectors``."""
    pages = get_latest_fetches(
        filter_successful_fetches(fetches, spider),
        key,
        select_html("body", selectors).alias("item"),
    )
    return pages.select(*key, "item.*")
