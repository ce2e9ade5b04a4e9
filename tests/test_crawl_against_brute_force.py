"""Compare the HTML parsing jobs with a pure Python reference crawl on sample and edge-case pages."""

from collections import Counter, defaultdict
from datetime import datetime
from urllib.parse import urlsplit

import pytest

from clerkwork.plans.crawl import (
    articles,
    link_graph,
    news,
    resume,
    single_pages,
    sitemaps,
    sizing,
)
from clerkwork.plans.feeds.exporting import feed_export_formats
from clerkwork.streaming.crawl import stream_article_items, stream_request_dedupe
from tests import plain_crawl
from tests.plain_crawl import ReferenceCrawl
from tests.support import TableBuilder, assert_rows, make_fetch, read_stored_rows

FOOTER = (
    "<li id=footer-info-lastmod> This page was last edited on 7 March 2020, at 09:05"
)
WIRE_URL = "https://wire.example/article/{}-" + "a" * 32
# Synthetic pages, several of which are intentionally malformed.
EDGE_CASE_FETCHES = [
    make_fetch(
        "https://o.example/wiki/Ring_a",
        f"<h1>A</h1><a href=Ring_b>b</a><a href=''>me</a>{FOOTER}",
        is_start=True,
    ),
    make_fetch(
        "https://o.example/wiki/Ring_b",
        "<a href='../wiki/./Ring_c#top'>c</a><a href='/wiki/Talk:X'>talk</a>",
    ),
    make_fetch(
        "https://o.example/wiki/Ring_c",
        f"<H1><i>C</i> &lt;3\\\"</H1><A HREF=' //o.example/wiki/Ring_a '>{FOOTER}",
    ),
    make_fetch("https://o.example/wiki/Empty", None, is_start=True),
    make_fetch("https://o.example/wiki/Down", "<h1>503</h1>", http_status=503),
    make_fetch("https://o.example/wiki/Down", None, http_status=None),
    *[
        make_fetch(
            "https://o.example/wiki/Hot", f"<h1>v{n}</h1><a href=Down>x</a>{FOOTER}"
        )
        for n in range(600)
    ],
    make_fetch(
        WIRE_URL.format("types"),
        '<script data-rh=true>{"headline": 7, "author": "Solo"}</script>',
        "wire",
    ),
    make_fetch(
        WIRE_URL.format("array"),
        '<script data-rh=true>[{"headline": "x"}]</script>',
        "wire",
    ),
    make_fetch(
        WIRE_URL.format("twice"),
        '<script data-rh=true>{"headline": "x"}{"a": 1}</script>',
        "wire",
    ),
    make_fetch(
        "https://p.example/late",
        "<body><div>Menu</div><!-- note --> </body>",
        "profile",
    ),
    make_fetch(
        "https://s.example/bare",
        "<div class=text></div><meta name=DC.Title>",
        "standards",
    ),
]


@pytest.fixture(scope="module")
def data(spark, sample_data, tmp_path_factory) -> str:
    tables = TableBuilder(tmp_path_factory.mktemp("crawl"))
    tables.add(
        "crawl_pages",
        *[{**row, "fetch_id": -row["fetch_id"]} for row in EDGE_CASE_FETCHES],
    )
    return tables.add(
        "crawl_pages", *read_stored_rows(sample_data / "sf0.01", "crawl_pages")
    )


@pytest.fixture(scope="module")
def plain(data) -> ReferenceCrawl:
    return ReferenceCrawl(read_stored_rows(data, "crawl_pages"))


def test_article_extract(spark, data, plain):
    expected = [
        (url, *plain_crawl.extract_raw_article(tree))
        for url, tree in plain.trees("articles")
    ]
    assert_rows(articles.article_extract(spark, data), expected)


def test_article_check_clean(spark, data, plain):
    expected = [
        (url, *plain_crawl.validate_article(tree))
        for url, tree in plain.trees("articles")
    ]
    assert_rows(articles.article_check_clean(spark, data), expected)


def test_article_links(spark, data, plain):
    expected = [
        (url, *link)
        for url, outlinks in plain.article_links().items()
        for link in outlinks.items()
    ]
    assert_rows(link_graph.article_links(spark, data), expected)


def test_article_crawl(spark, data, plain):
    depths = plain_crawl.compute_depths(plain.graph(), plain.starts())
    items = {
        url: plain_crawl.validate_article(tree)
        for url, tree in plain.trees("articles")
        if url in depths
    }
    expected = [
        (url, title, edited_at, depths[url])
        for url, (title, edited_at, _) in items.items()
        if edited_at
    ]
    assert_rows(link_graph.article_crawl(spark, data), expected)


def test_crawl_page_budget(spark, data, plain):
    graph, expected = plain.graph(), []
    for start_url in plain.starts():
        crawl_order = sorted(
            (depth, url)
            for url, depth in plain_crawl.compute_depths(graph, [start_url]).items()
        )
        expected += [
            (start_url, position, url, depth)
            for position, (depth, url) in enumerate(crawl_order[:10], 1)
        ]
    assert_rows(link_graph.crawl_page_budget(spark, data), expected)


def test_crawl_frontier(spark, data, plain):
    links, expected = plain.article_links(), []
    for target, referrer_count in Counter(
        t for outlinks in links.values() for t in outlinks if t not in links
    ).items():
        times = [
            row["fetched_at"]
            for row in plain.fetches
            if (row["spider"], row["url"]) == ("articles", target)
        ]
        expected.append((target, referrer_count, len(times), max(times, default=None)))
    assert_rows(link_graph.crawl_frontier(spark, data), expected)


def test_article_link_rank(spark, data, plain):
    graph = plain.graph()
    ranked = link_graph.article_link_rank(spark, data).collect()
    assert {row.url: row.score for row in ranked} == pytest.approx(
        plain_crawl.compute_page_rank(graph), rel=1e-11
    )
    in_links = Counter(target for targets in graph.values() for target in targets)
    assert_rows(
        [(row.url, row.in_links) for row in ranked],
        [(url, in_links[url]) for url in graph],
    )


@pytest.mark.parametrize(
    "spider, job",
    [
        ("wire", news.news_wire_articles),
        ("cable", news.news_cable_articles),
        ("portal", news.news_portal_articles),
    ],
)
def test_news_articles(spark, data, plain, spider, job):
    assert_rows(job(spark, data), plain.news(spider))


def test_news_combined_feed(spark, data, plain):
    expected = [
        (
            source,
            url,
            title,
            description,
            plain_crawl.parse_iso_date(raw_date),
            author and author.replace(", Cable", ""),
            [p.strip() for p in paragraphs],
        )
        for spider in plain_crawl.NEWS_RULES
        for url, source, title, description, raw_date, author, paragraphs in plain.news(
            spider
        )
    ]
    assert_rows(news.news_combined_feed(spark, data), expected)


def test_news_follow_links(spark, data, plain):
    referrers = defaultdict(set)
    for row in plain.successes:
        if row["spider"] in plain_crawl.NEWS_RULES:
            for target in plain_crawl.links(
                row, *plain_crawl.NEWS_RULES[row["spider"]]
            ):
                referrers[row["spider"], target].add(row["url"])
    expected = [
        (spider, target, len(urls), target in plain.pages(spider))
        for (spider, target), urls in referrers.items()
    ]
    assert_rows(news.news_follow_links(spark, data), expected)


def test_sitemap_news_crawl(spark, data, plain, out):
    sitemap_counts = Counter(
        loc
        for _, loc in {
            (row.sitemap_url, row.loc)
            for row in sitemaps.sitemap_entries(spark, data).collect()
        }
    )
    expected = [
        (url, "Cable", *plain_crawl.cable_item(tree), sitemap_counts[url])
        for url, tree in plain.trees("cable")
        if url in sitemap_counts
    ]
    assert_rows(sitemaps.sitemap_news_crawl(spark, data, out), expected)
    missing = [
        entry
        for entry in sitemap_counts.items()
        if entry[0] not in plain.pages("cable")
    ]
    assert_rows(spark.read.parquet(f"{out}/missing_pages"), missing)


def test_standards_documents(spark, data, plain):
    expected = [
        (
            url,
            tree.text("span[@class='rfc-no']"),
            tree.meta("name", "DC.Title"),
            tree.text("span[@class='date']"),
            tree.meta("name", "DC.Description.Abstract"),
            tree.meta("name", "DC.Creator"),
            tree.text("span[@class='author-company']"),
            tree.text("span[@class='address']"),
            tree.whole("div[@class='text']"),
            tree.texts("span[@class='subheading']"),
        )
        for url, tree in plain.trees("standards")
    ]
    assert_rows(single_pages.standards_document_extract(spark, data), expected)


def test_store_addresses(spark, data, plain):
    expected = [
        (url, tree.texts("div[@class='store-item__address--line1']"))
        for url, tree in plain.trees("stores")
    ]
    assert_rows(single_pages.store_addresses(spark, data), expected)


def test_profile_page_text(spark, data, plain):
    assert_rows(
        single_pages.profile_page_text(spark, data),
        [(url, tree.text("body")) for url, tree in plain.trees("profile")],
    )


def test_form_grid_responses(spark, data, plain):
    responses = {
        (row["url"], row["form_data"]): row["tree"]
        for row in plain.successes
        if row["spider"] == "form"
    }
    expected = []
    for host in {row["host"] for row in plain.fetches if row["spider"] == "form"}:
        for name in single_pages.FORM_NAMES:
            for quest in single_pages.FORM_QUESTS:
                fields = f"name={name}&quest={quest}&color=blue"
                get_request = (
                    f"https://{host}/form?{fields.replace(' ', '%20')}",
                    None,
                )
                post_request = (f"https://{host}/form2", fields.replace(" ", "+"))
                for method, request in (("GET", get_request), ("POST", post_request)):
                    tree = responses.get(request)
                    expected.append(
                        (
                            host,
                            method,
                            name,
                            quest,
                            *request,
                            bool(tree),
                            tree and tree.text("div[@class='wrapper']"),
                        )
                    )
    assert_rows(single_pages.form_grid_responses(spark, data), expected)


def test_host_link_estimate_is_within_five_percent(spark, data, plain):
    host_pages = defaultdict(list)
    for row in plain.successes:
        host_pages[row["host"]].append(row["tree"].hrefs())
    estimates = sizing.host_link_estimate(spark, data).collect()
    assert_rows(
        [row[:3] for row in estimates],
        [
            (host, len(pages), sum(map(len, pages)))
            for host, pages in host_pages.items()
        ],
    )
    for row in estimates:
        assert row.distinct_links == pytest.approx(
            len(set().union(*host_pages[row.host])), rel=0.05
        )


def test_url_seen_filter_has_no_false_negatives_and_few_false_positives(
    spark, data, plain
):
    seen_urls = {
        row["url"] for row in plain.fetches if row["fetched_at"] < datetime(2020, 10, 1)
    }
    recent_fetch_counts = Counter(
        row["url"]
        for row in plain.fetches
        if row["fetched_at"] >= datetime(2020, 10, 1)
    )
    results = sizing.url_seen_filter(spark, data).collect()
    assert_rows([row[:2] for row in results], recent_fetch_counts.items())
    assert all(row.maybe_seen for row in results if row.url in seen_urls)
    false_positive_flags = [
        row.maybe_seen for row in results if row.url not in seen_urls
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)


def test_all_feed_formats_round_trip(spark, data, plain, out):
    items = [
        (url, *plain_crawl.extract_raw_article(tree))
        for url, tree in plain.trees("articles")
    ]
    feed_export_formats(spark, data, out)
    assert_rows(
        feed_export_formats(spark, data, out),
        [(fmt, *item, 2) for fmt in ("csv", "json", "xml") for item in items],
    )


def test_stream_article_items(spark, data, plain):
    items = [
        (row, plain_crawl.validate_article(row["tree"]))
        for row in plain.successes
        if row["spider"] == "articles"
    ]
    expected = [
        (row["fetch_id"], row["url"], title, edited_at)
        for row, (title, edited_at, _) in items
        if edited_at
    ]
    assert_rows(stream_article_items(spark, data, files_per_batch=1), expected)


def test_stream_request_dedupe(spark, data, plain):
    requests = {
        row["fetch_id"]: (row["spider"], row["url"], row["form_data"] or "")
        for row in plain.fetches
    }
    deduplicated = stream_request_dedupe(spark, data, files_per_batch=1).collect()
    assert_rows([row[:3] for row in deduplicated], set(requests.values()))
    assert all(requests[row.fetch_id] == row[:3] for row in deduplicated)


def test_crawl_resume(spark, data, plain):
    months_by_url = defaultdict(set)
    statuses = defaultdict(list)
    for row in plain.fetches:
        if row["spider"] == "articles":
            month = row["fetched_at"].date().replace(day=1)
            statuses[row["url"]].append((month, row["http_status"]))
            page = {
                **row,
                "tree": plain_crawl.PageTree(
                    row["body"] if row["http_status"] == 200 else None
                ),
            }
            for url in [
                row["url"],
                *plain_crawl.links(page, urlsplit(row["url"]).hostname, "wiki/[^:]*$"),
            ]:
                months_by_url[url].add(month)
    expected = []
    for url, months in months_by_url.items():
        state = None
        for month in sorted(months):
            attempts = [
                status for fetch_month, status in statuses[url] if fetch_month <= month
            ]
            previous_state = state
            state = "fetched" if 200 in attempts else "failed" if attempts else "queued"
            expected.append(
                (month, url, min(months), len(attempts), state, previous_state)
            )
    assert_rows(resume.crawl_resume(spark, data), expected)
