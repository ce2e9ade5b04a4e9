"""Tests for writing and loading crawl feeds, using synthetic pages and files, some intentionally malformed."""

import json
from datetime import date, datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from clerkwork.operators.item_steps import ItemStep, reject
from clerkwork.plans.crawl import articles, link_graph, news, resume, sitemaps, sizing
from clerkwork.plans.crawl.pages import LinkRule
from clerkwork.plans.feeds import loading, merging
from clerkwork.plans.inbox.contact import contact_form_routing
from clerkwork.plans.ledger.saved_state import ledger_state_load
from clerkwork.sources.journal import Journal
from tests.support import (
    TableBuilder,
    assert_rows,
    failing_after,
    make_fetch,
    list_part_files,
    create_folder_with_files,
    read_csv_output,
    read_text_output,
)

FOOTER = (
    "<li id=footer-info-lastmod>This page was last edited on 7 March 2020, at 09:05"
)
PROLOG = '<?xml version="1.0"?>'


def test_crawl_from_custom_start_urls_writes_feed_quarantine_and_frontier(
    spark, tables, out
):
    tables.add(
        "crawl_pages",
        make_fetch(
            "https://a.example/doc/1",
            "<h1>One</h1><a href=//b.example/doc/2></a><a href=9></a><a href=/wiki/3>",
        ),
        make_fetch("https://b.example/doc/2", f"<h1>Two &amp; more</h1>{FOOTER}"),
        make_fetch(
            "https://a.example/wiki/3", f"<h1>Three</h1>{FOOTER}", is_start=True
        ),
    )
    seeds_df = spark.createDataFrame([("https://a.example/doc/1",)], "address string")
    rule = LinkRule("/doc/", "Example")
    crawled_df = link_graph.article_crawl(
        spark, tables.path, out, start_urls=seeds_df, rule=rule
    )
    assert_rows(crawled_df.select("title", "depth"), [("Two & more", 1)])
    items = [
        {child.tag: child.text for child in item}
        for part in list_part_files(f"{out}/feed")
        for item in ElementTree.parse(part).getroot()
    ]
    assert items == [
        {
            "title": "Two & more",
            "url": "https://b.example/doc/2",
            "lastUpdated": "2020-03-07 09:05:00",
        }
    ]
    assert_rows(
        spark.read.parquet(f"{out}/quarantine").select("title", "outcome"),
        [("One", "missing_field")],
    )
    link_graph.crawl_frontier(spark, tables.path, out, rule)
    assert_rows(
        spark.read.parquet(f"{out}/start_list"),
        [("https://a.example/doc/9", 1, 0, None)],
    )


def test_custom_extractor_and_item_steps(spark, tables):
    tables.add(
        "crawl_pages",
        make_fetch("u1", "<h1>old</h1>"),
        make_fetch("u1", None),
        make_fetch("u2", f"<h1>Stub</h1>{FOOTER}"),
        make_fetch("u3", FOOTER),
    )
    sizes_df = articles.article_extract(
        spark, tables.path, lambda url, body: body and {"size": len(body)}, "size int"
    )
    assert_rows(sizes_df, [("u2", len(FOOTER) + 13), ("u3", len(FOOTER))])
    steps = [
        ItemStep(300, lambda df: reject(df, F.col("title") == "Stub", "stub")),
        ItemStep(50, lambda df: df.fillna("Untitled", ["title"])),
    ]
    expected = [
        ("u1", "Untitled", None, "missing_field"),
        ("u2", "Stub", None, "stub"),
        ("u3", "Untitled", datetime(2020, 3, 7, 9, 5), "kept"),
    ]
    assert_rows(
        articles.article_check_clean(spark, tables.path, extra_steps=steps), expected
    )


def test_crawl_summaries_handle_large_host_empty_host_and_first_crawl(spark, tables):
    pages = [
        "".join(f"<a href={n}>" for n in range(start, start + 2000))
        for start in range(0, 60_000, 1000)
    ]
    tables.add("crawl_pages", *[make_fetch("u", page, host="large") for page in pages])
    tables.add(
        "crawl_pages",
        make_fetch("v", None, host="empty"),
        make_fetch("v", "<a href><a href=''><a href=' '><a>", host="odd"),
    )
    estimates = {
        row.host: row[1:]
        for row in sizing.host_link_estimate(spark, tables.path).collect()
    }
    assert estimates == {
        "large": (60, 120_000, pytest.approx(61_000, rel=0.03)),
        "empty": (1, 0, 0),
        "odd": (1, 3, 2),
    }
    assert_rows(
        sizing.url_seen_filter(spark, tables.path, since="2020-01-01"),
        [("u", 60, False), ("v", 2, False)],
    )


def test_news_pages_with_missing_or_malformed_json_are_quarantined(spark, tables, out):
    bodies = {
        "good": '<script data-rh=true>{"author": ["A"]}</script><div class=Article><p>x<p>y',
        "cut": "<script data-rh=true>{",
        "bare": None,
    }
    tables.add(
        "crawl_pages",
        *[
            make_fetch(f"/article/{name}-{'0' * 32}", body, "wire")
            for name, body in bodies.items()
        ],
    )
    news.news_wire_articles(spark, tables.path, out)
    item = json.loads(read_text_output(f"{out}/feed"))
    assert (item["title"], item["author"], item["paragraphs"]) == (
        None,
        "A",
        ["x", "y"],
    )
    assert_rows(
        spark.read.parquet(f"{out}/quarantine").drop("url"),
        [("broken_json", "{"), ("missing_json", None)],
    )


def test_loading_feeds_from_directory_quarantines_malformed_records(
    spark, tmp_path, out
):
    file_contents = {
        "articles.csv": 'lastUpdated,title,url\r\n,"a ""b"", \\",u\nx,y\n\nlastUpdated,title,url\n"cut,t,u\n"",t,""""',
        "articles.json": '[{"title": 1, "url": "", "lastUpdated": null, "last_edited": "then"}]',
        "cut/articles.json": '[{"title": "t"},',
        "articles.xml": f"{PROLOG}<items><item><url> &#233; </url></item><item><title>lost"
        f"{PROLOG}<items><item/></items>",
        "counts.csv": "count\n5\nurl,count\na/article-2011-01.xml,7\n"
        "a/article-2011-01.xml,009\nb/article-2011-02.xml,1\n",
    }
    feed_dir = create_folder_with_files(tmp_path / "feeds", file_contents)
    cases = [
        (
            loading.feed_csv_load,
            [(1, 'a "b", \\', "u", None), (2, "t", '"', None)],
            [(3, "x,y"), (6, '"cut,t,u')],
        ),
        (loading.feed_json_load, [(1, None, None, "then")], [('[{"title": "t"},',)]),
        (
            loading.feed_xml_load,
            [(1, None, " é ", None), (2, None, None, None)],
            [(1,)],
        ),
        (loading.counts_csv_load, [(2011, 2, 10, 9)], [(1, "count"), (2, "5")]),
    ]
    for load, expected_records, expected_rejects in cases:
        assert_rows(
            load(spark, "unused", out, feed_dir).drop("full_path"), expected_records
        )
        assert_rows(
            spark.read.parquet(f"{out}/quarantine").drop("full_path"), expected_rejects
        )


def test_merge_handles_stale_feeds_replays_and_crashes(spark, tmp_path, out):
    newer_dir = TableBuilder(tmp_path / "newer").add_files(
        {
            "articles.csv": "2020-05-01 00:00:00,New,u\n2020-05-01 00:00:00,Other,v\nsoon,Bad,u\n,No date,u"
        }
    )
    older_dir = TableBuilder(tmp_path / "older").add_files(
        {
            "articles.csv": '"1 April 2020, at 00:00",Old,u\n"1 May 2020, at 00:00",Another,v'
        }
    )
    may = datetime(2020, 5, 1)
    merging.feed_merge_latest(spark, newer_dir, out)
    assert_rows(
        spark.read.parquet(f"{out}/quarantine").select("title", "outcome"),
        [("Bad", "bad_date"), ("No date", "missing_field")],
    )
    with failing_after(Journal, "append"):
        merging.feed_merge_latest(spark, older_dir, out)
    assert_rows(
        merging.ArticleStore(spark, out).articles.current(),
        [("u", "New", may, 1), ("v", "Other", may, 1)],
    )
    for data_dir in (older_dir, newer_dir):
        assert_rows(
            merging.feed_merge_latest(spark, data_dir, out),
            [("u", "New", may, 2), ("v", "Another", may, 1)],
        )
    store = merging.ArticleStore(spark, out)
    assert (
        store.sightings.runs.versions() == [0, 1]
        and store.sightings.rows(2).count() == 4
    )


def test_parses_large_and_deeply_nested_json(spark, tables):
    title = "t" * 21_000_000
    extra_fields = f'"number": {"9" * 1200}, "nested": {"[" * 1100}{"]" * 1100}'
    tables.add_files(
        {
            "articles.json": f'[{{"title": "{title}", {extra_fields}}}, {{"title": "next"}}]',
            "a.ledger.json": f'[{{"amount": 2, {extra_fields}}}]',
            "contact.jsonl": f'{{"contact": {{"message": "hi", {extra_fields}}}}}',
        }
    )
    page = f'<script data-rh=true>{{"headline": "h", {extra_fields}}}</script>'
    tables.add("crawl_pages", make_fetch(f"/article/a-{'0' * 32}", page, "wire"))
    assert_rows(
        loading.feed_json_load(spark, tables.path).select(F.length("title")),
        [(len(title),), (4,)],
    )
    assert_rows(
        ledger_state_load(spark, tables.path).select("status", "balance"), [("ok", 2)]
    )
    assert_rows(
        contact_form_routing(spark, tables.path).select("outcome"), [("success",)]
    )
    assert_rows(news.news_wire_articles(spark, tables.path).select("title"), [("h",)])


def test_url_seen_filter_persists_across_runs_without_fetch_history(spark, tmp_path):
    def run_seen_filter(run_name: str, month_by_url: dict[str, int], **options):
        rows = [
            make_fetch(url, None, fetched_at=datetime(2020, month, 1))
            for url, month in month_by_url.items()
        ]
        data_dir = TableBuilder(tmp_path / run_name).add("crawl_pages", *rows)
        return sizing.url_seen_filter(
            spark, data_dir, f"{tmp_path}/{run_name}/out", **options
        )

    run_seen_filter("first", {"old": 7}, room_for=100)
    run_seen_filter("second", {"newer": 8}, last_run=f"{tmp_path}/first/out")
    requests_df = run_seen_filter(
        "third",
        {"old": 11, "newer": 11, "fresh": 11},
        last_run=f"{tmp_path}/second/out",
    )
    assert_rows(
        requests_df, [("old", 1, True), ("newer", 1, True), ("fresh", 1, False)]
    )


def test_sitemap_counts_cover_all_months_and_export_only_fetched_sitemaps(
    spark, tables, out
):
    url = "https://H.example/sitemaps/article-{}.xml".format
    bodies = [
        ("2011-01", "<url>" * 9),
        ("2011-01", "<url><url ><URL><url>"),
        ("2020-12", None),
        ("2021-01", "<url>"),
    ]
    tables.add(
        "crawl_pages",
        *[
            make_fetch(url(month), body, "sitemap", host="H.example")
            for month, body in bodies
        ],
    )
    failed_fetch = make_fetch(
        url("2015-05"), "<url>", "sitemap", host="down", http_status=500
    )
    tables.add(
        "crawl_pages", failed_fetch, make_fetch(url("2016-06"), "<url>", "articles")
    )
    counts_df = sitemaps.sitemap_url_counts(spark, tables.path, out)
    assert_rows(counts_df.groupBy("host").count(), [("H.example", 120), ("down", 120)])
    expected_fetched = [
        (url("2011-01"), "H.example", 2011, 1, 2),
        (url("2020-12"), "H.example", 2020, 12, 0),
    ]
    assert_rows(counts_df.filter("url_count is not null"), expected_fetched)
    csv_rows = sorted(read_csv_output(f"{out}/counts_csv"), key=lambda row: row["url"])
    assert csv_rows == [
        {"url": url("2011-01"), "count": "2"},
        {"url": url("2020-12"), "count": "0"},
    ]


def test_crawl_resumed_mid_month_and_after_crash_matches_full_run(spark, tmp_path, out):
    a, b, c = (f"https://a.example/wiki/{name}" for name in "abc")
    july, august, october = (date(2020, month, 1) for month in (7, 8, 10))

    def make_row(
        url: str, month: date, status: int | None, body: str | None = None
    ) -> dict:
        return make_fetch(
            url, body, http_status=status, fetched_at=datetime(2020, month.month, 15)
        )

    first_batch = [
        make_row(a, july, 200, "<a href=b><a href=b><a href=Talk:b>"),
        make_row(b, august, 503, "<a href=lost>"),
    ]
    second_batch = [
        make_row(b, august, None),
        make_row(a, october, 404),
        make_row(b, october, 200),
        make_fetch(c, None, "wire"),
    ]
    late_batch = [make_row(a, july, 200, "<a href=c>"), *second_batch]
    batches = [first_batch, second_batch, late_batch, first_batch + late_batch]
    data_dirs = [
        TableBuilder(tmp_path / str(n)).add("crawl_pages", *rows)
        for n, rows in enumerate(batches)
    ]
    expected = [
        (july, a, july, 2, "fetched", None),
        (july, b, july, 0, "queued", None),
        (july, c, july, 0, "queued", None),
        (august, b, july, 2, "failed", "queued"),
        (october, a, july, 3, "fetched", "fetched"),
        (october, b, july, 3, "fetched", "failed"),
    ]
    assert_rows(resume.crawl_resume(spark, data_dirs[3]), expected)

    resume.crawl_resume(spark, data_dirs[0], out)
    assert_rows(spark.read.parquet(f"{out}/start_list"), [(b, july, 1, "failed")])
    with failing_after(Journal, "append"):
        resume.crawl_resume(spark, data_dirs[1], out)
    resume.crawl_resume(spark, data_dirs[1], out)
    for data_dir in data_dirs[2:]:
        assert_rows(resume.crawl_resume(spark, data_dir, out), expected)
    assert_rows(spark.read.parquet(f"{out}/start_list"), [(c, july, 0, "queued")])
