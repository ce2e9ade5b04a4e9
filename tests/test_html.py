"""Tests for browser-style HTML parsing. The pages are synthetic, and most are deliberately malformed."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clerkwork.functions.html import Element, extract_hrefs, meta_content, select_html
from clerkwork.functions.html_page import Page
from clerkwork.plans.crawl.articles import article_extract
from clerkwork.plans.crawl.link_graph import article_links
from tests.support import assert_rows, evaluate_expression, make_fetch

HTML_FRAGMENTS = [
    *"<>/=\"' \t&#;ax",
    *"<a <A href HREF data-href </a> <p> </p> <b> </b> <div> </div>".split(),
    *"<li> <td> </table> <table> <h1> </h2> <svg>".split(),
    *"<!-- --> <!--> <script> </script> <title> </title> <body> </body> <head> </html> <br> <?x <!x".split(),
    *"<template> </template> <template/>".split(),
    *"&amp; &amp &copy= &#65; &#x41 &#150; &#0; &sol; &nope;".split(),
    '<a href="x',
    "<a href=",
]


@pytest.mark.parametrize(
    "markup, element, expected",
    [
        ("<h1><i>A</i> (b)</h1>", Element("h1"), [" (b)"]),
        (
            "<DIV lang=en CLASS='x'><p>a<p>b<div><p>no</div></div>",
            Element("div", {"class": "x"}).child("p"),
            ["a", "b"],
        ),
        ("<p>a<br>b<!-- c -->d</span>e</p>", Element("p"), ["a", "b", "de"]),
        ("<p>a<div>b</div>c</p>", Element("p"), ["a"]),
        ("<p><b>a<p>still bold</b>plain", Element("p"), ["plain"]),
        (
            "<ul><li id=a>x<li>y<ul><li>z</ul>w</ul>",
            Element("li"),
            ["x", "y", "z", "w"],
        ),
        ("<li id=a><li>y", Element("li", {"id": "a"}), []),
        ("<h1>a</h2>b", Element("h1"), ["a"]),
        (
            "<script>'<h1>no</h1>'</script><!-- <h1>no</h1> --><img alt='<h1>no'><h1>yes",
            Element("h1"),
            ["yes"],
        ),
        (
            "<script>a &amp; <b></scriptx></SCRIPT >c",
            Element("script"),
            ["a &amp; <b></scriptx>"],
        ),
        ("<title>a &amp; <b></title>", Element("title"), ["a & <b>"]),
        ("<p>1 < 2 &lt; 3&nbsp;\r\n", Element("p"), ["1 < 2 < 3\xa0\n"]),
        (
            "<title>t</title>\n hello<p>x</p></body></html> bye",
            Element("body"),
            ["hello", " bye"],
        ),
        ("<div/>inside<svg><g/>drawn</svg>", Element("div"), ["inside"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d",
            Element("tr").child("td"),
            ["a", "b", "c"],
        ),
        (
            "<div class='x y'>no</div><div class=x class=y>yes</div>",
            Element("div", {"class": "x"}),
            ["yes"],
        ),
        ("<h1>a</h1><h1 class='cut off>b", Element("h1"), ["a"]),
    ],
)
def test_extracts_direct_text_nodes(markup, element, expected):
    assert element.texts().read(Page(markup)) == expected


def test_ignores_elements_inside_scripts_and_templates(spark, tables):
    ignored_html = "<h1>no</h1><a href=/wiki/Fake>"
    inert_blocks = [
        f'<script><!-- document.write("<script>x</script>{ignored_html}"); --></script>',
        f"<script><!--<SCRIPT ></script>{ignored_html}</script>",
        f"<script>{ignored_html}<!--<script>--></script>",
        f"<script>{ignored_html}<!--><script></script>",
        f"<script>{ignored_html}<!-- <scripts></script>",
        f"</template><template>{ignored_html}<TEMPLATE id=x></template><script></template></script>{ignored_html}</template>",
    ]
    urls = [f"https://a.example/wiki/{n}" for n in range(len(inert_blocks))]
    pages = [
        make_fetch(url, f"{block}<h1>yes</h1><a href=/wiki/Real>")
        for url, block in zip(urls, inert_blocks)
    ]
    tables.add("crawl_pages", *pages)
    assert_rows(
        article_extract(spark, tables.path).select("url", "title"),
        [(url, "yes") for url in urls],
    )
    assert_rows(
        article_links(spark, tables.path),
        [(url, "https://a.example/wiki/Real", 1) for url in urls],
    )


def test_select_html_supports_all_selector_types(spark):
    box = Element("div", {"id": "box"})
    selectors = {
        "nested": box.nested_texts(),
        "whole": box.whole_text(),
        "meta": meta_content("name", "n"),
        "own": box.text(),
    }
    page = "<meta content='a&amp;b&copy=1' name=n><div id=box>a<p>b<b>c</b></p><div id=box>d</div>e</div>"
    results = evaluate_expression(
        spark, select_html("value", selectors), [page, "<div id=box></div>", None]
    )
    assert list(map(tuple, results)) == [
        (["b", "c", "d"], "abcde", "a&b&copy=1", "a"),
        ([], "", None, None),
        ([], None, None, None),
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_parses_arbitrary_markup(markup):
    assert all(text and parent is not None for text, parent in Page(markup).texts)


def written_links(markup: str) -> list[str]:
    """Return the hrefs parsed by Page, deduplicating clones of an unclosed anchor by their shared markup object."""
    hrefs_by_markup_id = {
        id(node.markup): node.attribute("href") for node in Page(markup).elements["a"]
    }
    return [href for href in hrefs_by_markup_id.values() if href is not None]


def test_extract_hrefs_matches_page_parser(spark):
    rng = random.Random(3)
    pages = ["".join(rng.choices(HTML_FRAGMENTS, k=25)) for _ in range(6000)]
    expected = list(map(written_links, pages))
    assert sum(map(len, expected)) > 500
    assert [
        case
        for case in zip(
            pages, evaluate_expression(spark, extract_hrefs("value"), pages), expected
        )
        if case[1] != case[2]
    ] == []


def test_parses_large_deeply_nested_pages_without_truncation(spark):
    filler = (
        "<div>" * 30_000
        + "<!--"
        + "x-" * 200_000
        + "--><script>"
        + "a<b;" * 200_000
        + "</script>"
    )
    filler += "<script><!--<script>" + "a<-b;" * 200_000 + "--></script>"
    page = filler + "<a " + "b=c " * 30_000 + "href=last>end</a>"
    assert evaluate_expression(spark, extract_hrefs("value"), [page]) == [["last"]]
    assert Element("a").text().read(Page(page)) == "end"
