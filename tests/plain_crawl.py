"""Brute-force reference implementations of the crawl jobs, using the standard library's HTML parser and XPath."""

import json
import re
from collections import Counter
from datetime import date, datetime
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

NEWS_RULES = {
    "wire": ("wire.example", "/article/[a-zA-Z-]+-[a-zA-Z0-9]{32}"),
    "cable": (
        "cable.example",
        "/2020/[0-9]{2}/[0-9]{2}/[a-zA-Z-]+/[a-zA-Z-]+/index.html",
    ),
    "portal": ("news.portal.example", "/[a-zA-Z-]+-[0-9]+.html"),
}


class PageTree(HTMLParser):
    """Parse an HTML page into an element tree in which each text node is a ``TEXT`` element."""

    def __init__(self, body: str | None):
        super().__init__()
        self.root = Element("document")
        self.open = [self.root]
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div", "ul", "nav") and self.open[-1].tag == "p":
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("br", "meta", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        while (
            tag in [element.tag for element in self.open] and self.open.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        SubElement(self.open[-1], "TEXT").text = data

    def texts(self, xpath: str) -> list[str]:
        matches = set(self.root.findall(f".//{xpath}/TEXT"))
        return [node.text for node in self.root.iter("TEXT") if node in matches]

    def text(self, xpath: str) -> str | None:
        return next(iter(self.texts(xpath)), None)

    def whole(self, xpath: str) -> str | None:
        return next(
            ("".join(node.itertext()) for node in self.root.findall(f".//{xpath}")),
            None,
        )

    def meta(self, name: str, value: str) -> str | None:
        return next(
            (
                node.get("content")
                for node in self.root.findall(f".//meta[@{name}='{value}']")
            ),
            None,
        )

    def hrefs(self) -> list[str]:
        return [node.get("href") for node in self.root.findall(".//a[@href]")]


class ReferenceCrawl:
    def __init__(self, fetches: list[dict]):
        self.fetches = sorted(
            fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
        self.successes = [
            {**row, "tree": PageTree(row["body"])}
            for row in self.fetches
            if row["http_status"] == 200
        ]

    def pages(self, spider: str) -> dict[str, dict]:
        return {row["url"]: row for row in self.successes if row["spider"] == spider}

    def trees(self, spider: str) -> list[tuple[str, PageTree]]:
        return [(url, row["tree"]) for url, row in self.pages(spider).items()]

    def article_links(self) -> dict[str, Counter]:
        pages = self.pages("articles")
        return {
            url: Counter(links(row, urlsplit(url).hostname, "wiki/[^:]*$"))
            for url, row in pages.items()
        }

    def graph(self) -> dict[str, set[str]]:
        links_by_url = self.article_links()
        return {
            url: (set(targets) & set(links_by_url)) - {url}
            for url, targets in links_by_url.items()
        }

    def starts(self) -> list[str]:
        return [url for url, row in self.pages("articles").items() if row["is_start"]]

    def news(self, spider: str) -> list[tuple]:
        parse_item = {"wire": wire_item, "cable": cable_item, "portal": portal_item}[
            spider
        ]
        items = [
            (url, parse_item(tree))
            for url, tree in self.trees(spider)
            if re.search(NEWS_RULES[spider][1], url)
        ]
        return [(url, spider.title(), *item) for url, item in items if item]


def links(row: dict, domain: str, pattern: str) -> list[str]:
    targets = [
        urljoin(row["url"], href.strip()).partition("#")[0]
        for href in row["tree"].hrefs()
    ]
    http_urls = [
        target for target in targets if urlsplit(target).scheme in ("http", "https")
    ]
    return [
        url
        for url in http_urls
        if f".{urlsplit(url).hostname}".endswith(f".{domain}")
        and re.search(pattern, url)
    ]


def compute_depths(graph: dict, start_nodes) -> dict:
    depths, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for node in frontier for target in graph.get(node, ())
        } - set(depths), depth + 1
    return depths


def compute_page_rank(graph: dict, iterations: int = 10) -> dict:
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        contributions = Counter()
        for node, targets in graph.items():
            for target in targets or graph:
                contributions[target] += scores[node] / len(targets or graph)
        scores = {
            node: 0.15 / len(graph) + 0.85 * contributions[node] for node in graph
        }
    return scores


def extract_raw_article(tree: PageTree) -> tuple:
    return tree.text("h1") or tree.text("h1/i"), tree.text(
        "li[@id='footer-info-lastmod']"
    )


def validate_article(tree: PageTree) -> tuple:
    title, last_edited_text = extract_raw_article(tree)
    if not (title and last_edited_text):
        return title, None, "missing_field"
    try:
        timestamp_text = last_edited_text.replace(
            "This page was last edited on", ""
        ).strip()
        return title, datetime.strptime(timestamp_text, "%d %B %Y, at %H:%M"), "kept"
    except ValueError:
        return title, None, "bad_date"


def cable_item(tree: PageTree) -> tuple:
    author = tree.meta("itemprop", "author")
    return (
        tree.text("h1"),
        tree.meta("name", "description"),
        tree.meta("itemprop", "datePublished"),
        author and author.replace(", Cable", ""),
        tree.texts("section[@data-zone-label='bodyText']/div[@class='l-container']//*"),
    )


def wire_item(tree: PageTree) -> tuple | None:
    return _parse_json_item(
        tree.whole("script[@data-rh='true']"),
        list,
        0,
        tree.texts("div[@class='Article']/p"),
    )


def portal_item(tree: PageTree) -> tuple | None:
    script = tree.whole("article[@role='article']/script[@type='application/ld+json']")
    return _parse_json_item(
        script, dict, "name", tree.texts("div[@class='caas-body']/p")
    )


def parse_iso_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d", text.partition("T")[0]).group()
        )
    except (AttributeError, ValueError):
        return None


def _parse_json_item(
    script: str | None, author_type: type, author_key, paragraphs: list[str]
) -> tuple | None:
    try:
        data = json.loads(script or "")
    except ValueError:
        return None
    if not isinstance(data, dict):
        return None
    try:
        author = (
            data["author"][author_key]
            if isinstance(data["author"], author_type)
            else None
        )
    except LookupError:
        author = None
    values = [
        data.get("headline"),
        data.get("description"),
        data.get("datePublished"),
        author,
    ]
    return *[value if isinstance(value, str) else None for value in values], paragraphs
