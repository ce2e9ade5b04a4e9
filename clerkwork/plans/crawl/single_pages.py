"""Single-page scrapers for standards documents, store locators, profiles and form responses."""

import json
from collections.abc import Sequence
from itertools import product
from urllib.parse import quote, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.html import Element, meta_content
from clerkwork.plans.crawl.pages import scrape
from clerkwork.sources.sinks import save_feed
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder

# Field selectors for each page type.
STANDARD_FIELDS = {
    "doc_number": Element("span", {"class": "rfc-no"}).text(),
    "title": meta_content("name", "DC.Title"),
    "doc_date": Element("span", {"class": "date"}).text(),
    "description": meta_content("name", "DC.Description.Abstract"),
    "author": meta_content("name", "DC.Creator"),
    "company": Element("span", {"class": "author-company"}).text(),
    "address": Element("span", {"class": "address"}).text(),
    "doc_text": Element("div", {"class": "text"}).whole_text(),
    "headings": Element("span", {"class": "subheading"}).texts(),
}
STORE_FIELDS = {
    "addresses": Element("div", {"class": "store-item__address--line1"}).texts()
}
PROFILE_FIELDS = {"message": Element("body").text()}
FORM_FIELDS = {"answer": Element("div", {"class": "wrapper"}).text()}

# Values submitted to each host's form.
FORM_NAMES = ("Ansa", "Borv", "Cyle")
FORM_QUESTS = ("to find water", "to map roads", "to count stars")
FORM_COLOR = "blue"


def build_form_requests(
    hosts: DataFrame, names: Sequence[str], quests: Sequence[str]
) -> DataFrame:
    """Build a GET and a POST request for every combination of ``host``, name and quest."""
    request_templates = []
    for name, quest in product(names, quests):
        fields = {"name": name, "quest": quest, "color": FORM_COLOR}
        request_templates.append(
            {
                **fields,
                "method": "GET",
                "path": f"/form?{urlencode(fields, quote_via=quote)}",
            }
        )
        request_templates.append(
            {
                **fields,
                "method": "POST",
                "path": "/form2",
                "form_data": urlencode(fields),
            }
        )
    schema = "array<struct<method: string, name: string, quest: string, path: string, form_data: string>>"
    requests = hosts.select(
        "host", F.inline(F.from_json(F.lit(json.dumps(request_templates)), schema))
    )
    return requests.selectExpr(
        "host",
        "method",
        "name",
        "quest",
        "concat('https://', host, path) as url",
        "form_data",
    )


def join_form_responses(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left join each request to its latest successful response, adding ``answered`` and ``answer``."""
    responses = scrape(fetches, "form", FORM_FIELDS, key=["url", "form_data"]).toDF(
        "asked", "posted", "answer"
    )
    joined = requests.join(
        responses, F.expr("url = asked and form_data <=> posted"), "left"
    )
    return joined.select(
        *requests.columns, F.isnotnull("asked").alias("answered"), "answer"
    )


@job
def standards_document_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape standards documents into a JSON feed with number, title, date, author, text and headings."""
    documents = scrape(
        read_table(spark, data_dir, "crawl_pages"), "standards", STANDARD_FIELDS
    )
    return save_feed(
        documents,
        f"{resolve_output_folder(spark, out_dir, 'standards_document_extract')}/feed",
        "json",
    )


@job
def store_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the street addresses from each rendered store locator page."""
    return scrape(read_table(spark, data_dir, "crawl_pages"), "stores", STORE_FIELDS)


@job
def profile_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the message from each authenticated profile page."""
    return scrape(read_table(spark, data_dir, "crawl_pages"), "profile", PROFILE_FIELDS)


@job
def form_grid_responses(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = FORM_NAMES,
    quests: Sequence[str] = FORM_QUESTS,
) -> DataFrame:
    """Build all form request combinations for each host and join them to the fetched responses."""
    fetches = read_table(spark, data_dir, "crawl_pages")
    hosts = fetches.filter("spider = 'form'").select("host").distinct()
    return join_form_responses(build_form_requests(hosts, names, quests), fetches)
