"""Pagination and item number gap detection for large lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.ordering import with_row_number
from clerkwork.operators.sequences import find_first_gap
from clerkwork.sources.tables import read_table

PAGE_SIZE = 500
_ITEM_ORDER = ["item_no", "object_id"]


def get_list_items(objects: DataFrame) -> DataFrame:
    """Return list items, including folders, with a non-null ``list_id`` and ``item_no``."""
    return objects.filter(
        "kind = 'ListItem' and list_id is not null and item_no is not null"
    )


def paginate_items(objects: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each list in item order and return each page's item number range and counts."""
    items = get_list_items(objects).select("list_id", *_ITEM_ORDER, "has_unique")
    pages = (
        with_row_number(items, ["list_id"], _ITEM_ORDER, "place")
        .groupBy(
            "list_id", F.ceil(F.col("place") / page_size).cast("int").alias("page_no")
        )
        .agg(
            F.min("item_no").alias("first_item_no"),
            F.max("item_no").alias("last_item_no"),
            F.count("*").alias("item_count"),
            F.count_if("has_unique").alias("unique_count"),
            F.max("place").alias("items_so_far"),
        )
    )
    pages_with_totals = lookup_join(
        pages, items.groupBy("list_id").count(), ["list_id"], "inner", like=items
    )
    return pages_with_totals.withColumn(
        "has_more", F.expr("items_so_far < count")
    ).drop("items_so_far", "count")


def get_page_after(
    objects: DataFrame,
    list_id: int,
    cursor: tuple[int, int] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a page of list items by keyset pagination. ``cursor`` is the previous page's last (item_no, object_id)."""
    items = get_list_items(objects).filter(F.col("list_id") == list_id)
    if cursor is not None:
        item_no, object_id = (F.col(name) for name in _ITEM_ORDER)
        items = items.filter(
            (item_no > cursor[0]) | ((item_no == cursor[0]) & (object_id > cursor[1]))
        )
    return items.orderBy(*_ITEM_ORDER).limit(page_size)


@job
def list_item_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate every list so that large lists can be processed and resumed page by page."""
    return paginate_items(read_table(spark, data_dir, "site_objects"), page_size)


@job
def item_number_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first gap in each list's otherwise evenly spaced item numbers."""
    numbered_items = read_table(spark, data_dir, "site_objects").filter(
        "list_id is not null and item_no is not null"
    )
    return find_first_gap(numbered_items, "list_id", "item_no", tiebreak="object_id")
