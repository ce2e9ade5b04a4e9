"""Extract values from HTML.

Link extraction needs no element tree, so ``extract_hrefs`` uses a regex in the JVM. Values that depend on
document structure are selected with ``Element`` and extracted by ``select_html`` in a single Arrow pass::

    story = Element("div", {"class": "story"})
    select_html("body", {"title": Element("h1").text(), "paragraphs": story.child("p").texts()})
"""

import json
import sys
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from clerkwork.functions import html_page
from clerkwork.functions.evaluation import let
from clerkwork.functions.html_page import (
    ATTRIBUTE,
    ATTRIBUTES,
    COMMENT,
    ENTITY_IN_ATTRIBUTE,
    RAW_TEXT_TAGS,
    SCRIPT_TEXT,
    Node,
    Page,
)
from clerkwork.functions.text import ColumnOrName, replace_matches
from clerkwork.functions.xml import decode_numeric_reference

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(html_page)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match every kind of markup so that link-like text inside it is skipped. Group 2 captures an href
# attribute, or the name of a template start or end tag.
_LINK_SCAN_PATTERN = (
    rf"(?is){COMMENT}"
    rf"|<(?:script(?=[\s/>]){ATTRIBUTES}{SCRIPT_TEXT}"
    rf"|({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){ATTRIBUTES}(?:[^<]++|<(?!/\1[\s/>]))*+"
    rf"|(?:a(?=[\s/])(?:[\s/]++|(?!href[\s/=>]){ATTRIBUTE})*+|(?=/?template[\s/>]))(/?{ATTRIBUTE}){ATTRIBUTES}>"
    rf"|/?[a-z][^\s/>]*+{ATTRIBUTES}|[!?/][^>]*+)"
)
# Browsers decode numeric character references 128 to 159 as Windows-1252.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(unescape(f"&#{code};") for code in range(128, 160))


@dataclass(frozen=True)
class Selection:
    """An extractor for one field of a page, together with its Spark data type."""

    read: Callable[[Page], object]
    data_type: DataType = StringType()

    def otherwise(self, fallback: "Selection") -> "Selection":
        """Return a selection that uses ``fallback`` when this value is null or empty."""
        return Selection(
            lambda page: self.read(page) or fallback.read(page), self.data_type
        )


FieldSelectors = Mapping[str, Selection]


@dataclass(frozen=True)
class Element:
    """A selector that matches elements by tag, exact attribute values and, optionally, direct parent."""

    tag: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    parent: "Element | None" = None

    def child(self, tag: str, attributes: Mapping[str, str] | None = None) -> "Element":
        return Element(tag, attributes or {}, self)

    def text(self) -> Selection:
        """Select the first direct text node of any matching element, or null if there is none."""
        return Selection(lambda page: next(iter(self._own_texts(page)), None))

    def texts(self) -> Selection:
        """Select all direct text nodes of the matching elements."""
        return Selection(self._own_texts, ArrayType(StringType()))

    def nested_texts(self) -> Selection:
        """Select all text nodes inside descendant elements of the matching elements."""

        def extract_texts(page: Page) -> list[str]:
            node_texts = (
                (node, enumerate(page.texts[node.start : node.end], node.start))
                for node in self._find(page)
            )
            indices = {
                index
                for node, texts in node_texts
                for index, (_, parent) in texts
                if parent is not node
            }
            return [page.texts[index][0] for index in sorted(indices)]

        return Selection(extract_texts, ArrayType(StringType()))

    def whole_text(self) -> Selection:
        """Select the concatenated text content of the first matching element, or null if none matches."""
        return self._of_first(
            lambda page, node: "".join(
                text for text, _ in page.texts[node.start : node.end]
            )
        )

    def attribute(self, name: str) -> Selection:
        """Select an attribute of the first matching element, or null if it is missing."""
        return self._of_first(lambda page, node: node.attribute(name))

    def _of_first(self, extractor: Callable[[Page, Node], str | None]) -> Selection:
        return Selection(
            lambda page: next(
                (extractor(page, node) for node in self._find(page)), None
            )
        )

    def _own_texts(self, page: Page) -> list[str]:
        matches = set(self._find(page))
        return (
            [text for text, parent in page.texts if parent in matches]
            if matches
            else []
        )

    def _find(self, page: Page):
        return filter(self._matches, page.elements.get(self.tag, ()))

    def _matches(self, node: Node | None) -> bool:
        return (
            node is not None
            and node.tag == self.tag
            and (self.parent is None or self.parent._matches(node.parent))
            and all(
                node.attribute(name) == value for name, value in self.attributes.items()
            )
        )


def meta_content(attribute: str, value: str) -> Selection:
    """Select the ``content`` of the first meta element with the given attribute value."""
    return Element("meta", {attribute: value}).attribute("content")


def select_html(body: ColumnOrName, layout: FieldSelectors) -> Column:
    """Extract the selected fields into a struct, parsing each page once. A null body is treated as empty."""
    return extract_with_udf(
        partial(_extract_page_fields, layout), _build_schema([layout]), body
    )


def select_html_by(
    layout_name: ColumnOrName, body: ColumnOrName, layouts: Mapping[str, FieldSelectors]
) -> Column:
    """Like ``select_html``, but choose each row's layout by ``layout_name``. Fields not in that layout are null."""
    schema = _build_schema(layouts.values())
    return extract_with_udf(
        lambda name, markup: _extract_page_fields(layouts[name], markup),
        schema,
        layout_name,
        body,
    )


def extract_with_udf(
    extractor: Callable[..., Mapping | None], schema: StructType, *inputs: ColumnOrName
) -> Column:
    """Apply ``extractor`` to each row's ``inputs`` in an Arrow UDF and return a struct column."""
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def extract(*batches: pa.Array) -> pa.Array:
        return pa.array(
            list(map(extractor, *(batch.to_pylist() for batch in batches))), arrow_type
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a pushed-down filter and parse pages twice.
    return extract.asNondeterministic()(*inputs)


def extract_hrefs(body: ColumnOrName) -> Column:
    """Return the decoded hrefs of all ``<a>`` elements in document order, or null for a null body.

    An unclosed link is returned once, even though a browser reopens it in subsequent blocks.
    """

    def decode_value(attribute: Column) -> Column:
        unquoted = F.regexp_extract(attribute, r"""(?s)=\s*+(["']?+)(.*)\1\z""", 2)
        return replace_matches(unquoted, ENTITY_IN_ATTRIBUTE, _decode_entity)

    matches = F.array_remove(
        F.regexp_extract_all(body, F.lit(_LINK_SCAN_PATTERN), 2), ""
    )
    return F.transform(let(matches, _filter_template_hrefs), decode_value)


def _filter_template_hrefs(found: Column) -> Column:
    """Filter the matched hrefs and template tags down to the hrefs outside any template element."""

    def is_template_tag(token: Column) -> Column:
        return ~F.left(token, F.lit(1)).isin("h", "H")

    def update_state(state: Column, token: Column) -> Column:
        new_depth = F.greatest(
            state["depth"] + F.when(token.startswith("/"), -1).otherwise(1), F.lit(0)
        )
        return (
            F.when(is_template_tag(token), state.withField("depth", new_depth))
            .when(
                state["depth"] == 0,
                state.withField("hrefs", F.array_append(state["hrefs"], token)),
            )
            .otherwise(state)
        )

    initial = F.expr("struct(0 as depth, cast(array() as array<string>) as hrefs)")
    return F.when(
        F.exists(found, is_template_tag),
        F.aggregate(found, initial, update_state)["hrefs"],
    ).otherwise(found)


def _extract_page_fields(layout: FieldSelectors, markup: str | None) -> dict:
    page = Page(markup or "")
    return {name: selection.read(page) for name, selection in layout.items()}


def _build_schema(layouts: Iterable[FieldSelectors]) -> StructType:
    field_types = {
        name: selection.data_type
        for layout in layouts
        for name, selection in layout.items()
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _decode_entity(entity: Column) -> Column:
    # Spark map lookups are linear scans, so put the most common entity in links first.
    entities = {"&amp;": "&"} | {f"&{name}": text for name, text in html5.items()}
    named = F.try_element_at(
        F.from_json(F.lit(json.dumps(entities)), "map<string, string>"), entity
    )
    numeric = F.translate(decode_numeric_reference(entity), _C1_CONTROLS, _WINDOWS_1252)
    return F.when(entity.startswith("&#"), numeric).otherwise(F.coalesce(named, entity))
