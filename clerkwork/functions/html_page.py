"""Browser-style HTML tree construction, the one step that Spark expressions cannot perform.

Supported: void and raw-text elements, inert templates, implied head and body elements, implied,
unmatched or missing end tags, and formatting that continues into the next paragraph. Not supported:
foster parenting of misplaced table content, and re-parenting blocks under misnested formatting tags.
"""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5

# Element categories from the HTML standard's parsing rules.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title xmp".split()
_RCDATA_TAGS = {"textarea", "title"}
_HEAD_TAGS = set("base link meta noframes noscript script style template title".split())
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr li listing main menu nav ol p pre search section summary table ul""".split()
)
_TABLE_TAGS = set("caption table tbody td tfoot th thead tr".split())
_SCOPE_TAGS = set("body caption head object table td template th".split())
_SPECIAL_TAGS = _BLOCK_TAGS | _TABLE_TAGS | _SCOPE_TAGS | {"button"}
_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - {"address", "div", "p"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SPECIAL_TAGS),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SPECIAL_TAGS),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# These patterns behave the same in Python and Java; the link scanner runs them in the JVM.
COMMENT = r"<!--(?:-?>|.*?--!?>|.*)"
ATTRIBUTE_NAME = r"[^\s/>][^\s/>=]*+"
ATTRIBUTE_VALUE = r""""[^"]*+"?|'[^']*+'?|[^\s>]*+"""
ATTRIBUTE = rf"{ATTRIBUTE_NAME}(?:\s*+=\s*+(?:{ATTRIBUTE_VALUE}))?+"
ATTRIBUTES = rf"(?:[\s/]++|{ATTRIBUTE})*+"
ENTITY_IN_ATTRIBUTE = r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
# Within an HTML comment in a script, '<script>' escapes the next '</script>' unless the comment ends first.
_SCRIPT_END = r"</script[\s/>]"
_INNER_SCRIPT = (
    rf"<script[\s/>](?:[^<-]++|(?!-->|{_SCRIPT_END})[<-])*+(?:{_SCRIPT_END})?+"
)
_SCRIPT_COMMENT = rf"<!(?=--)(?:[^<-]++|{_INNER_SCRIPT}|(?!-->|{_SCRIPT_END})[<-])*+"
SCRIPT_TEXT = rf"(?:[^<]++|{_SCRIPT_COMMENT}|(?!{_SCRIPT_END})<)*+"

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_TOKEN = re.compile(
    rf"([^<]++|<(?![a-z/!?]))"
    rf"|<((script)|{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>])({ATTRIBUTES})>"
    rf"((?(3){SCRIPT_TEXT}|(?:[^<]++|<(?!/\2[\s/>]))*+))"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>"
    rf"|{COMMENT}|<[!?/][^>]*+>?|.+",
    _FLAGS,
)
_NAME_AND_VALUE = re.compile(
    rf"({ATTRIBUTE_NAME})(?:\s*+=\s*+({ATTRIBUTE_VALUE}))?", _FLAGS
)


class Node:
    """An HTML element whose descendant text nodes are ``page.texts[start:end]``."""

    __slots__ = ("tag", "markup", "parent", "start", "end")

    def __init__(self, tag: str, markup: str, parent: "Node | None", start: int):
        self.tag = tag
        self.markup = markup
        self.parent = parent
        self.start = start
        self.end = None

    def attribute(self, wanted: str) -> str | None:
        """Return the decoded value of the first attribute named ``wanted`` (given in lowercase), or None."""
        for name, value in _NAME_AND_VALUE.findall(self.markup):
            if name.lower() == wanted:
                value = value[1:-1] if value.startswith(('"', "'")) else value
                return (
                    re.sub(ENTITY_IN_ATTRIBUTE, _decode_in_attribute, value)
                    if "&" in value
                    else value
                )
        return None


class Page:
    """A parsed page with ``elements`` indexed by tag and ``texts`` as (text, parent) pairs, in document order."""

    def __init__(self, markup: str):
        self.elements: defaultdict[str, list[Node]] = defaultdict(list)
        self.texts: list[tuple[str, Node]] = []
        self._current: Node | None = None
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._interrupted: dict[str, str] = {}
        self._text_continues = False
        self._open("html", "")
        self._open("head", "")
        tokens = _TOKEN.findall(
            markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        )
        template_depth = 0
        for (
            text,
            raw_tag,
            _,
            raw_markup,
            raw_text,
            closing_slash,
            tag,
            tag_markup,
        ) in tokens:
            if tag.lower() == "template":
                template_depth = max(template_depth + (-1 if closing_slash else 1), 0)
                self._text_continues = False
            elif template_depth:
                continue
            elif text:
                self._flow_text(unescape(text) if "&" in text else text)
            elif closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), tag_markup)
            elif raw_tag:
                self._start_tag(raw_tag.lower(), raw_markup)
                self._add_text(
                    unescape(raw_text) if raw_tag.lower() in _RCDATA_TAGS else raw_text
                )
            else:
                self._text_continues = False

    def _start_tag(self, tag: str, markup: str) -> None:
        if tag in ("html", "head"):
            return
        if tag not in _HEAD_TAGS and not self._open_tags["body"]:
            self._enter_body(markup if tag == "body" else "")
        if tag == "body":
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
            self._interrupted.pop(tag, None)
        if tag in _BLOCK_TAGS:
            if self._open_tags["p"]:
                self._close({"p"}, _SCOPE_TAGS)
            if tag in _HEADING_TAGS and self._current.tag in _HEADING_TAGS:
                self._pop()
        elif self._interrupted and tag not in _HEAD_TAGS and tag not in _TABLE_TAGS:
            self._resume_formatting()
        self._open(tag, markup)
        if tag in VOID_TAGS or (
            markup.endswith("/") and (self._open_tags["svg"] or self._open_tags["math"])
        ):
            self._pop()

    def _end_tag(self, tag: str) -> None:
        if (
            tag in ("html", "head", "body")
            or self._interrupted.pop(tag, None) is not None
        ):
            return
        if tag == self._current.tag:
            self._pop()
            return
        boundary_tags = (
            {"table"}
            if tag in _TABLE_TAGS
            else _SCOPE_TAGS if tag in _SPECIAL_TAGS else _SPECIAL_TAGS
        )
        if not self._close(
            _HEADING_TAGS if tag in _HEADING_TAGS else {tag}, boundary_tags
        ) and tag in ("p", "br"):
            self._open(tag, "")
            self._pop()

    def _flow_text(self, text: str) -> None:
        if self._current.tag == "head":
            if not (text := text.lstrip(" \t\n\f")):
                return
            self._enter_body("")
        elif self._current.tag == "pre" and self._current.start == len(self.texts):
            text = text.removeprefix("\n")
        if self._interrupted:
            self._resume_formatting()
        self._add_text(text)

    def _add_text(self, text: str) -> None:
        if text:
            self.texts.append(
                (
                    self.texts.pop()[0] + text if self._text_continues else text,
                    self._current,
                )
            )
            self._text_continues = True

    def _enter_body(self, markup: str) -> None:
        self._close({"head"}, set())
        self._open("body", markup)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            self._open(*self._interrupted.popitem())

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a scope boundary comes first."""
        node = self._current if any(self._open_tags[tag] for tag in tags) else None
        while node and node.tag not in tags:
            node = None if node.tag in boundary_tags else node.parent
        while node and (closed_node := self._pop()) is not node:
            if closed_node.tag in _FORMATTING_TAGS and node.tag not in _TABLE_TAGS:
                self._interrupted[closed_node.tag] = closed_node.markup
        return node is not None

    def _open(self, tag: str, markup: str) -> None:
        self._current = Node(tag, markup, self._current, len(self.texts))
        self.elements[tag].append(self._current)
        self._open_tags[tag] += 1
        self._text_continues = False

    def _pop(self) -> Node:
        node, self._current = self._current, self._current.parent
        node.end = len(self.texts)
        self._open_tags[node.tag] -= 1
        self._text_continues = False
        return node


def _decode_in_attribute(match: re.Match) -> str:
    entity = match.group()
    return unescape(entity) if entity[1] == "#" else html5.get(entity[1:], entity)
