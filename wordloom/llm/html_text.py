"""The visible text of web pages, laid out as a browser would show it.

A page is read as a tree: end tags that HTML allows to leave out are added, and
elements that aren't shown are skipped with all they hold. Blocks start on their own
lines, paragraphs and headings are set off by an empty line, list items are marked
and indented, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACE = " \t\n\r\f"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup.
RAW = frozenset("script style iframe noembed noframes title textarea xmp".split())
HIDDEN = frozenset("head script style title template noscript iframe noembed noframes datalist object audio video canvas".split())
# Drawings and formulas: their labels are shown, these parts aren't.
EMBEDDED = frozenset(["svg", "math"])
UNSEEN_PARTS = frozenset("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
# Blocks with an empty line around them, and other blocks.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog dir div dt fieldset figcaption footer form header "
    "html legend li main menu nav optgroup option search section summary tbody td tfoot th thead tr".split()
)
# What a start tag ends if it is open, and the elements that it doesn't look beyond.
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["td", "th", "tr"])
_SECTIONS = _ROWS | {"thead", "tbody", "tfoot", "caption", "colgroup"}
ENDED_BY = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "dir", "table"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "option": (frozenset(["option"]), frozenset(["select", "optgroup"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "td": (_CELLS, frozenset(["tr", "table"])),
    "th": (_CELLS, frozenset(["tr", "table"])),
    "tr": (_ROWS | {"caption", "colgroup"}, frozenset(["table"])),
    "thead": (_SECTIONS, frozenset(["table"])),
    "tbody": (_SECTIONS, frozenset(["table"])),
    "tfoot": (_SECTIONS, frozenset(["table"])),
    "body": (frozenset(["head"]), frozenset()),
}
_ENDS_PARAGRAPH = BLOCKS - {"option", "optgroup", "body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
_PARAGRAPH = (frozenset(["p"]), frozenset(["td", "th", "table", "button", "caption"]))
# Wider columns are not padded.
ALIGNED_WIDTH = 60


@dataclass
class _Flow:
    """Text under construction: of the page, or of one table cell."""

    pieces: list[str] = field(default_factory=list)
    lines: int = 0  # line breaks due before the next text
    space: bool = False
    indent: str = ""
    marker: str = ""

    def gap(self, lines: int) -> None:
        self.lines, self.space = max(self.lines, lines), False

    def _begin(self) -> None:
        if self.lines or not self.pieces:
            indent = self.indent.removesuffix(" " * len(self.marker)) + self.marker if self.marker else self.indent
            self.pieces.append(("\n" * self.lines if self.pieces else "") + indent)
        elif self.space:
            self.pieces.append(" ")
        self.lines, self.space, self.marker = 0, False, ""

    def text(self, text: str) -> None:
        words = text.translate(_TO_SPACE).split(" ")
        shown = " ".join(filter(None, words))
        self.space |= not words[0] and not self.lines
        if shown:
            self._begin()
            self.pieces.append(shown)
            self.space = not words[-1]

    def preformatted(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.lines += 1
            if line:
                self._begin()
                self.pieces.append(line)


_TO_SPACE = str.maketrans(dict.fromkeys(_SPACE, " "))


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns; a row takes as many lines as its longest cell."""
    if any("\n" in cell for row in rows for cell in row):
        rows = [list(line) for row in rows for line in zip_longest(*(cell.split("\n") for cell in row), fillvalue="")]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], len(cell))
    widths = [w if w <= ALIGNED_WIDTH else 0 for w in widths]
    return "\n".join("  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() for row in rows if any(row))


def _hides(tag: str, attributes: str) -> bool:
    if tag in HIDDEN or tag == "dialog" and not re.search(r"\bopen\b", attributes):
        return True
    if "hidden" not in attributes.lower() and "style" not in attributes.lower():
        return False
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    return "hidden" in found or bool(_HIDING_STYLE.search(found.get("style", "")))


class _Renderer:
    """Follows the tree of a page and lays out the text of its visible elements."""

    def __init__(self) -> None:
        self.flows = [_Flow()]
        self.open: list[tuple[str, Callable[[], None] | None]] = []  # tag, what its end does to the layout
        self.tags: Counter[str] = Counter()  # of the open elements
        self.hidden_from: int | None = None  # depth of the outermost hidden element
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []  # number of the last item; None for lists with dots
        self.preformatted = 0

    def text(self, text: str) -> None:
        if self.hidden_from is None:
            text = unescape(text) if "&" in text else text
            (self.flows[-1].preformatted if self.preformatted else self.flows[-1].text)(text)

    def close(self, depth: int) -> None:
        """End all elements from ``depth`` on, the innermost first."""
        while len(self.open) > depth:
            tag, finish = self.open.pop()
            self.tags[tag] -= 1
            if finish:
                finish()
        if self.hidden_from is not None and depth <= self.hidden_from:
            self.hidden_from = None

    def _innermost(self, tags: frozenset[str], within: frozenset[str]) -> int | None:
        if any(self.tags[tag] for tag in tags):
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in tags:
                    return depth
                if self.open[depth][0] in within:
                    return None
        return None

    def end(self, tag: str) -> None:
        depth = self._innermost(frozenset([tag]), frozenset() if tag in _SECTIONS | {"table"} else _CELLS)
        if depth is not None:
            self.close(depth)

    def start(self, tag: str, attributes: str) -> bool:
        """Begin an element; returns whether it can have content."""
        embedded = any(self.tags[x] for x in EMBEDDED)
        empty = tag in VOID or (embedded or tag in EMBEDDED) and attributes.endswith("/")
        for rule in (ENDED_BY.get(tag), _PARAGRAPH if tag in _ENDS_PARAGRAPH else None):
            while rule and (depth := self._innermost(*rule)) is not None:
                self.close(depth)
        if self.hidden_from is None and not empty and (_hides(tag, attributes) or embedded and tag in UNSEEN_PARTS):
            self.hidden_from = len(self.open)
        finish = self._enter(tag) if self.hidden_from is None else None
        if not empty:
            self.open.append((tag, finish))
            self.tags[tag] += 1
        return not empty

    def _enter(self, tag: str) -> Callable[[], None] | None:
        """Lay out the start of a visible element; returns what its end does."""
        flow = self.flows[-1]
        if tag == "br":
            flow.lines, flow.space = flow.lines + 1, False
        if tag == "text":
            # A label of a drawing stands apart from the others.
            flow.space = True
            return lambda: setattr(flow, "space", True)
        if tag in _CELLS and self.tables:
            self.flows.append(_Flow())
            return self._end_cell
        if tag not in BLOCKS:
            return None
        lines = 2 if tag in SPACED and not self.lists else 1
        flow.gap(lines)
        if tag in ("ul", "ol", "menu", "dir"):
            self.lists.append(0 if tag == "ol" else None)
            return lambda: (self.lists.pop(), flow.gap(lines))
        if tag == "li":
            marker = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                marker = f"{self.lists[-1]}. "
            outer, flow.marker = flow.indent, marker
            flow.indent += " " * len(marker)

            def end_item() -> None:
                flow.indent, flow.marker = outer, ""
                flow.gap(1)

            return end_item
        if tag == "pre":
            self.preformatted += 1

            def end_preformatted() -> None:
                self.preformatted -= 1
                flow.gap(lines)

            return end_preformatted
        if tag == "table":
            self.tables.append([])
            return lambda: (flow.preformatted(_aligned(self.tables.pop())), flow.gap(lines))
        if tag == "tr" and self.tables:
            self.tables[-1].append([])
        return lambda: flow.gap(lines)

    def _end_cell(self) -> None:
        rows = self.tables[-1]
        if not rows:
            rows.append([])
        rows[-1].append("".join(self.flows.pop().pieces))


def visible_text(page: str) -> str:
    """The text that a reader of the page sees."""
    renderer, at = _Renderer(), 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            renderer.text(page[at : found.start()])
        at = found.end()
        if (tag := found["tag"]) is None:
            continue
        tag = tag.lower()
        if found["end"]:
            renderer.end(tag)
            continue
        if renderer.start(tag, found["attributes"]) and tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(page, at)
            renderer.text(page[at : close.start() if close else len(page)])
            at = close.start() if close else len(page)
    renderer.text(page[at:])
    renderer.close(0)
    return "".join(renderer.flows[0].pieces)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``; NULL or a page without visible text gives the empty text."""
    others = [c for c in pages.columns if c not in ("html", "text")]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(html.as_py() or "") for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])

    schema = pages.select(*others).schema.add("text", "string")
    return pages.select(*others, F.col("html").cast("string")).mapInArrow(render, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page of table ``pages``."""
    return extract_text(read_table(spark, root, "pages"))
