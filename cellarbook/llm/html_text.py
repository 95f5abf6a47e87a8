"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags that authors leave out, and
rendered: hidden parts vanish, blocks start new lines, list items get their
marks, and the cells of a table stand in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import text_function

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object datalist".split())
# Drawings and formulas have tags of their own; some only describe or define something.
_UNSEEN = "desc metadata defs symbol clippath mask marker pattern annotation annotation-xml mphantom"
DRAWING_TAGS = dict.fromkeys(_UNSEEN.split(), "template") | {t: f"drawn-{t}" for t in "g text mtd mfrac".split()}
# Their content is text up to their end tag, whatever it looks like.
RAW = set("script style textarea title iframe noscript xmp".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
# An open head ends before anything else.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Drawings show text in text elements only.
DRAWN = {"svg", "drawn-g"}
# Fields of forms whose text stands on lines of its own.
FIELDS = {"select", "optgroup", "option", "textarea"}
# Neighbours of these stand apart on their line.
APART = set("td th drawn-text drawn-mtd".split())
BLOCKS = PARAGRAPHS | set(
    "address article aside body dd details dialog div dt fieldset figcaption footer form header html hr legend li main"
    " nav section summary tr caption center".split()
)
# An opening tag ends these open elements, unless one of the second set lies between.
_ROWS, _LISTS = {"table"}, {"ul", "ol", "table"}
ENDS = {
    "li": ({"li"}, _LISTS),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "tr": ({"tr", "td", "th", "caption"}, _ROWS),
    "td": ({"td", "th"}, _ROWS),
    "th": ({"td", "th"}, _ROWS),
    "tbody": ({"thead", "tbody", "caption"}, _ROWS),
    "tfoot": ({"thead", "tbody", "caption"}, _ROWS),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
} | {
    tag: ({"p", "svg", "math"}, {"td", "th", "li", "div", "table", "button", "foreignobject", "template"})
    for tag in BLOCKS - {"li", "dt", "dd", "tr", "body", "html"}
}
# An end tag does not reach out of the cell or table that it stands in.
TABLE_PARTS = set("table thead tbody tfoot tr td th".split())
# Only these may stand in a table outside its cells; what else is found there is loose.
TABLE_FRAME = set("table thead tbody tfoot tr colgroup".split())
IN_FRAME = (TABLE_FRAME - {"table"}) | set("td th caption col script style template".split())
MAX_DEPTH = 150  # deeper elements join their parent, as in browsers
# Columns with cells beyond this width are padded unless that would give a table more blanks than so many times its text.
MAX_COLUMN, MAX_BLANKS = 60, 50
# Fields that show no text of their own; the others show their value.
SILENT_FIELDS = set("hidden checkbox radio password file color range image".split())

_NAME = r"<(/?)([a-zA-Z][^\s/>]*)"
_TAG = re.compile(_NAME + r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(_NAME + r"([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    loose: Element | None = None  # of a table or row: the block before the table for what is loose in it
    unseen: bool = False  # takes up room, but its own text does not show

    @property
    def visible(self) -> bool:
        a = self.attributes
        closed = self.tag == "dialog" and "open" not in a
        return self.tag not in HIDDEN and not closed and "hidden" not in a and not _NO_DISPLAY.search(a.get("style", ""))

    def number(self, name: str, default: int, low: int, high: int) -> int:
        """A whole-number attribute within bounds."""
        found = _NUMBER.match(self.attributes.get(name, ""))
        return min(max(int(found[1]), low), high) if found else default


def _tokens(page: str) -> Iterator[tuple]:
    """("text", text), ("open", tag, attributes, whether it is empty) and ("close", tag) in page order."""
    at, tag_form, lower = 0, _TAG, None
    drawings = 0  # open drawings and formulas; only there "/>" ends an element
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            break
        if start > at:
            yield "text", html.unescape(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
        elif page[start + 1 : start + 2] in ("!", "?"):
            end = page.find(">", start)
            at = len(page) if end < 0 else end + 1
        elif not page[start + 1 : start + 3].lstrip("/")[:1].isalpha():
            yield "text", "<"
            at = start + 1
        else:
            found = tag_form.match(page, start)
            if not found and tag_form is _TAG:
                # A quote is never closed: from here on quotes do not shield ">".
                tag_form = _PLAIN_TAG
                found = tag_form.match(page, start)
            if not found:
                return
            closing, tag, rest = found[1], found[2].lower(), found[3]
            at = found.end()
            drawing = tag in ("svg", "math")
            if drawings:
                tag = DRAWING_TAGS.get(tag, tag)
            if closing:
                drawings -= drawing and drawings > 0
                yield "close", tag
                continue
            values = {k.lower(): html.unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(rest)}
            empty = tag in VOID or ((drawing or drawings > 0) and rest.endswith("/"))
            drawings += drawing and not empty
            yield "open", tag, values, empty
            if tag in RAW and not empty:
                lower = page.lower() if lower is None else lower
                end = lower.find(f"</{tag}", at) if len(lower) == len(page) else page.find(f"</{tag}", at)
                end = len(page) if end < 0 else end
                yield "text", html.unescape(page[at:end]) if tag == "textarea" else page[at:end]
                at = end
    if at < len(page):
        yield "text", html.unescape(page[at:])


def _before_table(path: list[Element]) -> Element:
    """Where loose content of the innermost table goes: a block right before that table."""
    at = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == "table"), 0)
    if not at:
        return path[-1]
    frame = path[-1]
    if not frame.loose:
        frame.loose = Element("div")
        path[at - 1].children.insert(-1, frame.loose)  # an open table is the last child
    return frame.loose


def parse(page: str) -> Element:
    """The page's tree; elements without an end tag end where their kind must."""
    root = Element("html")
    path = [root]
    # Open tags of a hidden element that is too deep for the tree, and its own tag.
    buried: Counter[str] = Counter()
    hidden = ""
    for kind, *token in _tokens(page):
        if buried:
            if kind == "open":
                buried[token[0]] += not token[2]
            elif kind == "close" and buried[token[0]]:
                buried[token[0]] -= 1
                if not buried[hidden]:
                    buried.clear()
            elif kind == "close" and any(e.tag == token[0] for e in path):
                buried.clear()
            if buried or kind != "close" or token[0] == hidden:
                continue
        if kind == "text":
            parent = path[-1]
            if parent.tag == "head" and token[0].strip(" \t\n\r\f"):
                path.pop()
                parent = path[-1]
            elif parent.tag in TABLE_FRAME and token[0].strip(" \t\n\r\f"):
                parent = _before_table(path)
            if not parent.unseen:
                parent.children.append(token[0])
        elif kind == "close":
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == token[0]), 0)
            walls = _ROWS if token[0] in TABLE_PARTS else TABLE_PARTS
            if depth and not any(e.tag in walls for e in path[depth + 1 :]):
                del path[depth:]
        else:
            tag, attributes, empty = token
            if path[-1].tag == "head" and tag not in IN_HEAD:
                path.pop()
            ended, walls = ENDS.get(tag, ((), ()))
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag in walls:
                    break
                if path[i].tag in ended:
                    del path[i:]
            if tag in TABLE_PARTS and tag != "table":
                # A row or cell ends what is loose before it.
                part = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag in TABLE_PARTS), 0)
                if part and path[part].tag in TABLE_FRAME:
                    del path[part + 1 :]
            elif tag == "table" and path[-1].tag in TABLE_FRAME:
                # A table directly in a table follows it.
                del path[next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == "table"), len(path)) :]
            seen = _VISIBILITY.search(attributes.get("style", ""))
            element = Element(tag, attributes, unseen=seen[1].lower() != "visible" if seen else path[-1].unseen)
            if path[-1].tag in TABLE_FRAME and tag not in IN_FRAME:
                _before_table(path).children.append(element)
            else:
                path[-1].children.append(element)
                path[-1].loose = None  # what is loose after this element starts a new line
            if not empty and len(path) < MAX_DEPTH:
                path.append(element)
            elif not empty and (element.unseen or not element.visible):
                buried[tag], hidden = 1, tag
    return root


class Page:
    """Lines of text as they are laid out."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        self.line.append(text)

    def end_line(self, gap: bool = False) -> None:
        """Finish the current line; ``gap`` asks for an empty line before the next text."""
        line = _BLANKS.sub(" ", "".join(self.line)).strip(" ")
        self.line = []
        if line:
            self.put([line])
        self.gap = self.gap or gap

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def render(self, element: Element) -> None:
        tag = element.tag
        if not element.visible:
            return
        if tag == "br":
            return self.end_line()
        if tag == "img" or tag == "input":
            return None if element.unseen else self.text(_shown(element))
        if tag == "drawn-mfrac":
            return self.fraction(element)
        if tag in ("optgroup", "option") and "label" in element.attributes:
            self.end_line()
            self.text(element.attributes["label"])
            if tag == "option":
                return self.end_line()
        block, spaced = tag in BLOCKS or tag in FIELDS, tag in PARAGRAPHS
        if block:
            self.end_line(gap=spaced)
        if tag == "table":
            self.put(_table(element))
        elif tag in ("ul", "ol"):
            self.put(_list(element))
        elif tag == "pre":
            self.put(_plain(element).strip("\n").split("\n"))
        elif tag == "textarea":
            if typed := _plain(element).strip("\n"):
                self.put(typed.split("\n"))
        else:
            self.children(element)
        if block:
            self.end_line(gap=spaced)
        elif tag in APART:
            self.text(" ")

    def children(self, element: Element) -> None:
        folded = element.tag == "details" and "open" not in element.attributes
        for child in _summary(element) if folded else element.children:
            if not isinstance(child, str):
                self.render(child)
            elif element.tag not in DRAWN:
                self.text(child)

    def fraction(self, element: Element) -> None:
        """The parts of a fraction, with a stroke for its bar."""
        for i, child in enumerate(c for c in element.children if isinstance(c, Element)):
            self.text("/" if i else "")
            self.render(child)


def _summary(details: Element) -> list[Element]:
    """All that folded details show: their first summary."""
    return [c for c in details.children if isinstance(c, Element) and c.tag == "summary"][:1]


def _shown(element: Element) -> str:
    """Text that an image or a field of a form shows."""
    a = element.attributes
    if element.tag == "img" or a.get("type", "").lower() == "image":
        return a.get("alt", "")
    return "" if a.get("type", "").lower() in SILENT_FIELDS else f" {a.get('value', '')} "


def _lines(element: Element) -> list[str]:
    page = Page()
    page.children(element)
    page.end_line()
    return page.lines


def _plain(element: Element) -> str:
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.visible:
            parts.append("\n" if child.tag == "br" else _plain(child))
    return "".join(parts)


def _list(element: Element) -> list[str]:
    """Items with their marks; further lines of an item are indented under its text."""
    lines, number = [], element.number("start", 1, -(10**9), 10**9) - 1
    for child in element.children:
        if isinstance(child, str):
            lines += [child.strip()] if child.strip() else []
            continue
        if not child.visible:
            continue
        if child.tag != "li":
            page = Page()
            page.render(child)
            page.end_line()
            lines += page.lines
            continue
        number = child.number("value", number + 1, -(10**9), 10**9)
        mark = f"{number}. " if element.tag == "ol" else "- "
        item = [line for line in _lines(child) if line]
        lines += [(" " * len(mark) if i else mark) + line for i, line in enumerate(item)]
    return lines


def _rows(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and child.visible:
            if child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child


def _placed(row: Element, taken: dict[int, int]) -> list[tuple[int, int, str]]:
    """(column, columns spanned, text) of a row's cells; ``taken`` has the columns that cells above reach down into."""
    cells, column = [], 0
    reaching = {c: n - 1 for c, n in taken.items() if n > 1}
    for cell in (c for c in row.children if isinstance(c, Element) and c.visible):
        while column in taken:
            column += 1
        span = cell.number("colspan", 1, 1, 1000)
        cells.append((column, span, " ".join(line.strip() for line in _lines(cell) if line)))
        if (rows := cell.number("rowspan", 1, 0, 65534)) != 1:
            reaching |= dict.fromkeys(range(column, column + span), (rows or 65535) - 1)
        column += span
    taken.clear()
    taken |= reaching
    return cells


def _table(element: Element) -> list[str]:
    """One line per row, its cells padded to their column's place; other content keeps its own lines."""
    rows: list[list[tuple[int, int, str]] | str] = []
    taken: dict[int, int] = {}
    for row in _rows(element):
        rows += [_placed(row, taken)] if row.tag == "tr" else _lines(row)
    cells = [cell for row in rows if isinstance(row, list) for cell in row]
    columns = max((column + span for column, span, _ in cells), default=0)

    def starts(most: float) -> list[int]:
        """Where each column starts, when cells of more than ``most`` characters do not widen theirs."""
        widths = [0] * columns
        for column, span, text in sorted(cells, key=lambda cell: cell[1]):
            if text and len(text) <= most:
                room = sum(widths[column : column + span]) + 2 * (span - 1)
                widths[column + span - 1] += max(0, len(text) - room)
        return [0, *accumulate(w + 2 for w in widths)]

    places = starts(float("inf"))
    if places[-1] > MAX_COLUMN and places[-1] * len(rows) > MAX_BLANKS * sum(len(text) for *_, text in cells):
        places = starts(MAX_COLUMN)
    lines = []
    for row in rows:
        if isinstance(row, list):
            line = ""
            for column, _, text in row:
                if text:
                    line = (line and line + "  ").ljust(places[column]) + text
            row = line
        lines.append(row)
    return [line for line in lines if line]


def page_text(page: str | None) -> str:
    """The visible text of a page; empty for a null or empty one."""
    layout = Page()
    layout.render(parse(page or ""))
    layout.end_line()
    return "\n".join(layout.lines)


def _kernel(pages: Iterable[str | None]) -> Iterator[str]:
    return map(page_text, pages)


def with_page_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` plus the visible text of each; a column already named ``out`` is replaced."""
    return pages.withColumn(out, text_function(pages, _kernel, "string")(F.col(html_col)))
