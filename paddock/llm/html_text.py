"""Readable text of web pages, laid out like the page.

A small tree builder closes what HTML lets authors leave open. The renderer then walks the tree and
writes all visible text: blocks on lines of their own, list items with their marks, and table cells
aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from html.parser import HTMLParser
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "svg",
          "datalist"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details",
         "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1",
         "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main",
         "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary", "table", "ul"}
#: Blocks with an empty line before and after them.
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre",
          "table", "ul"}
#: A start tag ends an open element of these kinds, searched up to the given limits.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    **{x: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
    **{x: ({"p"}, {"table", "td", "th", "button"}) for x in BLOCK - {"li", "dt", "dd", "option"}},
    "body": ({"head"}, set()),
}
#: What may stand in a head; other tags and text end it.
IN_HEAD = {"head", "base", "link", "meta", "noscript", "script", "style", "template", "title"}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")


class _Node:
    __slots__ = ("attrs", "children", "hidden", "rows", "tag")

    def __init__(self, tag: str, hidden: bool = False, attrs: dict | None = None) -> None:
        self.tag, self.hidden, self.attrs = tag, hidden, attrs or {}
        self.rows = tag == "tr"  # whether it is or holds a row of the table around it
        self.children: list[_Node | str] = []

    def number(self, name: str) -> int:
        """A whole number among the attributes; 1 if there is none or it is very long."""
        value = self.attrs.get(name) or ""
        return int(value) if value.isdecimal() and len(value) < 10 else 1


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Node("html")]
        self.places: dict[str, list[int]] = defaultdict(list)  # where a tag is open, by tag

    def _last(self, tags: Iterable[str]) -> int:
        return max((self.places[x][-1] for x in tags if self.places[x]), default=0)

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        ends, limits = IMPLIED.get(tag, ((), ()))
        place = self._last(ends)
        if place > self._last(limits):
            self._close(place)
        found = dict(attrs)
        hidden = (tag in HIDDEN or "hidden" in found or found.get("aria-hidden") == "true"
                  or bool(_INVISIBLE.search(found.get("style") or "")))
        node = _Node(tag, hidden, found)
        self.open[-1].children.append(node)
        if tag == "tr":
            for x in reversed(self.open):
                if x.rows or x.tag in ("table", "caption"):
                    break
                x.rows = True
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash closes void elements only

    def handle_endtag(self, tag: str) -> None:
        place = self._last([tag])
        if place and (tag in ("tr", "table", "tbody") or place >= self._last(("td", "th"))):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _BLANKS.sub("", data):
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


class _Page:
    """Lines of output; blank runs are collapsed except in preformatted text."""

    def __init__(self) -> None:
        self.lines, self.now = [], []  # whole lines, and the parts of the one being written

    def text(self, data: str, plain: bool) -> None:
        if plain:
            *full, data = data.split("\n")
            for line in full:
                self.now.append(line.rstrip("\r"))
                self.break_line()
        else:
            data = _BLANKS.sub(" ", data)
            data = data.lstrip(" ") if not self.now or self.now[-1].endswith(" ") else data
        if data:
            self.now.append(data)

    def break_line(self) -> None:
        self.lines.append("".join(self.now))
        self.now = []

    def end_line(self, spaced: bool = False) -> None:
        if line := "".join(self.now).rstrip():
            self.lines.append(line)
        self.now = []
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")


#: A step of rendering: it yields the steps inside it and is sent what they return.
_Step = Generator["_Step", Any, Any]


def _finished(step: _Step) -> Any:
    """What a step returns. Open steps are kept in a list, so elements may be nested to any depth."""
    steps, value = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(value))
            value = None
        except StopIteration as end:
            steps.pop()
            value = end.value
    return value


def _rows(node: _Node) -> list[list[_Node]]:
    """The cells of a table's visible rows; nested tables belong to their cell."""
    rows, pending = [], [x for x in reversed(node.children) if isinstance(x, _Node)]
    while pending:
        x = pending.pop()
        if x.hidden or x.tag in ("table", "caption"):
            continue
        if x.tag == "tr":
            rows.append([c for c in x.children if isinstance(c, _Node) and not c.hidden])
        else:
            pending += [c for c in reversed(x.children) if isinstance(c, _Node)]
    return [row for row in rows if row]


def _strays(node: _Node) -> Iterator[_Node | str]:
    """Captions, and what stands in a table or its parts but in no cell."""
    pending = [(x, False) for x in reversed(node.children)]
    while pending:
        x, in_row = pending.pop()
        if isinstance(x, str):
            yield x
        elif x.hidden or in_row or x.tag in ("colgroup", "col"):
            continue
        elif x.tag in ("thead", "tbody", "tfoot") or x.rows:
            pending += [(c, x.tag == "tr") for c in reversed(x.children)]
        else:
            yield x


def _table(node: _Node, page: _Page) -> _Step:
    yield _inside(_strays(node), page, False)
    page.end_line()
    rows = []  # of each cell: first column, the column after its last one, lines
    for row in _rows(node):
        rows.append([])
        column = 0
        for cell in row:
            after = column + min(max(cell.number("colspan"), 1), 1000)
            rows[-1].append((column, after, (yield _lines(cell)) or [""]))
            column = after
    # Only columns that some cell starts in take room.
    columns = sorted({column for row in rows for column, _, _ in row})
    place = {column: k for k, column in enumerate(columns)}
    width = [0] * len(columns)
    for row in rows:
        for column, after, lines in row if len(row) > 1 else ():
            if after == column + 1:
                width[place[column]] = max(width[place[column]], *map(len, lines))
    room = lambda column, after: "  ".join(
        " " * width[k] for k in range(place[column], bisect_left(columns, after)))
    for row in rows:
        for column, after, lines in row[:-1]:
            lacks = max(map(len, lines)) - len(room(column, after))
            width[bisect_left(columns, after) - 1] += max(lacks, 0)
    for row in rows:
        sized = [(lines, len(room(column, after))) for column, after, lines in row]
        for k in range(max(len(lines) for lines, _ in sized)):
            page.lines.append("  ".join((lines[k] if k < len(lines) else "").ljust(size)
                                        for lines, size in sized).rstrip())


def _lines(node: _Node) -> _Step:
    """What is inside a node, as lines of their own."""
    page = _Page()
    yield _inside(node.children, page, node.tag == "pre")
    page.end_line()
    while page.lines and not page.lines[-1]:
        page.lines.pop()
    return page.lines


def _inside(children: Iterable[_Node | str], page: _Page, plain: bool) -> _Step:
    for x in children:
        if isinstance(x, str):
            page.text(x, plain)
        elif not x.hidden:
            yield _element(x, page, plain)


def _element(node: _Node, page: _Page, plain: bool) -> _Step:
    if node.tag == "br":
        page.lines.append("".join(page.now).rstrip())
        page.now = []
        return
    block, spaced = node.tag in BLOCK, node.tag in SPACED
    if block:
        page.end_line(spaced)
    if node.tag == "table":
        yield _table(node, page)
    elif node.tag in ("ul", "ol", "menu"):
        count = node.number("start")
        for x in node.children:
            if isinstance(x, _Node) and x.tag == "li" and not x.hidden:
                mark = f"{count}. " if node.tag == "ol" else "- "
                count += 1
                for k, line in enumerate((yield _lines(x))):
                    page.lines.append((" " * len(mark) if k else mark) + line if line else line)
            else:
                yield _inside([x], page, plain)
    else:
        yield _inside(node.children, page, plain or node.tag in ("pre", "textarea"))
    if block:
        page.end_line(spaced)


def page_text(html: str | None) -> str:
    """The visible text of a page; an empty text for a null, empty or wholly hidden page."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(_finished(_lines(builder.open[0]))).strip("\n")


def with_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page; every row stays.

    A column that already has the name ``text_column`` is replaced.
    """
    def texts(html: pd.Series) -> pd.Series:
        return html.map(page_text)

    return pages.withColumn(text_column, F.pandas_udf(texts, "string")(
        F.coalesce(F.col(html_column).cast("string"), F.lit(""))))
