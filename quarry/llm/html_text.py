"""Visible text of HTML pages, laid out as a browser shows it."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "datalist", "title"}
# Inside drawings and formulas: what isn't shown, what stands on lines of its own, and
# elements whose children stand apart.
DRAWN_UNSEEN = {"defs", "metadata", "desc", "annotation", "annotation-xml"}
DRAWN_LINES = {"text", "foreignobject", "mtr"}
DRAWN_APART = {"mtr", "mfrac"}
# Elements on lines of their own; those in SPACED also have an empty line around them.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "header", "footer", "nav", "main", "aside", "address",
                   "form", "fieldset", "details", "summary", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody",
                   "tfoot", "caption", "figcaption"}
# An element that starts here ends the open ones named, up to the nearest of the others.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
    "option": ({"option"}, {"select"}),
}
# What a head can hold; anything else ends it, as its end tag may be missing.
HEAD_PARTS = {"title", "meta", "link", "style", "script", "base", "noscript", "noframes", "template"}
CELLS = {"td", "th"}
TABLE_PARTS = CELLS | {"tr", "thead", "tbody", "tfoot", "colgroup"}     # each ends a caption or column group
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Box:
    """An open element with what it shows so far: inline text, or finished blocks as
    ``(lines, has empty lines around it)``."""

    def __init__(self, tag: str, hidden: bool, pre: bool, in_table: bool = False, drawn: bool = False):
        self.tag, self.hidden, self.pre, self.in_table, self.drawn = tag, hidden, pre, in_table, drawn
        self.parts: list = []
        self.rows: list[list[str]] = []
        self.items = 0

    def lines(self) -> list[str]:
        out: list[str] = []
        run: list[str] = []
        gap = False

        def put(lines: list[str], spaced: bool) -> None:
            nonlocal gap
            if lines:
                out.extend([""] if out and (gap or spaced) else [])
                out.extend(lines)
                gap = spaced

        def end_run() -> None:
            text = "".join(run)
            run.clear()
            if not self.pre:
                text = "\n".join(" ".join(re.split("[ \t\r\f\n\x00]+", line)).strip(" ") for line in text.split("\x01"))
            text = text.replace("\x01", "\n").strip("\n")
            put(text.split("\n") if text else [], False)

        for part in self.parts:
            if isinstance(part, str):
                run.append(part)
            else:
                end_run()
                put(*part)
        end_run()
        return out


def _table(rows: list[list[str]]) -> list[str]:
    """Cells in columns as wide as their widest cell."""
    widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
    return [" | ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows]


class PageRenderer(HTMLParser):
    """Builds the tree of open elements and lays each one out when it ends, inside out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Box("html", False, False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._end({"head"}, set())
        if tag in TABLE_PARTS:
            self._end({"caption", "colgroup"}, {"table"})
        if tag in IMPLIED_ENDS:
            ends, bounds = IMPLIED_ENDS[tag]
            self._end(ends, bounds)
        elif tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
        if tag in CELLS and self.open[-1].tag != "tr" and self.open[-1].in_table:
            self.handle_starttag("tr", [])
        own, top = dict(attrs), self.open[-1]
        hidden = top.hidden or tag in UNSEEN or "hidden" in own or bool(HIDING.search(own.get("style") or ""))
        hidden = hidden or top.drawn and tag in DRAWN_UNSEEN
        if tag == "br":
            top.parts.append("\x01")
        elif tag == "hr":
            top.parts.append(([], True))
        elif tag == "img":
            top.parts.append((own.get("alt") or "") * (not hidden))
        elif tag not in VOID:
            self.open.append(_Box(tag, hidden, top.pre or tag in {"pre", "textarea"}, top.in_table or tag == "table",
                                  top.drawn or tag in {"svg", "math"}))

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag not in {"table", "body", "html"} else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\r\f\n\x00"):
            self._end({"head"}, set())
        top = self.open[-1]
        if not top.hidden:
            data = data.replace("\x01", " ")
            top.parts.append(data.replace("\n", "\x01") if top.pre else data)

    def _end(self, tags: set[str], bounds: set[str]) -> None:
        """Ends the innermost open element of ``tags`` with all inside it, unless one of
        ``bounds`` stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._lay_out(self.open.pop())
                return
            if self.open[i].tag in bounds:
                return

    def _lay_out(self, box: _Box) -> None:
        parent = self.open[-1]
        if box.hidden:
            return
        if box.tag not in {"tr", "table"}:      # rows in other elements belong to the table around them
            parent.rows += box.rows
        if box.tag not in BLOCKS and not (box.drawn and box.tag in DRAWN_LINES):
            parent.parts += box.parts
            if box.drawn and parent.tag in DRAWN_APART:
                parent.parts.append(" ")
            return
        lines = box.lines()
        if box.tag in CELLS and parent.tag == "tr":
            parent.rows.append([" ".join(filter(None, lines))])
        elif box.tag == "tr":
            cells = [c for row in box.rows for c in row]
            if box.in_table:                    # text between the cells goes before the table, as in browsers
                parent.rows.append(cells)
                parent.parts += [(lines, False)] * bool(lines)
            else:
                parent.parts.append((lines + _table([cells] * any(cells)), False))
        elif box.tag == "table":
            parent.parts.append((lines + _table([r for r in box.rows if any(r)]), True))
        elif box.tag == "li" and lines:
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            parent.parts.append(([mark + lines[0], *(" " * len(mark) * bool(x) + x for x in lines[1:])], False))
        else:
            parent.parts.append((lines, box.tag in SPACED and not (box.tag in {"ul", "ol"} and parent.tag == "li")))

    def text(self) -> str:
        while len(self.open) > 1:
            self._lay_out(self.open.pop())
        return "\n".join(self.open[0].lines())


def render(html: str) -> str:
    """The visible text of one page."""
    page = PageRenderer()
    page.feed(html)
    page.close()
    return page.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages (page_id, html)``.

    Blocks stand on lines of their own, paragraphs and headings between empty lines, list
    items behind a mark, and table cells in aligned columns.  Missing end tags are implied
    as in browsers.  Labels of drawings (SVG) stand on lines of their own, formulas (MathML)
    within their line.  Scripts, styles, the head, definitions and descriptions in drawings,
    and elements hidden by an attribute or an inline style are left out.  A null or empty page gives an empty text.  Repeated pages
    each get their row, other columns are ignored."""

    @F.arrow_udf("string")
    def visible(pages: pa.Array) -> pa.Array:
        return pa.array([render(p or "") for p in pages.to_pylist()], pa.string())

    return pages.select("page_id", visible("html").alias("text"))
