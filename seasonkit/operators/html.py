"""Page parsing: one pass over each stored HTML page on the executors.

``parse_pages`` runs Python's standard ``html.parser`` inside ``mapInArrow``
(the only Python stage of the page jobs) and returns, per page, a nested
``doc`` struct with the raw material every extractor needs:

* ``tables``: for each requested table id, the first such table outside
  comments and scripts: its header cells (from the first ``thead`` row without
  a class attribute) and its body rows with their cells (tag, text, href);
* ``strongs``: every ``strong`` element with the text right after it and the
  text and href of the next element that starts after it;
* ``items``: for each requested (container, item) pair, the items of the first
  container element that hold an anchor, with the anchor's text and href;
* ``hrefs``: every anchor href of the page.

Naming, filtering, widening and typing then happen in Spark expressions on
that struct.  Texts are decoded (entities resolved), include nested elements'
text and lose leading and trailing white space.  Markup inside comments,
``script`` and ``style`` does not exist for the parser.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks, so executors need no installed copy
# of the package to run the parse.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(("script", "style"))
_CELL = ("td", "th")
_SECTIONS = ("thead", "tbody", "tfoot")
_IMPLIED = frozenset(("td", "th", "tr", "thead", "tbody", "tfoot", "li", "p"))

# Where these usually start, and where no open element needs closing.
_USUAL_PARENT = {"td": "tr", "th": "tr", "tr": "tbody", "li": "ul"}

# A tag in plain spelling (lower case, quoted values without references) and the text up to the
# next tag: nearly all of a page.  Elements whose content is not markup are left out.
_PLAIN = re.compile(
    r"<(?!script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)"
    r"(/?)([a-z][a-z0-9]*)((?:[ \t\n\r\f]+[a-z][a-z0-9-]*=\"[^\"&<>]*\")*)(/?)>([^<]*)"
)
_ATTRIBUTE = re.compile(r"([a-z][a-z0-9-]*)=\"([^\"]*)\"")

# A script or style sheet without comments: its content does not matter.
_SKIPPED = re.compile(
    r"<(script|style)((?:[ \t\n\r\f]+[a-z][a-z0-9-]*=\"[^\"&<>]*\")*)>"
    r"[^<]*(?:<(?!!--|/(?i:script|style))[^<]*)*</\1>([^<]*)"
)

# A whole table row in plain spelling whose cells hold text and at most one link.
_ATTRIBUTES = r"(?:[ \t\n\r\f]+[a-z][a-z0-9-]*=\"[^\"&<>]*\")*"
_ROW = re.compile(
    rf"<tr({_ATTRIBUTES})>[^<]*"
    rf"(?:<(t[dh]){_ATTRIBUTES}>[^<]*(?:<a{_ATTRIBUTES}>[^<]*</a>[^<]*)?</\2>[^<]*)*</tr>[^<]*"
)
_ROW_TAGS = frozenset(("tr", "td", "th", "a"))
# The cells of such a row: tag, attributes, text, then the link with its attributes, text and the text after it.
_ROW_CELL = re.compile(r"<(t[dh])([^>]*)>([^<]*)(?:<(a)([^>]*)>([^<]*)</a>([^<]*))?")

CELL_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)
HEADER_TYPE = T.StructType(
    [
        T.StructField("stat", T.StringType()),
        T.StructField("aria", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
ROW_TYPE = T.StructType(
    [
        T.StructField("row_index", T.IntegerType()),
        T.StructField("has_class", T.BooleanType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(CELL_TYPE)),
    ]
)
TABLE_TYPE = T.StructType(
    [
        T.StructField("table_id", T.StringType()),
        T.StructField("header", T.ArrayType(HEADER_TYPE)),
        T.StructField("rows", T.ArrayType(ROW_TYPE)),
    ]
)
STRONG_TYPE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("after_text", T.StringType()),
        T.StructField("next_text", T.StringType()),
        T.StructField("next_href", T.StringType()),
    ]
)
ITEM_TYPE = T.StructType(
    [
        T.StructField("container", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)
DOC_TYPE = T.StructType(
    [
        T.StructField("tables", T.ArrayType(TABLE_TYPE)),
        T.StructField("strongs", T.ArrayType(STRONG_TYPE)),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
        # The parser stopped at markup that it cannot read; what came before is there.
        T.StructField("broken", T.BooleanType()),
    ]
)


class _Capture:
    """Text collected while an element is open."""

    __slots__ = ("parts",)

    def __init__(self) -> None:
        self.parts: list[str] = []

    def text(self) -> str:
        return "".join(self.parts).strip()


class _TableState:
    __slots__ = ("table_id", "depth", "section", "header", "rows", "row", "cell", "body_rows", "outer")

    def __init__(self, table_id: str, outer: _TableState | None = None) -> None:
        self.table_id = table_id
        self.outer = outer  # the requested table that this one lies in
        self.depth = 1
        self.section: str | None = None
        self.header: list[dict] | None = None
        self.rows: list[dict] = []
        self.row: dict | None = None
        self.cell: dict | None = None
        self.body_rows = 0


class _ListState:
    """Items of one (container, item) request, for one candidate container."""

    __slots__ = ("depth", "items", "count", "open_items", "closed")

    def __init__(self) -> None:
        self.depth = 0
        self.items: list[dict] = []
        self.count = 0
        self.open_items: list[dict] = []
        self.closed = False


def _href(attributes: str) -> str | None:
    return dict(_ATTRIBUTE.findall(attributes)).get("href")


def _cell_text(cell: tuple[str, ...]) -> str:
    """Text of a cell that ``_ROW_CELL`` found; references are decoded piece by piece."""
    _, _, text, link, _, inside, rest = cell
    if link:
        if "&" in text or "&" in inside or "&" in rest:
            text, inside, rest = unescape(text), unescape(inside), unescape(rest)
        return (text + inside + rest).strip()
    return (unescape(text) if "&" in text else text).strip()


class _PageParser(HTMLParser):
    def __init__(self, table_ids: Sequence[str], lists: Sequence[tuple[str, str]], want_strongs: bool, want_hrefs: bool):
        super().__init__(convert_charrefs=True)
        self.table_ids = set(table_ids)
        self.want_strongs = want_strongs
        self.want_hrefs = want_hrefs
        self.tables: dict[str, dict] = {}
        self.started: set[str] = set()
        self.table: _TableState | None = None
        self.stack: list[tuple[str, list]] = []  # (tag, closers run when the element ends)
        self.captures: list[_Capture] = []
        self.strongs: list[dict] = []
        self.after: dict | None = None  # strong whose following text is being read
        self.waiting: list[dict] = []  # strongs waiting for their next element
        self.hrefs: list[str] = []
        self.raw_text = 0
        # per request: candidate container found by id, and by tag name
        self.lists = list(lists)
        self.by_id = [_ListState() for _ in self.lists]
        self.by_tag = [_ListState() for _ in self.lists]
        self.id_seen = [False] * len(self.lists)
        self.tag_seen = [False] * len(self.lists)

    def read(self, html: str) -> None:
        """Read a whole page.  Tags in plain spelling are taken as they are, which is several
        times faster; everything else goes through the standard parser piece by piece."""
        at, end = 0, len(html)
        plain, attributes = _PLAIN.match, _ATTRIBUTE.findall
        while at < end:
            found = plain(html, at)
            if found is None or (found[1] and (found[3] or found[4])):
                skipped = _SKIPPED.match(html, at)
                if skipped is None:
                    at = self._read_other(html, at)
                    continue
                self.handle_starttag(skipped[1], attributes(skipped[2]))
                self.handle_endtag(skipped[1])
                if skipped[3]:
                    self.handle_data(unescape(skipped[3]))
                at = skipped.end()
                continue
            closing, tag, attrs, empty, text = found.groups()
            if tag == "tr" and not closing and self._between_rows():
                row = _ROW.match(html, at)
                if row is not None and not self._may_start_list(row[0]):
                    self._read_row(row)
                    at = row.end()
                    continue
            if closing:
                self.handle_endtag(tag)
            elif empty:
                self.handle_startendtag(tag, attributes(attrs))
            else:
                self.handle_starttag(tag, attributes(attrs) if attrs else ())
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            at = found.end()
        self.close()

    def _read_other(self, html: str, at: int) -> int:
        """Feed the standard parser up to the end of a tag where it has nothing pending."""
        step = 1
        while at < len(html):
            stop = html.find(">", at + step - 1) + 1 or len(html)
            self.feed(html[at:stop])
            at = stop
            if not self.rawdata and self.cdata_elem is None:
                break
            step = 2 * max(step, len(self.rawdata))  # what is pending is read again each time
        return at

    def _between_rows(self) -> bool:
        """Whether a row that starts here matters to nothing but its table."""
        if not self.stack or self.stack[-1][0] not in _SECTIONS or self.captures or self.waiting or self.raw_text:
            return False
        return not any(state.depth for state in (*self.by_id, *self.by_tag))

    def _may_start_list(self, row: str) -> bool:
        return any(container in _ROW_TAGS or f'"{container}"' in row for container, _ in self.lists)

    def _read_row(self, row: re.Match) -> None:
        """Take a whole row at once: most of a page is table rows."""
        self.after = None
        st = self.table if self.table is not None and self.table.depth == 1 else None
        if st is None and not self.want_hrefs:
            return
        cells = _ROW_CELL.findall(row[0])
        if self.want_hrefs:
            self.hrefs += [href for c in cells if c[3] and (href := _href(c[4])) is not None]
        if st is None:
            return
        attrs = dict(_ATTRIBUTE.findall(row[1]))
        if st.section == "thead":
            if st.header is None and "class" not in attrs:
                named = [(dict(_ATTRIBUTE.findall(c[1])), c) for c in cells if c[0] == "th"]
                st.header = [{"stat": a.get("data-stat"), "aria": a.get("aria-label"), "text": _cell_text(c)} for a, c in named]
        elif st.section != "tfoot":
            st.rows.append(
                {
                    "row_index": st.body_rows,
                    "has_class": "class" in attrs,
                    "classes": attrs.get("class", "").split(),
                    "cells": [
                        {"tag": c[0], "text": _cell_text(c), "href": _href(c[4])}
                        if c[3] or "&" in c[2]
                        else {"tag": c[0], "text": c[2].strip(), "href": None}
                        for c in cells
                    ],
                }
            )
            st.body_rows += 1

    # -- element stack -------------------------------------------------
    def _close_to(self, tag: str) -> None:
        stack = self.stack
        if stack and stack[-1][0] == tag:  # the usual case: the innermost element ends
            for fn in reversed(stack.pop()[1]):
                fn()
            return
        for i in range(len(stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    _, closers = self.stack.pop()
                    for fn in reversed(closers):
                        fn()
                return

    def _implied_close(self, tag: str) -> None:
        """Close an open element that ``tag`` cannot nest in (a new cell ends
        the previous cell, a new row the previous row, a new ``p`` or ``li`` the
        open one), without crossing a table or list boundary."""
        if tag in _CELL:
            closing, stops = _CELL, ("tr", "table")
        elif tag == "tr":
            closing, stops = ("tr",), ("table", "thead", "tbody", "tfoot")
        elif tag in _SECTIONS:
            closing, stops = _SECTIONS, ("table",)
        elif tag == "li":
            closing, stops = ("li",), ("ul", "ol")
        elif tag == "p":
            closing, stops = ("p",), ("div", "table", "td", "th", "li", "body")
        else:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i][0]
            if open_tag in closing:
                self._close_to(open_tag)
                return
            if open_tag in stops:
                return

    def _capture(self, closers: list) -> _Capture:
        cap = _Capture()
        self.captures.append(cap)
        closers.append(lambda: self._release(cap))
        return cap

    def _release(self, cap: _Capture) -> None:
        captures = self.captures
        if captures and captures[-1] is cap:  # the usual case: the last one opened
            captures.pop()
        elif cap in captures:
            captures.remove(cap)

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        if self.raw_text:
            return
        if tag in _IMPLIED and not (self.stack and self.stack[-1][0] == _USUAL_PARENT.get(tag)):
            self._implied_close(tag)
        attrs = dict(attrs)
        closers: list = []
        self.after = None
        if self.waiting:
            nxt = {"href": attrs.get("href"), "cap": self._capture(closers)}
            for strong in self.waiting:
                strong["next"] = nxt
            self.waiting = []
        if tag == "a" and self.want_hrefs and attrs.get("href") is not None:
            self.hrefs.append(attrs["href"])
        if self.table is not None or tag == "table":
            self._table_start(tag, attrs, closers)
        if self.lists:
            self._list_start(tag, attrs, closers)
        if tag == "strong" and self.want_strongs:
            strong = {"cap": self._capture(closers), "after": [], "next": None}
            self.strongs.append(strong)
            closers.append(lambda s=strong: self._strong_end(s))
        if tag in _RAW_TEXT:
            self.raw_text += 1
            closers.append(self._raw_end)
        if tag not in _VOID:
            self.stack.append((tag, closers))
        else:
            for fn in reversed(closers):
                fn()

    def handle_startendtag(self, tag: str, attrs) -> None:
        if tag in _RAW_TEXT:
            return
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self._close_to(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.raw_text and tag not in _RAW_TEXT:
            return
        self.after = None
        self._close_to(tag)

    def handle_data(self, data: str) -> None:
        if self.raw_text:
            return
        for cap in self.captures:
            cap.parts.append(data)
        if self.after is not None:
            self.after["after"].append(data)

    def _raw_end(self) -> None:
        self.raw_text -= 1

    def _strong_end(self, strong: dict) -> None:
        self.after = strong
        self.waiting.append(strong)

    # -- tables --------------------------------------------------------
    def _table_start(self, tag: str, attrs: dict, closers: list) -> None:
        st = self.table
        if tag == "table":
            tid = attrs.get("id")
            if tid in self.table_ids and tid not in self.started:
                self.started.add(tid)
                self.table = _TableState(tid, st)
                closers.append(self._table_end)
            elif st is not None:
                st.depth += 1
                closers.append(self._nested_table_end)
            return
        if st is None or st.depth != 1:
            return
        if tag in _SECTIONS:
            st.section = tag
            closers.append(self._section_end)
        elif tag == "tr":
            cls = attrs.get("class")
            st.row = {
                "section": st.section,
                "has_class": "class" in attrs,
                "classes": cls.split() if cls else [],
                "cells": [],
            }
            closers.append(self._row_end)
        elif tag in _CELL and st.row is not None:
            cell = {
                "tag": tag,
                "cap": self._capture(closers),
                "href": None,
                "anchor": False,
                "stat": attrs.get("data-stat"),
                "aria": attrs.get("aria-label"),
            }
            st.row["cells"].append(cell)
            st.cell = cell
            closers.append(self._cell_end)
        elif tag == "a" and st.cell is not None and not st.cell["anchor"]:
            st.cell["anchor"] = True
            st.cell["href"] = attrs.get("href")

    def _section_end(self) -> None:
        # rows after </thead> and before any <tbody> are body rows
        if self.table is not None and self.table.depth == 1:
            self.table.section = None

    def _nested_table_end(self) -> None:
        if self.table is not None:
            self.table.depth -= 1

    def _cell_end(self) -> None:
        if self.table is not None:
            self.table.cell = None

    def _row_end(self) -> None:
        st = self.table
        if st is None or st.row is None:
            return
        row, st.row, st.cell = st.row, None, None
        if row["section"] == "thead":
            if st.header is None and not row["has_class"]:
                st.header = [
                    {"stat": c["stat"], "aria": c["aria"], "text": c["cap"].text()}
                    for c in row["cells"]
                    if c["tag"] == "th"
                ]
        elif row["section"] in ("tbody", None):
            st.rows.append(
                {
                    "row_index": st.body_rows,
                    "has_class": row["has_class"],
                    "classes": row["classes"],
                    "cells": [{"tag": c["tag"], "text": c["cap"].text(), "href": c["href"]} for c in row["cells"]],
                }
            )
            st.body_rows += 1

    def _table_end(self) -> None:
        st = self.table
        if st is None:
            return
        if st.row is not None:
            self._row_end()
        self.tables[st.table_id] = {"table_id": st.table_id, "header": st.header or [], "rows": st.rows}
        self.table = st.outer

    # -- link lists ----------------------------------------------------
    def _list_start(self, tag: str, attrs: dict, closers: list) -> None:
        for i, (container, item) in enumerate(self.lists):
            for state, matches, seen in (
                (self.by_id[i], attrs.get("id") == container, self.id_seen),
                (self.by_tag[i], tag == container, self.tag_seen),
            ):
                if state.depth > 0:
                    if tag == item:
                        entry = {"item_index": state.count, "anchor": None}
                        state.count += 1
                        state.open_items.append(entry)
                        closers.append(lambda s=state, e=entry: s.open_items.remove(e) if e in s.open_items else None)
                        state.items.append(entry)
                    if tag == "a":
                        for entry in state.open_items:
                            if entry["anchor"] is None:
                                entry["anchor"] = {"href": attrs.get("href"), "cap": self._capture(closers)}
                    if tag == container and tag not in _VOID:
                        state.depth += 1
                        closers.append(lambda s=state: self._list_depth_end(s))
                elif matches and not seen[i] and tag not in _VOID:
                    seen[i] = True
                    state.depth = 1
                    closers.append(lambda s=state: self._list_depth_end(s))

    @staticmethod
    def _list_depth_end(state: _ListState) -> None:
        state.depth -= 1

    # -- result ----------------------------------------------------------
    def result(self) -> dict:
        while self.stack:
            _, closers = self.stack.pop()
            for fn in reversed(closers):
                fn()
        while self.table is not None:
            self._table_end()
        strongs = []
        for s in self.strongs:
            nxt = s["next"]
            strongs.append(
                {
                    "text": s["cap"].text(),
                    "after_text": "".join(s["after"]).strip(),
                    "next_text": nxt["cap"].text() if nxt else None,
                    "next_href": nxt["href"] if nxt else None,
                }
            )
        items = []
        for i, (container, item) in enumerate(self.lists):
            state = self.by_id[i] if self.id_seen[i] else self.by_tag[i]
            for entry in state.items:
                anchor = entry["anchor"]
                if anchor is not None:
                    items.append(
                        {
                            "container": container,
                            "item": item,
                            "item_index": entry["item_index"],
                            "text": anchor["cap"].text(),
                            "href": anchor["href"],
                        }
                    )
        return {
            "tables": list(self.tables.values()),
            "strongs": strongs,
            "items": items,
            "hrefs": self.hrefs,
            "broken": False,
        }


def parse_html(
    html: str | None,
    table_ids: Sequence[str] = (),
    lists: Sequence[tuple[str, str]] = (),
    strongs: bool = False,
    hrefs: bool = False,
) -> dict | None:
    """Parse one page into the ``doc`` structure (``None`` for a NULL page)."""
    if html is None:
        return None
    parser, broken = _PageParser(table_ids, lists, strongs, hrefs), False
    try:
        parser.read(html)
    except (AssertionError, ValueError):
        broken = True
    return parser.result() | {"broken": broken}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    raise TypeError(f"unsupported type {dt}")


_DOC_ARROW = _arrow_type(DOC_TYPE)

# Pages parsed and handed back per output batch.
PAGES_PER_SLICE = 256


def parse_pages(
    pages: DataFrame,
    keep: Iterable[str],
    table_ids: Sequence[str] = (),
    lists: Sequence[tuple[str, str]] = (),
    strongs: bool = False,
    hrefs: bool = False,
    html_column: str = "html",
) -> DataFrame:
    """Parse the ``html`` column of every page; return ``keep`` columns plus ``doc``.

    Runs as one ``mapInArrow`` stage with no shuffle, so it scales with the
    number of executors.  Filter and project the pages before calling it:
    Catalyst cannot see into the Python stage.

    Pages parsed earlier (a ``doc`` column and no ``html``, as the parsed
    archive stores them) are passed through unparsed, so a page copy is
    parsed once for every job that reads it.  Asking them for something that
    was not stored then is an error.
    """
    keep = list(keep)
    table_ids = tuple(table_ids)
    lists = tuple((str(c), str(i)) for c, i in lists)
    asked = [*(f"table {t}" for t in table_ids), *(f"list {c} {i}" for c, i in lists), *["strongs"] * strongs, *["hrefs"] * hrefs]
    if "doc" in pages.columns and html_column not in pages.columns:
        absent = set(asked) - set(pages.schema["doc"].metadata.get("parsed", asked))
        if absent:
            raise ValueError(f"the parsed pages do not hold {', '.join(sorted(absent))}; parse the stored pages instead")
        return pages.select(*keep, "doc")
    source = pages.select(*keep, F.col(html_column).alias("_page_html"))
    fields = [f for f in source.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField("doc", DOC_TYPE)])
    n_keep = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pages are large: work through each incoming batch in slices so
            # the parsed structures of only a few hundred pages are in memory.
            for start in range(0, batch.num_rows, PAGES_PER_SLICE):
                part = batch.slice(start, PAGES_PER_SLICE)
                docs = [parse_html(h, table_ids, lists, strongs, hrefs) for h in part.column(n_keep).to_pylist()]
                arrays = [part.column(i) for i in range(n_keep)] + [pa.array(docs, type=_DOC_ARROW)]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + ["doc"])

    parsed = source.mapInArrow(run, schema)
    return parsed.withMetadata("doc", {"parsed": asked})
