"""One tokenising pass per captured page.

Result pages are loose HTML: unclosed ``td``, ``<b>`` inside names, entities,
comments, scripts and styles holding fake table rows.  ``parse_page`` runs the
standard library's HTML tokenizer over a page once and returns three things
that every extraction query is built from with Spark expressions:

* ``text``  - the visible text: every text fragment outside script and style,
  stripped, empty ones dropped, joined with one space, in document order;
* ``ids``   - every element that has an ``id`` attribute, in document order,
  with its text (its descendant fragments stripped and joined with no
  separator);
* ``rows``  - every ``tr`` in document order with the texts of all its
  descendant ``td``/``th`` cells, nested tables included.

The tokenizer closes ``td``, ``th``, ``tr`` and ``p`` implicitly, gives void
elements no content and ignores comments and doctypes.  ``parse_html`` wraps it
as an Arrow-batched pandas UDF, so it runs inside Spark tasks on whole
partitions.  ``page_name`` is the same tokenizer stopped as soon as the
page's name field is decided, for jobs that only classify pages, and
``text_by_id`` builds no tree where the element it looks for holds only text.  Nothing
else in the library runs per-row Python.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser
from itertools import pairwise

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))
CELL = frozenset(("td", "th"))
SECTION = frozenset(("thead", "tbody", "tfoot"))
CELL_OR_ROW = CELL | {"tr"}
ROW = frozenset(("tr",))
ROW_CELL_SECTION = CELL | ROW | SECTION
PARAGRAPH = frozenset(("p",))
TABLE = frozenset(("table",))
PARAGRAPH_STOP = frozenset(("table", "td", "th", "div"))
END_STOP = frozenset(("table", "td", "th", "tr"))
NO_STOP = frozenset()
# A text and the markup after it, as long as that is regular: quoted attributes, plain comments, and
# scripts and styles without markup of their own.  The last group holds markup of any other kind.
REGULAR = re.compile(
    r"""([^<]*)(?:
        <(?!(?:script|style|textarea|iframe|noembed|noframes|noscript|xmp|plaintext|svg|math)\b)(?!title\b(?![^<>]*>[^<]*</title>))
            (/?[a-z][a-z0-9]*)((?:[ ]+[a-z_-]+="[^"<>&]*")*)[ ]*/?>
        | <(script|style)(?:[ ]+[a-z_-]+="[^"<>&]*")*>(?:[^<]|<(?!/(?:script|style)|!--))*</\4>
        | <!--(?!-?>)(?:[^-]|-(?!-))*-->
        | <!doctype[ ]html>
        | \Z
        | (<)[\s\S]*
    )""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r' ([A-Za-z_-]+)="([^"]*)"')
# Start tags that end an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr menu nav ol p pre section table ul".split()
)

PAGE_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("ids", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
])


class _Element:
    __slots__ = ("tag", "start", "id_entry", "cell", "row")

    def __init__(self, tag, start):
        self.tag = tag
        self.start = start
        self.id_entry = None
        self.cell = None
        self.row = None


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.frags: list[str] = []
        self.stack: list[_Element] = []
        self.ids: list[list] = []
        self.rows: list[list] = []
        self.raw_depth = 0

    # -- tree maintenance -------------------------------------------------
    def _close(self, el: _Element) -> None:
        if el.id_entry is not None or el.cell is not None:
            text = "".join(self.frags[el.start:])
            if el.id_entry is not None:
                el.id_entry[1] = text
                el.id_entry[2] = True
            if el.cell is not None:
                el.cell[0] = text

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            self._close(self.stack.pop())

    def _find(self, tags, stop=TABLE) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in stop:
                return -1
        return -1

    # -- tokenizer callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self.raw_depth:
            return
        if tag in RAW_TEXT:
            self.raw_depth = 1
            return
        if tag in CELL:
            i = self._find(CELL_OR_ROW)
            if i >= 0 and self.stack[i].tag in CELL:
                self._pop_to(i)
        elif tag == "tr":
            i = self._find(ROW)
            if i >= 0:
                self._pop_to(i)
        elif tag in SECTION:
            i = self._find(ROW_CELL_SECTION)
            if i >= 0:
                self._pop_to(i)
        elif tag in CLOSES_P:
            i = self._find(PARAGRAPH, stop=PARAGRAPH_STOP)
            if i >= 0:
                self._pop_to(i)
        el = _Element(tag, len(self.frags))
        for name, value in attrs:
            if name == "id":
                el.id_entry = [value or "", "", False]
                self.ids.append(el.id_entry)
                break
        if tag in CELL:
            el.cell = [""]
            for open_el in self.stack:
                if open_el.row is not None:
                    open_el.row.append(el.cell)
        elif tag == "tr":
            el.row = []
            self.rows.append(el.row)
        if tag in VOID:
            self._close(el)
            return
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # As in browsers, "<span/>" opens a span; only void elements are empty.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.raw_depth:
            if tag in RAW_TEXT:
                self.raw_depth = 0
            return
        if tag in VOID:
            return
        if tag in ROW_CELL_SECTION:
            i = self._find((tag,))
        elif tag == "table":
            i = self._find(TABLE, stop=NO_STOP)
        else:
            i = self._find((tag,), stop=END_STOP)
        if i >= 0:
            self._pop_to(i)

    def handle_data(self, data):
        if self.raw_depth:
            return
        s = data.strip()
        if s:
            self.frags.append(s)

    def feed_regular(self, html: str) -> bool:
        """Read a whole page of regular markup, several times faster than ``feed``; False if it is not."""
        parts = REGULAR.findall(html)
        if any(part[4] for part in parts):
            return False
        for data, tag, attributes, _, _ in parts:
            if data:
                self.handle_data(unescape(data) if "&" in data else data)
            if not tag:
                continue
            tag = tag.lower()
            if tag[0] == "/":
                self.handle_endtag(tag[1:])
            elif attributes:
                self.handle_starttag(tag, [(name.lower(), value) for name, value in ATTRIBUTE.findall(attributes)])
            else:
                self.handle_starttag(tag, ())
        return True

    def finish(self):
        self.close()
        self._pop_to(0)
        rows = [[c[0] for c in row] for row in self.rows]
        ids = [(i[0], i[1]) for i in self.ids]
        return " ".join(self.frags), ids, rows


class _Decided(Exception):
    pass


class _NameParser(_PageParser):
    """Tokenises only until the page's name is decided.

    The name is the text of the first element whose id contains
    ``lblNameGrading`` if that text is not empty, else the text of the first
    element whose id contains ``lblName`` (which may be the same element).
    Both are known as soon as the relevant elements are closed, usually long
    before the end of the page.
    """

    def __init__(self, has_grading: bool):
        super().__init__()
        self.has_grading = has_grading
        self.first_grading = None
        self.first_name = None
        self.name = None

    def handle_starttag(self, tag, attrs):
        before = len(self.ids)
        super().handle_starttag(tag, attrs)
        if len(self.ids) > before:
            entry = self.ids[-1]
            low = entry[0].lower()
            if self.first_name is None and "lblname" in low:
                self.first_name = entry
            if self.first_grading is None and "lblnamegrading" in low:
                self.first_grading = entry
            self._decide()

    def _close(self, el):
        super()._close(el)
        if el.id_entry is not None:
            self._decide()

    def _decide(self):
        g, n = self.first_grading, self.first_name
        if g is not None and g[2] and g[1]:
            self.name = g[1]
        elif (g is not None and g[2] or not self.has_grading) and n is not None and n[2]:
            self.name = n[1]
        if self.name is not None:
            raise _Decided


def page_name_only(html: str | None) -> str | None:
    """The page's name field, tokenising no further than needed ('' when there is none)."""
    if html is None:
        return None
    p = _NameParser("lblnamegrading" in html.lower())
    try:
        p.feed(html)
        p.close()
        p._pop_to(0)
    except _Decided:
        return p.name
    except (AssertionError, ValueError):
        p._pop_to(0)
    g, n = p.first_grading, p.first_name
    if g is not None and g[1]:
        return g[1]
    return n[1] if n is not None else ""


def _names_batch(html: pd.Series) -> pd.Series:
    return pd.Series([page_name_only(h) for h in html], dtype=object)


def parse_page(html: str | None):
    """Tokenise one page: ``(text, [(id, text), ...], [[cell, ...], ...])``."""
    if html is None:
        return None
    p = _PageParser()
    try:
        if not p.feed_regular(html):
            p.feed(html)
        return p.finish()
    except (AssertionError, ValueError):
        # The tokenizer gave up on broken markup; keep what was read so far.
        p._pop_to(0)
        return " ".join(p.frags), [(i[0], i[1]) for i in p.ids], [[c[0] for c in r] for r in p.rows]


def text_by_id(html: str | None, pattern: str) -> str:
    """Text of the first element whose id contains ``pattern`` (any case); '' if there is none."""
    pattern = pattern.lower()
    # Only a character reference can write an id in other letters than its own.
    if html is None or "&" not in html and pattern not in html.lower():
        return ""
    parts = REGULAR.findall(html)
    if not any(part[4] for part in parts):
        for (_, tag, attributes, _, _), (data, end, _, _, _) in pairwise(parts):
            if attributes and tag[0] != "/" and any(pattern in name for name in _element_ids(attributes)):
                # An element that holds nothing but text needs no look at the elements around it.
                if end.lower() == f"/{tag.lower()}" and tag.lower() not in VOID:
                    return unescape(data).strip()
                break
        else:
            return ""
    return next((text for name, text in parse_page(html)[1] if pattern in name.lower()), "")


def _element_ids(attributes: str) -> list[str]:
    """The id among regular attributes, in lower case; the first counts."""
    return [value.lower() for name, value in ATTRIBUTE.findall(attributes) if name.lower() == "id"][:1]


def text_by_id_column(html: Column, pattern: str) -> Column:
    """:func:`text_by_id` of a column of pages."""

    def batch(pages: pd.Series) -> pd.Series:
        return pd.Series([text_by_id(page, pattern) for page in pages], dtype=object)

    return F.pandas_udf(batch, T.StringType()).asNondeterministic()(html)


def _parse_batch(html: pd.Series) -> pd.DataFrame:
    """Arrow-batched page tokenizer: html -> struct<text, ids, rows>."""
    texts, ids, rows = [], [], []
    for page in html:
        parsed = parse_page(page)
        if parsed is None:
            texts.append(None)
            ids.append(None)
            rows.append(None)
        else:
            texts.append(parsed[0])
            ids.append([{"id": i, "text": t} for i, t in parsed[1]])
            rows.append(parsed[2])
    return pd.DataFrame({"text": texts, "ids": ids, "rows": rows})


# The tokenizer is deterministic, but it is declared otherwise so that the
# optimiser never copies it into filters it pushes down (for example the
# non-empty check it infers from an explode), which would tokenise each page
# twice.
parse_html = F.pandas_udf(_parse_batch, PAGE_TYPE).asNondeterministic()
page_name = F.pandas_udf(_names_batch, T.StringType()).asNondeterministic()


# Ship this module to the Python workers by value, so that executors need only
# PySpark itself, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
