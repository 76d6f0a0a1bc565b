"""Extract the sign-up calendar's cells from stored HTML pages.

Regular expressions cannot handle nested tables, optional end tags and named entities, so parsing
runs in Python, on Arrow batches during the scan.
"""

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

CALENDAR_CLASS = "pta-sus-calendar"

# HTML void elements (no content) and table section elements (which only group rows).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_SECTION_TAGS = frozenset("caption colgroup thead tbody tfoot".split())
# Block elements that bound a list item's scope, and all those that implicitly close a paragraph.
_SCOPE_BOUNDARY_TAGS = frozenset(
    """article aside blockquote center details dir dl fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hgroup main menu nav ol pre section summary table ul""".split()
)
_BLOCK_TAGS = _SCOPE_BOUNDARY_TAGS | {
    "address",
    "dd",
    "dialog",
    "div",
    "dt",
    "hr",
    "li",
    "p",
}
# Rules for optional end tags: (start tags that imply an end tag, elements it closes, scope
# boundaries that stop the search for an open element).
_IMPLIED_END_TAG_RULES = (
    ({"li"}, {"li"}, _SCOPE_BOUNDARY_TAGS | {"dd", "dt"}),
    ({"dd", "dt"}, {"dd", "dt"}, _SCOPE_BOUNDARY_TAGS | {"li"}),
    ({"td", "th", "tr"} | _TABLE_SECTION_TAGS, {"td", "th"}, {"table"}),
    ({"tr"} | _TABLE_SECTION_TAGS, {"tr"}, {"table"}),
    (_TABLE_SECTION_TAGS, _TABLE_SECTION_TAGS, {"table"}),
    (_BLOCK_TAGS, {"p"}, {"table", "button", "object"}),
)
# Browsers accept numeric character references of any length; values over seven digits are U+FFFD.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{8,})")

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _StopParsing(Exception):
    """Raised to stop early when the rest of the page cannot contain more calendar cells."""


class _CalendarParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "iframe")

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[dict]] = []
        self._open: list[str] = []
        self._marked_at: int | None = None
        self._tables = self._templates = 0
        self._has_doctype = False
        self._row: list[dict] | None = None
        self._cell: dict | None = None

    def handle_decl(self, decl):
        self._has_doctype = True

    def handle_starttag(self, tag, attrs):
        if tag == "template" or self._templates:
            self._templates += tag == "template"
        elif not self._tables:
            # A table can be nested in a paragraph only in quirks mode (no doctype).
            if tag != "table" or self._has_doctype:
                self._imply_end_tags(tag)
            self._look_for_calendar(tag, attrs)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "table":
            if self._cell is None:
                raise _StopParsing
            self._tables += 1
        elif self._tables == 1:
            if tag == "tr" or tag in _TABLE_SECTION_TAGS:
                self._row = self._cell = None
            if tag in ("tr", "td", "th") and self._row is None:
                self._row = []
                self.rows.append(self._row)
            if tag in ("td", "th"):
                self._cell = {"is_header": tag == "th", "pieces": []}
                self._row.append(self._cell)

    def _imply_end_tags(self, tag):
        for start_tags, closed_tags, boundary_tags in _IMPLIED_END_TAG_RULES:
            if tag in start_tags:
                nearest = next(
                    (
                        t
                        for t in reversed(self._open)
                        if t in closed_tags or t in boundary_tags
                    ),
                    None,
                )
                if nearest in closed_tags:
                    self.handle_endtag(nearest)

    def _look_for_calendar(self, tag, attrs):
        classes = next((value or "" for name, value in attrs if name == "class"), "")
        if self._marked_at is None and CALENDAR_CLASS in re.split(
            "[ \t\n\f\r]", classes
        ):
            if tag in _VOID_TAGS:
                raise _StopParsing
            self._marked_at = len(self._open)
        if tag == "table" and self._marked_at is not None:
            self._tables = 1
        elif tag not in _VOID_TAGS:
            self._open.append(tag)

    def handle_endtag(self, tag):
        if self._templates:
            self._templates -= tag == "template"
        elif not self._tables:
            if tag in self._open:
                while self._open.pop() != tag:
                    pass
            if self._marked_at is not None and len(self._open) <= self._marked_at:
                raise _StopParsing
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "table":
            self._tables -= 1
            if not self._tables:
                raise _StopParsing
        elif self._tables == 1:
            if tag == "tr" or tag in _TABLE_SECTION_TAGS:
                self._row = self._cell = None
            elif self._cell and tag == ("th" if self._cell["is_header"] else "td"):
                self._cell = None

    def handle_data(self, data):
        if self._cell and not self.cdata_elem and not self._templates:
            self._cell["pieces"].append(data)

    # Browsers ignore the slash in <td/> and treat <![...]> as a comment.
    handle_startendtag = handle_starttag
    parse_marked_section = HTMLParser.parse_bogus_comment


def _normalize_char_ref(number: re.Match) -> str:
    digits = number[1].lstrip("0")
    return f"&#0{digits}" if len(digits) < 8 else f"&#{0xFFFD}"


def _parse_calendar(html: str | None) -> list[list[dict]]:
    parser = _CalendarParser()
    try:
        # The final newline flushes trailing text; an unterminated tag or comment is dropped.
        parser.feed(_LONG_CHAR_REF_PATTERN.sub(_normalize_char_ref, html or "") + "\n")
    except _StopParsing:
        pass
    return parser.rows


def parse_calendar_rows(html: Column | str) -> Column:
    """Parse the calendar into rows, each an array of cells with ``is_header`` and text ``pieces``.

    The calendar is the first element with the calendar class if it is a table, otherwise the first
    table inside it. A page without a parseable calendar yields an empty array.
    """
    cell_type = pa.struct(
        [("is_header", pa.bool_()), ("pieces", pa.list_(pa.string()))]
    )

    @arrow_udf("array<array<struct<is_header: boolean, pieces: array<string>>>>")
    def read_calendars(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_calendar, pages.to_pylist()), pa.list_(pa.list_(cell_type))
        )

    # Avoid sending pages without a table, such as error pages, to the Python worker.
    html_col = col(html) if isinstance(html, str) else html
    return read_calendars(when(html_col.rlike("(?i)<table"), html_col))
