"""Rewrite malformed HTML pages into the flat markup that extraction expects.

Regular expressions can't handle nested tables, misnested tags or stray quotes. The few pages that show signs of
these go through Python's lenient HTML parser, while the rest stay in the JVM. Extraction is the same for both.
"""

import html
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions import markup
from stopflow.functions.once import bind_once, with_materialized_columns

# Lets executors run `flatten` without this package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matched against simplified markup, immediately after a `<`.
_MALFORMED_HTML_PATTERNS = {
    "a table or heading inside a table": r"table\b(?:[^<]++|<(?!/?table\b|h2\b))*+<(?:table|h2)",
    "a heading that isn't closed": r"h2\b(?:[^<]++|<(?!/?(?:h[1-6]|table|p|div)\b))*+<(?!/h2)",
    "a cell outside any row": r"(?:table|thead|tbody|tfoot|/tr)\b[^<>]*+>\s*+<t[dh]\b",
}

# Matches tags that would consume the markup after them, capturing the tag name. The cases are a quote
# left unclosed before the next tag, a stray quote, and a missing `>`.
_BROKEN_TAG_PATTERN = (
    r"""(?i)<(?!/?td>)(/?(?:table|t[rdh]|h2))(?:"""
    r"""\s[^<>]*?=\s*+(?:"[^"<>]*+>(?![^"<]*+"[^<>]*+>)|'[^'<>]*+>(?![^'<]*+'[^<>]*+>))"""
    r"""|["'][^<>]*+>"""
    r"""|(?:\s[^<>"']*+)?(?=<))"""
)

# Python's parser raises on marked sections and oversized character references, which browsers treat as
# comments and the replacement character, respectively.
_MARKED_SECTION_PATTERN = r"<!\["
_NUMERIC_CHARREF_PATTERN = r"&#0*(\d{1,8})\d*"

_HEADING_BOUNDARY_TAGS = {
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "p",
    "div",
    "table",
    "tr",
    "td",
    "th",
}
_ROW_BOUNDARY_TAGS = {"tr", "thead", "tbody", "tfoot"}


def repair_pages(pages: DataFrame) -> DataFrame:
    """Flatten the `html` of malformed pages and flag them as `repaired`.

    If the parser fails on a page, its `html` is left unchanged and `repaired` is null.
    """

    @F.arrow_udf("string")
    def flatten_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [page and _try_flatten(page) for page in batch.to_pylist()], pa.string()
            )

    visible = markup.strip_hidden_markup(F.col("html"))
    flagged = with_materialized_columns(
        pages, repaired=F.coalesce(bind_once(visible, _is_malformed), F.lit(False))
    )
    flattened_pages = flagged.withColumn(
        "flat", flatten_udf(F.when(F.col("repaired"), visible))
    )
    repair_status = F.when(F.isnotnull("flat") | ~F.col("repaired"), F.col("repaired"))
    return flattened_pages.withColumns(
        {"html": F.coalesce("flat", "html"), "repaired": repair_status}
    ).drop("flat")


def _try_flatten(page: str) -> str | None:
    try:
        return flatten(page)
    except (AssertionError, ValueError):
        return None


def _is_malformed(visible: Column) -> Column:
    pattern = "|".join(_MALFORMED_HTML_PATTERNS.values())
    return visible.rlike(_BROKEN_TAG_PATTERN) | markup.simplify_markup(visible).rlike(
        f"<(?!td>)(?!/td>)(?i:{pattern})"
    )


def flatten(page: str) -> str:
    """Return the headings and data tables of `page` as a flat sequence of properly closed elements."""
    parser = _FlatteningParser()
    page = re.sub(
        _NUMERIC_CHARREF_PATTERN, r"&#\1", re.sub(_MARKED_SECTION_PATTERN, "<! [", page)
    )
    parser.feed(re.sub(_BROKEN_TAG_PATTERN, r"<\1>", page))
    parser.close()
    headings = ["<h2>" + "".join(text) + "</h2>" for text in parser.headings]
    tables = [
        "<table>" + "".join(table.pieces) + "</table>"
        for table in parser.tables
        if table.holds_data()
    ]
    return "".join(headings + tables)


@dataclass
class _TableBuilder:
    nested: bool
    has_headers: bool = False
    in_row: bool = False
    in_cell: bool = False
    pieces: list[str] = field(default_factory=list)

    def holds_data(self) -> bool:
        """Return whether this is a data table. When tables are nested, those without headers are layout tables."""
        return self.has_headers or not self.nested

    def open(self, tag: str) -> None:
        if tag != "tr" and not self.in_row:
            self.pieces.append("<tr>")
        self.pieces.append(f"<{tag}>")
        self.in_row, self.in_cell = True, tag != "tr"
        self.has_headers |= tag == "th"


class _FlatteningParser(HTMLParser):
    """HTML parser that appends each text fragment to the open heading or the innermost open cell."""

    def __init__(self) -> None:
        super().__init__()
        self.headings: list[list[str]] = []
        self.tables: list[_TableBuilder] = []
        self._open_tables: list[_TableBuilder] = []
        self._in_heading = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _HEADING_BOUNDARY_TAGS:
            self._in_heading = tag == "h2"
        if tag == "h2":
            self.headings.append([])
        elif tag == "table":
            self._open_table()
        elif tag in ("tr", "td", "th") and self._open_tables:
            self._open_tables[-1].open(tag)

    def handle_endtag(self, tag: str) -> None:
        self._in_heading &= tag not in _HEADING_BOUNDARY_TAGS
        if not self._open_tables:
            return
        table = self._open_tables[-1]
        if tag == "table":
            self._open_tables.pop()
        elif tag in _ROW_BOUNDARY_TAGS:
            table.in_row = table.in_cell = False
        elif tag in ("td", "th"):
            table.in_cell = False

    def handle_data(self, data: str) -> None:
        if self.cdata_elem:
            return
        if self._in_heading:
            self.headings[-1].append(html.escape(data, quote=False))
        elif self._open_tables and self._open_tables[-1].in_cell:
            self._open_tables[-1].pieces.append(html.escape(data, quote=False))

    def _open_table(self) -> None:
        # Tables nest only within cells; anywhere else, a new table means the previous one was never closed.
        if self._open_tables and not self._open_tables[-1].in_cell:
            self._open_tables.pop()
        if self._open_tables:
            self._open_tables[-1].nested = True
        table = _TableBuilder(nested=bool(self._open_tables))
        self.tables.append(table)
        self._open_tables.append(table)
