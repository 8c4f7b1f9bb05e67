"""Row-by-row reference implementation of the feed's rules in pure Python, independent of the library's code."""

import ast
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from html.parser import HTMLParser
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import duckdb
import pyarrow.parquet

FIELDS = "vehicle_number route_number trip_number direction service_key trip_id ons offs train maximum_speed".split()
TRIP_FIELDS = ["trip_id", "route_number", "vehicle_number", "service_key", "direction"]
EPOCH = datetime(1970, 1, 1)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def firsts(items: Iterable, key: Callable) -> list:
    return [group[0] for group in group_by(items, key).values()]


def connected_components(edges: Iterable[set]) -> dict:
    """Map each node in `edges` to the set of nodes in its connected component."""
    component_by_node = {}
    for edge in edges:
        component = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(component, component))
    return component_by_node


def local_date(timestamp: datetime) -> date:
    return (
        timestamp.replace(tzinfo=UTC).astimezone(ZoneInfo("America/Los_Angeles")).date()
    )


def interval_start(timestamp: datetime, seconds: int = 20) -> datetime:
    return timestamp - (timestamp - EPOCH) % timedelta(seconds=seconds)


def to_number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def to_id(text: str | None) -> int | None:
    if to_number(text) is None:
        return None
    if to_number(text) == 0:
        return None if re.search("[1-9]", text.lower().partition("e")[0]) else 0
    exact_value = Decimal(text)
    return (
        int(exact_value)
        if exact_value == int(exact_value) and -(2**63) <= exact_value < 2**63
        else None
    )


def to_integer(token: str | None) -> int | None:
    return to_id(token) if token and re.fullmatch(r"[+-]?[0-9]+", token) else None


def convert(record: dict) -> dict:
    typed = {field: to_number(record.get(field)) for field in FIELDS}
    typed.update(
        {
            field: to_id(record.get(field))
            for field in ("vehicle_number", "route_number", "trip_id")
        }
    )
    typed["direction"] = {0: "Out", 1: "Back"}.get(typed["direction"])
    service_code = (record.get("service_key") or "").strip().upper()
    typed["service_key"] = {"S": "Saturday", "U": "Sunday"}.get(service_code, "Weekday")
    return typed


def parse_entry(record: dict, **source_metadata) -> SimpleNamespace:
    """Return a raw record with its typed fields, trip row, validity flag and source metadata."""
    typed = convert(record)
    trip = tuple(typed[field] for field in TRIP_FIELDS)
    return SimpleNamespace(
        record=record,
        typed=typed,
        trip=trip,
        valid=None not in typed.values(),
        **source_metadata,
    )


class Batch:
    """Apply the loader steps to ordered entries: deduplicate by raw trip ID, validate, deduplicate by parsed ID."""

    def __init__(self, entries: list):
        self.entries = entries
        self.kept = firsts(entries, lambda e: e.record.get("trip_id"))
        is_valid = all(e.valid for e in self.kept) and any(
            "service_key" in e.record for e in entries
        )
        self.accepted = self.kept if is_valid else []
        self.trips = [e.trip for e in firsts(self.accepted, lambda e: e.trip[0])]
        self.raw_repeats = len(entries) - len(self.kept)
        self.rejected_records = len(self.kept) - len(self.accepted)
        self.outcome = "empty" if not entries else "loaded" if is_valid else "rejected"


def parse_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def as_record(obj: dict) -> dict:
    def stringify(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    return {name: stringify(value) for name, value in obj.items()}


def decode(payload: bytes | None) -> tuple[dict | None, str | None]:
    """Decode a payload, returning `(record, None)` on success or `(None, reason)` on failure."""
    if not payload:
        return None, "empty"
    try:
        value = parse_json(payload.decode())
    except UnicodeDecodeError:
        return None, "bad_utf8"
    except ValueError:
        return None, "bad_json"
    return (
        (as_record(value), None) if isinstance(value, dict) else (None, "not_an_object")
    )


def extract_embedded_records(content: bytes) -> list[dict]:
    """Extract trip records by parsing each span from `{` to the next `}` as JSON or a Python literal."""
    bom_encodings = ["utf-16"] if content[:2] in (b"\xff\xfe", b"\xfe\xff") else []
    for encoding in ["utf-8", *bom_encodings, "latin-1"]:
        with suppress(UnicodeDecodeError):
            text = content.decode(encoding)
            break
    records = []
    for fragment in text.split("{")[1:]:
        for parse in (json.loads, ast.literal_eval):
            with suppress(ValueError, SyntaxError):
                records.append(
                    as_record(parse("{" + fragment[: fragment.index("}") + 1]))
                )
                break
    return [record for record in records if "trip_id" in record]


class ParsedPage(HTMLParser):
    """Parse an HTML page into tables and records, and capture its first validation error."""

    def __init__(self, html: str | None):
        super().__init__()
        self.tables, self._headings = [], []
        self._table = self._row = self._text = self._heading = None
        self.feed(html or "")
        # Discard an unterminated comment or tag at the end of the page; `close` would emit it as text.
        if not self.rawdata.startswith("<"):
            self.close()
        for table in self.tables:
            words = (
                ["", *"".join(self._headings[table.no]).split()]
                if table.no < len(self._headings)
                else [None]
            )
            table.token = words[-1]
            table.headers = ["".join(text).strip() for text in table.headers]
            table.rows = [["".join(text).strip() for text in row] for row in table.rows]
        self.fault = next(
            ((t.no, reason) for t in self.tables if (reason := self._fault(t))), None
        )
        self.stops = [
            (
                table.no,
                row_no,
                {
                    **dict(zip(table.headers, cells, strict=False)),
                    "trip_id": table.token,
                },
            )
            for table in self.tables
            if not self.fault and to_integer(table.token) > 0
            for row_no, cells in enumerate(table.rows)
            if row_no and cells
        ]
        self.first_stops = [
            (table_no, record) for table_no, row_no, record in self.stops if row_no == 1
        ]
        self.records = [record for _, record in self.first_stops]

    @staticmethod
    def _fault(table) -> str | None:
        if table.token is None:
            return "no_heading"
        if to_integer(table.token) is None:
            return "bad_trip_id"
        return (
            "too_few_rows"
            if to_integer(table.token) > 0 and len(table.rows) < 2
            else None
        )

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        if tag == "table":
            self._table = SimpleNamespace(
                no=len(self.tables), headers=[], rows=[], adjacent_heading=self._heading
            )
            self._heading = None
            self.tables.append(self._table)
        elif tag == "tr" and self._table:
            self._row = []
            self._table.rows.append(self._row)
        container = {
            "h2": self._headings,
            "th": self._table and self._table.headers,
            "td": self._row,
        }.get(tag)
        if container is not None:
            self._text = []
            container.append(self._text)
        if tag == "h2":
            self._heading = self._text

    def handle_endtag(self, tag):
        if tag in ("h2", "td", "th", "tr", "thead", "tbody", "table"):
            self._text = None
        if tag in ("tr", "thead", "tbody", "table"):
            self._row = None
        if tag == "table":
            self._table = None

    def handle_data(self, data):
        if self._text is not None and not self.cdata_elem:
            self._text.append(data)
