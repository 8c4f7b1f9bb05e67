"""Test inputs. All vehicles, pages, files and messages are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopflow import schemas

SCHEMAS = {
    "roster": schemas.ROSTER_LINES_SCHEMA,
    "stop_pages": schemas.PAGES_SCHEMA,
    "landing_files": schemas.LANDED_FILES_SCHEMA,
    "landing_updates": schemas.LANDED_FILES_SCHEMA,
    "stop_messages": StructType(
        [field for field in schemas.MESSAGES_SCHEMA if field.name != "seq"]
    ),
    "stop_rows": schemas.STOP_ROWS_SCHEMA,
    "stored_trips": schemas.TRIP_SCHEMA,
}

DAY = date(2026, 3, 7)

# Midnight in the fleet's time zone just before daylight saving time starts, expressed in UTC.
MIDNIGHT = datetime(2026, 3, 8, 8)

EDGE_CASE_NUMBERS = [
    *[
        "007",
        "+7",
        "7.0",
        "7e0",
        " 7 ",
        "\t7\n",
        "\v7\f",
        "70e-1",
        "0.7E1",
        "5.",
        ".5",
        "-3",
        "-0",
        "1.5",
        "0e999",
    ],
    *[
        "9007199254740993",
        "9007199254740993.0",
        "9223372036854775807",
        "-9223372036854775808",
        "1e-999",
    ],
    *[
        "9223372036854775808",
        "7.0000000000000000000000000000000000000000001",
        "0.99999999999999999999",
    ],
]
INVALID_NUMBERS = [
    *[
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1,000",
        "1d",
        "1f",
        "0x1F",
        "0x1p3",
        "1e999",
        "１２",
    ],
    *["1_000", "--1", ".", "1e", "1 2", "\xa07", "7\x00", "Out"],
]

BAD_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"\xff",
        b'{"note": "caf\xe9"}',
        "{}".encode("utf-16"),
        b'{"a": "\xed\xa0\x80"}',
    ],
    *[
        b'{"a"',
        b"{'a': 1}",
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{} x",
        b'{"a": 1,}',
        b'{"a": NaN}',
        b'{"a": 01}',
    ],
    *[
        b"\xef\xbb\xbf{}",
        b'{"a": "\t"}',
        b"\x0c{}",
        b"5",
        b"null",
        b" null\n",
        b"true",
        b'""',
        b'"x"',
        b"[{}]",
        b"[]",
    ],
]
EDGE_CASE_FILES = [
    *[
        "",
        " ",
        "[]",
        " [ ]\n",
        "{}",
        "5",
        "null",
        '[{"a": 1}',
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "\ufeff[]",
    ],
    *[
        "[{}, null]",
        "[{}, 5]",
        '[{}, ""]',
        "[[{}]]",
        '["a", 1, null]',
        "[{'a': 1}]",
        '{"a": 1}\n{"a": 2}',
        "[{}]",
    ],
]


def record(trip_id="7", **overrides) -> dict:
    """Build a raw record from valid defaults and the given overrides. Pass `...` to omit a field."""
    defaults = {
        "vehicle_number": "5000",
        "route_number": "14",
        "trip_number": "1001",
        "direction": "0",
        "service_key": "W",
        "ons": "3",
        "offs": "1",
        "train": "101",
        "maximum_speed": "27",
        "trip_id": trip_id,
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ...
    }


def trip(trip_id: int, route_id: int = 14) -> tuple:
    """Return the expected trip table row for a raw record built by `record`."""
    return trip_id, route_id, 5000, "Weekday", "Out"


def make_message(
    message_id: int, offset_seconds: float, content: dict | bytes | None, lag: float = 1
) -> tuple:
    """Build a message row received `offset_seconds` after MIDNIGHT."""
    received_at = MIDNIGHT + timedelta(seconds=offset_seconds)
    payload = json.dumps(content).encode() if isinstance(content, dict) else content
    return message_id, None, received_at - timedelta(seconds=lag), received_at, payload


def section(heading: str | None, *stops: dict) -> str:
    """Render a trip's heading and stop table as HTML."""
    columns = [name for name in (stops[0] if stops else record()) if name != "trip_id"]
    rows = ["".join(f"<th>{name}</th>" for name in columns)]
    rows += [
        "".join(f"<td>{stop.get(name) or ''}</td>" for name in columns)
        for stop in stops
    ]
    table = "<table>\n" + "".join(f"<tr>{row}</tr>\n" for row in rows) + "</table>\n"
    return table if heading is None else f"<h2>{heading}</h2>\n{table}"


def create_df(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )


def empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in SCHEMAS}


def odd_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a small feed with many malformed values. Low-cardinality IDs make duplicates and ties common."""
    rng = random.Random(seed)
    roster_lines = [
        "5000",
        " 5001\t",
        "\xa05002\u2003",
        "5000",
        "",
        " \t",
        "05003",
        "# spare",
        "5009",
        "../up",
        "_x:y%2F",
    ]
    tables = {
        "roster": [(3 * index, line) for index, line in enumerate(roster_lines)],
        "stop_pages": _generate_pages(rng),
        "landing_files": _generate_files(rng),
        "stop_messages": _generate_messages(rng),
        "stop_rows": _generate_stop_rows(rng),
        "stored_trips": _generate_stored_trips(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "landing_updates": _generate_file_updates(rng, tables["landing_files"])
    }


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def _random_record(rng: random.Random) -> dict:
    fields = record(
        rng.choice(
            [str(rng.randrange(1, 400))] * 12
            + ["7", "007", "122", "12", "1222", "22", "-1", "0"]
        ),
        vehicle_number=rng.choice(["5000", "5000", "5001", "5002", "5003", "5004"]),
        route_number=rng.choice(["14", "14", "14", "7"]),
        direction=rng.choice(["0", "0", "0", "1", "1.0"]),
        service_key=rng.choice(["W"] * 6 + ["S", "\tu ", "M", "", None, ...]),
        ons=rng.choice(["0", "3", "3", "12", "-2", "0.5"]),
    )
    if rng.random() < 0.15:
        fields["note"] = rng.choice(["café \U0001f68c", 'say "hi"\\\n', None, " "])
    if rng.random() < 0.12:
        fuzzed_field = rng.choice(
            ["vehicle_number", "route_number", "direction", "trip_id", "train"]
        )
        fields[fuzzed_field] = rng.choice(EDGE_CASE_NUMBERS + INVALID_NUMBERS)
    if rng.random() < 0.03:
        del fields[rng.choice(list(fields))]
    return fields


def _edge_case_pages() -> list[str | None]:
    valid_html = section("Trip 230000122", record(), record(ons="9"))
    entities = "&amp;lt; &eacute;&#x1F68C;&#65&#150;&#0;&#xD800;&#99999999999;&apos;&check;&nope; a&b &nbsp;"
    return [
        *[
            None,
            "",
            " \xa0\n",
            "<p>No trips</p>",
            "<table></table>",
            "<tablet>x</tablet>",
            valid_html + "<h2>The end</h2>",
        ],
        *[
            section(heading, record()) + valid_html
            for heading in ["Trip 0", "Trip -1", "", "7.0", "Trip <b>+015</b>"]
        ],
        *[
            valid_html + section(heading, record())
            for heading in [None, "Trip abc", "9223372036854775808", "a&nbsp;8"]
        ],
        *[
            section("Trip -1") + valid_html,
            valid_html + section("Trip 5"),
            "<h2>1</h2><h2>2</h2>" + section(None, record()) * 2,
        ],
        section(
            "Trip 8", record(note=entities, ramp=" <b>a</b>&amp;<!-- no -->b < c ")
        ),
        f"<!-- {valid_html} --><script>let old = '{valid_html}<!--';</script>{valid_html}<!-- never closed {valid_html}",
        valid_html.upper(),
        valid_html.replace("</td>", "").replace("</th>", "").replace("</tr>", ""),
        valid_html.replace("<td>", "<td title=\"a>b\" lang='x'\n>").replace(
            "<table>", "<TABLE border=1>"
        ),
        valid_html.replace("<tr><th>", "<thead><tr><th>").replace(
            "</th></tr>", "</thead><tbody>"
        ),
        valid_html.replace("<th>offs", "<th>ons").replace("<th>train", "<th>trip_id"),
        valid_html.replace("<td>27</td>", "", 1),
        valid_html.replace("<td>27</td>", "<td>27</td><td>28</td><td></td>"),
        valid_html.replace("</th></tr>", "</th></tr><tr></tr>"),
        valid_html.replace("<tr><td>5000</td>", "<tr><th>5000</th>", 1),
        valid_html[: valid_html.index("<td>101") + 6],
    ]


def _generate_pages(rng: random.Random) -> list[tuple]:
    def generate_html() -> str:
        trip_ids = rng.choices(
            ["7", "007", "8", "9", "12", "-1"], k=rng.randrange(1, 5)
        )
        return "".join(
            section(f"Trip {t}", rng.choice([record(), _random_record(rng)]), record())
            for t in trip_ids
        )

    responses = [(200, html) for html in _edge_case_pages()]
    responses += [
        (rng.choice([200] * 6 + [500, 404, None]), generate_html()) for _ in range(70)
    ]
    vehicles = ["5000"] * 4 + [
        "5001",
        "5002",
        "5003",
        "05003",
        "../up",
        "_x:y%2F",
        "6000",
    ]
    offset_seconds = [-1, 0, 0, 19.999999, 20, 41, -86400, 82799, 82800, 4 * 86400]
    return [
        (
            page_id,
            rng.choice(vehicles),
            MIDNIGHT + timedelta(seconds=rng.choice(offset_seconds)),
            *response,
        )
        for page_id, response in enumerate(responses)
    ]


def _edge_case_json_objects() -> list[str]:
    mixed_type_record = record(
        9007199254740993, ons=2.5, offs=0, flags=[1, {"a": None}], late=True, Ons="x"
    )
    duplicate_keys_json = (
        json.dumps(record("31", ons="bad"))[:-1]
        + ', "ons": "4", "note": "a", "note": null}'
    )
    return [
        json.dumps(mixed_type_record),
        duplicate_keys_json,
        json.dumps(record("32", **{"": "nameless"})),
    ]


def _generate_files(rng: random.Random) -> list[tuple]:
    texts = [*EDGE_CASE_FILES, *[f"[{text}]" for text in _edge_case_json_objects()]]
    texts += [
        json.dumps(records)
        for records in (
            [record("41"), record("41", ons="bad")],
            [record("42", ons="bad"), record("42"), record("43")],
            [record("44", service_key=...), record("44")],
            [record("45", service_key=...)],
            [record("046"), record("46", route_number="7"), record("46")],
            [record(None), record(...)],
        )
    ]
    texts += [
        json.dumps([record(str(1000 + n)), record(str(1001 + n))]) for n in range(12)
    ]
    texts += [
        json.dumps([_random_record(rng) for _ in range(rng.randrange(1, 6))], indent=2)
        for _ in range(55)
    ]
    file_names = [
        f"{vehicle}.json"
        for vehicle in (
            "5000",
            "5001",
            "5002",
            "05003",
            "5001 (1)",
            "",
            "_x:y%2F",
            "a/b*[1]é",
        )
    ]
    days = [
        DAY + timedelta(offset)
        for offset in (-9, -8, -7, -6, -5, -3, -2, -1, 0, 1, 2, 3, 6)
    ]
    file_keys = rng.sample(
        [(day, name) for day in days for name in file_names], len(texts)
    )
    wrong_suffix_files = [
        (DAY + timedelta(7), name, json.dumps([record()]))
        for name in ("5000.JSON", "5000.json.gz")
    ]
    return [
        (*file_key, text) for file_key, text in zip(file_keys, texts, strict=True)
    ] + wrong_suffix_files


def _generate_file_updates(rng: random.Random, files: list[tuple]) -> list[tuple]:
    """Generate new or replaced files, same-length edits, and rewrites with unchanged content."""
    same_length_edits = [
        (day, name, text.replace('"14"', '"15"')) for day, name, text in files[:15]
    ]
    return list(
        {
            file[:2]: file
            for file in [*_generate_files(rng)[::2], *same_length_edits, *files[15:25]]
        }.values()
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    contents = [
        *BAD_PAYLOADS,
        b"{}",
        b" \r\n{}\t",
        *[text.encode() for text in _edge_case_json_objects()],
    ]
    contents += [_random_record(rng) for _ in range(260)]
    deliveries = {}
    for message_id, content in enumerate(contents):
        publish_seconds = rng.randrange(-40, 40) * 100 + rng.choice(
            [0, 0, 0.000001, 19.5]
        )
        for lag in rng.sample(
            [0, 0.25, 0.5, -2, 21, 600, 600.000001, 90000], rng.choice([1, 1, 1, 2, 3])
        ):
            payload = None if rng.random() < 0.03 else content
            _, _, *delivery = make_message(
                message_id, publish_seconds + lag, payload, lag
            )
            deliveries[message_id, lag] = (message_id, *delivery)
    rows = list(deliveries.values())
    return rows + rng.sample(rows, 20)


def _generate_stop_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for batch in range(90):
        day = DAY + timedelta(rng.choice([0, 1, 2, 7, 8, 9]))
        vehicle = rng.randrange(5)
        route = rng.randrange(9)
        for seq in range(rng.randrange(1, 25)):
            if seq % 5 == 0:
                route += rng.random() < 0.06
                start_time = rng.randrange(4, 26) * 3600
                trip_id = rng.choice([*map(str, range(-1, 9)), "007"])
            ons = rng.randrange(6)
            scheduled_time = start_time + 60 * (seq % 5)
            arrival_time = scheduled_time + rng.choice(
                [-61, -60, 0, 0, 119, 120, 300, 301]
            )
            fields = record(
                trip_id,
                vehicle_number=vehicle,
                route_number=route,
                direction=seq // 5 % 2,
                service_key=rng.choice(
                    ["W"] * 8 + ["S", " u\xa0", "Saturday", "", None]
                ),
                ons=ons,
                offs=2 * ons + 1 if route == 3 else rng.randrange(6),
                train=batch,
                maximum_speed=rng.choice([*range(20, 40), -1, 200, 0.5]),
                stop_id=rng.choice(
                    [*range(4 * route, 4 * route + 5)] if route != 7 else [0, 900, 901]
                ),
                sched_time=scheduled_time,
                arrive_time=arrival_time,
                leave_time=arrival_time
                + rng.choice([4 + 3 * ons, 4 + 3 * ons, 0, 600, 601, -1]),
                note=rng.choice([None, "late"]),
            )
            if rng.random() < 0.15:
                fuzzed_field = rng.choice(
                    [name for name in fields if name not in ("ons", "offs")]
                )
                fields[fuzzed_field] = rng.choice(EDGE_CASE_NUMBERS + INVALID_NUMBERS)
            if rng.random() < 0.05 and route != 3:
                fields[rng.choice(["ons", "offs"])] = rng.choice(
                    ["-3", "1.5", "-0.5", "1e3", None, "n/a"]
                )
            raw_values = [
                None if fields[name] is None else str(fields[name])
                for name in schemas.STOP_ROWS_SCHEMA.names[3:]
            ]
            rows.append((f"batch-{batch}", seq * 3 - 4, day, *raw_values))
    replayed_rows = [(f"again-{batch}", *rest) for batch, *rest in rows[:40]]
    return rows + replayed_rows + rng.sample(rows, 30)


def _generate_stored_trips(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(
                [rng.randrange(1, 200), rng.randrange(1, 200), 1, 7, 0, -1, 2**63 - 1]
            ),
            rng.choice([14, 14, 14, 7, None]),
            rng.choice([5000, 5000, 5000, 5001, None]),
            rng.choice(
                ["Weekday"] * 9 + ["weekday", "", None, ' a"b\t', "two\nlines", "\r"]
            ),
            rng.choice(["Out", "Out", "Out", "Back", None]),
        )
        for _ in range(250)
    ]
    return [
        *rows,
        *rows[:30],
        trip(41),
        trip(41),
        trip(31),
        (31, None, None, None, None),
    ]
