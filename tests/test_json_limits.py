"""Valid JSON must parse unchanged regardless of nesting depth, key length or numeric precision. Inputs are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopflow.functions import nested_json
from stopflow.queries import files, streams
from stopflow.schemas import RECORD_TYPE
from tests.support import made_up, plain
from tests.support.compare import assert_same_rows
from tests.support.made_up import DAY, MIDNIGHT

RECORDS = [
    {"deep": "[" * 50_000 + "]" * 50_000},
    {"deep": '{"a":' * 1100 + "1" + "}" * 1100, "flag": "true"},
    {"n" * 60_000: "1"},
    {"place": '{"lat":45.523064000000005}', "id": "9007199254740993.0"},
    {"readings": '[1e999, 0.12345678901234567890123, "]"]'},
]
JSON_TEXTS = [
    "{" + ", ".join(f'"{name}": {value}' for name, value in record.items()) + "}"
    for record in RECORDS
]
MALFORMED_JSON = [
    '{"deep": ' + "[" * 1100 + "]" * 1099 + "}",
    '{"a": [1,]}',
    "{[1]: 2}",
    '{"a": [NaN]}',
    '{"a": [1}]',
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    feed_dir = tmp_path_factory.mktemp("feed")
    payloads = list(enumerate(JSON_TEXTS + MALFORMED_JSON))
    deep_array = (len(payloads), "[" * 2000 + "]" * 2000)
    tables = {
        "landing_files": [
            (DAY, f"{index}.json", f"[{text}]") for index, text in payloads
        ],
        "stop_messages": [
            (index, MIDNIGHT, MIDNIGHT, text.encode())
            for index, text in [*payloads, deep_array]
        ],
    }
    made_up.write_tables(feed_dir, tables)
    return str(feed_dir)


def test_files_are_scanned_and_counted(spark, folder):
    assert_same_rows(files.landing_scan(spark, folder).select("record"), zip(RECORDS))
    assert_same_rows(
        files.landing_record_count(spark, folder),
        [(DAY, len(JSON_TEXTS + MALFORMED_JSON), len(MALFORMED_JSON), len(JSON_TEXTS))],
    )


def test_messages_are_decoded(spark, folder):
    assert_same_rows(
        streams.message_decode(spark, folder).select("record"), zip(RECORDS)
    )
    reasons_df = streams.message_dead_letters(spark, folder).select("reason")
    assert_same_rows(
        reasons_df, zip(["bad_json"] * len(MALFORMED_JSON) + ["not_an_object"])
    )


@given(
    st.lists(
        st.sampled_from(
            [*"{}[],: 1", "[]", "{}", '"a"', '"a":', '"]"', '"', "\\", "null"]
        ),
        max_size=8,
    )
)
def test_fallback_parser_matches_standard_json_validation(tokens):
    text = '{"a":' + "".join(tokens) + "}"
    parsed, (expected, _) = nested_json.parse(text, RECORD_TYPE), plain.decode(
        text.encode()
    )
    assert (parsed is None) == (expected is None)
    if parsed and isinstance(value := json.loads(text)["a"], list | dict):
        assert json.loads(parsed["a"]) == value
