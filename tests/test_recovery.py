"""Tests for recovering records from rejected input, using deliberately corrupted synthetic payloads."""

import json

from stopflow.operators.messages import dead_letters, decode
from stopflow.operators.recovery import recover_dead_letters
from stopflow.queries.files import bad_file_recovery
from stopflow.queries.streams import dead_letter_recovery
from stopflow.schemas import MESSAGES_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.made_up import create_df, make_message, record

ORIGINAL_RECORD = record(note='café {closed}, "sorry"')
ORIGINAL_JSON = json.dumps(ORIGINAL_RECORD, ensure_ascii=False)

# Pairs of (corrupt payload, number of recoverable copies of the original record).
PAYLOADS = [
    (ORIGINAL_JSON.encode("latin-1"), 1),
    (ORIGINAL_JSON.encode("utf-8-sig"), 1),
    (b"\xff\xfe" + f"{ORIGINAL_JSON}\U0001f68c".encode("utf-16-le"), 1),
    (b"\xfe\xff" + f"{ORIGINAL_JSON}\U0001f68c".encode("utf-16-be"), 1),
    (repr(ORIGINAL_RECORD).encode(), 1),
    (f"[{ORIGINAL_JSON}, 5, {{}}]".encode(), 1),
    (f"{ORIGINAL_JSON}{ORIGINAL_JSON}\n{ORIGINAL_JSON[:-9]}".encode(), 2),
    (ORIGINAL_JSON.encode("utf-16")[:-1], 0),
    (b"\xff\xfe\x00\xd8", 0),
    (ORIGINAL_JSON[:-1].encode(), 0),
    (None, 0),
]


def test_recovers_original_record_from_corrupt_payloads(spark):
    messages_df = create_df(
        spark,
        [
            make_message(message_id, 0, payload)
            for message_id, (payload, _) in enumerate(PAYLOADS)
        ],
        MESSAGES_SCHEMA,
    )
    recovered_df = recover_dead_letters(dead_letters(decode(messages_df))).select(
        "message_id", "seq", "record"
    )
    expected = [
        (message_id, seq, ORIGINAL_RECORD)
        for message_id, (_, count) in enumerate(PAYLOADS)
        for seq in range(count)
    ]
    assert_same_rows(recovered_df, expected)
