"""Tests for the three loader steps, using batches small enough to verify by hand."""

import pytest

from stopflow.operators.gate import ROW_BATCH_SPEC, Gate
from stopflow.schemas import LONG, RECORD_TYPE, STOP_ROWS_SCHEMA, TEXT, schema
from tests.support.compare import assert_same_rows
from tests.support.made_up import create_df, record, trip

# Maps each batch ID to its input records and expected trips.
BATCHES = {
    "a bad later repeat is harmless": ([record("7"), record("7", ons="x")], [trip(7)]),
    "a bad first row is fatal": ([record("7", ons="x"), record("7"), record("8")], []),
    "spellings of an id merge": (
        [record("007", route_number="9"), record("7")],
        [trip(7, route_id=9)],
    ),
    "a bad row under another spelling is fatal": (
        [record("7"), record("007", train=None)],
        [],
    ),
    "placeholder ids stay": ([record("-1"), record("0")], [trip(-1), trip(0)]),
    "a missing id is fatal": ([record("7"), record(...)], []),
    "a service key that no record names is fatal": ([record("7", service_key=...)], []),
    "a dropped repeat may name it": (
        [record("7", service_key=...), record("7", service_key=None)],
        [trip(7)],
    ),
}


@pytest.fixture(scope="module")
def gate(spark) -> Gate:
    rows = [
        (batch_id, seq, raw)
        for batch_id, (records, _) in BATCHES.items()
        for seq, raw in enumerate(records)
    ]
    records_df = create_df(
        spark, rows[::-1], schema(batch_id=TEXT, seq=LONG, record=RECORD_TYPE)
    ).repartition(3)
    return Gate.for_records(records_df, ROW_BATCH_SPEC)


def test_batch_loads_all_trips_or_none(gate):
    assert_same_rows(
        gate.trips(),
        [(batch_id, *row) for batch_id, (_, trips) in BATCHES.items() for row in trips],
    )


def test_record_counts_reconcile_per_batch(gate):
    for batch_id, outcome, read_count, *category_counts in gate.accounts().collect():
        records, trips = BATCHES[batch_id]
        assert (outcome, category_counts[-1]) == (
            "loaded" if trips else "rejected",
            len(trips),
        )
        assert read_count == sum(category_counts) == len(records)
