"""Streaming jobs must produce the same tables regardless of message order, micro-batch boundaries or restarts."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from stopflow.schemas import MESSAGES_SCHEMA, TRIP_SCHEMA
from stopflow.sinks.table import FileTable
from stopflow.sources.topic import FolderTopic, from_kafka, to_kafka
from stopflow.streaming.job import filter_by_matching_ids
from stopflow.streaming.latest import UniqueTrips, VehicleLatest
from stopflow.streaming.monitors import PublishSessions, RouteActivity
from tests.support.compare import assert_same_rows
from tests.support.made_up import MIDNIGHT, create_df, make_message, record


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr("stopflow.sinks.table.COMPACT_EVERY", 2)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def publish_messages(topic: FolderTopic, *messages: tuple) -> None:
    topic.publish(create_df(topic.spark, list(messages), MESSAGES_SCHEMA))


def stored_ids(job) -> list[int]:
    return sorted(row.trip_id for row in job.trips.read().collect())


@pytest.mark.parametrize(
    ("job_type", "table", "column", "total"),
    [
        (UniqueTrips, "trips", "trip_id", 1 + 2),
        (VehicleLatest, "vehicles", "trip_id", 2),
        (RouteActivity, "activity", "messages", 2),
        (PublishSessions, "sessions", "deliveries", 3),
    ],
)
def test_micro_batch_replay_is_idempotent(
    topic, tmp_path, state, monkeypatch, job_type, table, column, total
):
    def create_job():
        return job_type(topic, str(tmp_path / "out"), state)

    def append_then_fail(self, *args, original_append=FileTable.append, **kwargs):
        original_append(self, *args, **kwargs)
        if Path(str(self.path)).name == "out":
            raise RuntimeError("power cut")

    publish_messages(topic, make_message(1, 50, record("1"), lag=40))
    create_job().catch_up()
    publish_messages(
        topic, make_message(1, 11, record("1")), make_message(2, 12, record("2"))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileTable, "append", append_then_fail)
        create_job().catch_up()
    create_job().catch_up()
    assert getattr(create_job(), table).read().agg(F.sum(column)).first()[0] == total


def test_lookup_returns_only_ids_in_micro_batch(spark):
    ids = [5, 6, *[10**6 * step for step in range(1, 50)], 2**62]
    stored_df = spark.range(0, 10**8, 5).union(spark.range(2**62, 2**62 + 1))
    matched_df = filter_by_matching_ids(
        stored_df,
        create_df(spark, [(row_id,) for row_id in ids], stored_df.schema),
        "id",
    )
    assert_same_rows(matched_df, [(row_id,) for row_id in ids if row_id != 6])


def test_kafka_round_trips_envelope_and_falls_back_to_offset_and_partition(spark):
    page_id = 17
    seq = 2
    fetched_at = MIDNIGHT.replace(hour=2, microsecond=1)
    produced_df = to_kafka(
        create_df(
            spark, [(page_id, seq, fetched_at, fetched_at, b"{}")], MESSAGES_SCHEMA
        )
    )
    kafka_timestamp = F.lit("2026-03-08T08:00:00.123Z").cast("timestamp")
    kafka_df = produced_df.withColumns(
        {"partition": F.lit(3), "offset": F.lit(2**40), "timestamp": kafka_timestamp}
    )
    expected_timestamp = MIDNIGHT.replace(microsecond=123_000)
    assert_same_rows(
        from_kafka(kafka_df), [(page_id, seq, fetched_at, expected_timestamp, b"{}")]
    )
    no_headers_df = kafka_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert_same_rows(
        from_kafka(no_headers_df),
        [(2**40, 3, expected_timestamp, expected_timestamp, b"{}")],
    )
