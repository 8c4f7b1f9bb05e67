"""Streaming jobs that deduplicate by key, keeping each trip's first delivery or each vehicle's latest trip."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stopflow.operators.messages import DELIVERY_ORDER, validate_messages
from stopflow.operators.skew import best_per_key, join_skewed
from stopflow.operators.validation import select_valid_trips
from stopflow.paths import SharedPath
from stopflow.schemas import (
    LONG,
    TEXT_ARRAY,
    RECORD_TYPE,
    TRIP_SCHEMA,
    UTC_TIME,
    schema,
)
from stopflow.sinks.sections import partition_by_day, partition_by_id_range
from stopflow.sinks.table import FileTable, LoadId
from stopflow.sources.topic import Topic
from stopflow.state import JobState
from stopflow.streaming.job import StreamJob, read_matching_rows, foreach_micro_batch
from stopflow.workspace import materialize, run_concurrently, materialize_if_nonempty

_DELIVERY_SCHEMA = schema(message_id=LONG, seq=LONG, received_at=UTC_TIME)


@dataclass(frozen=True)
class FirstDeliveries:
    """The changes one micro-batch makes to a table that holds the earliest delivery per key.

    The table itself serves as the deduplication state. Duplicates can arrive arbitrarily late, so a state store
    could never evict a key and would grow into a redundant copy of the table.
    """

    table: FileTable
    winners: DataFrame
    displaced: DataFrame | None

    @classmethod
    def among(cls, deliveries_df: DataFrame, table: FileTable) -> "FirstDeliveries":
        key_cols, columns = table.key, table.schema.names
        earliest_df = materialize(
            best_per_key(
                deliveries_df.select(columns), key_cols, DELIVERY_ORDER
            ).select(columns)
        )
        if table.is_unused():
            return cls(table, earliest_df, None)
        stored_df = read_matching_rows(table, earliest_df, key_cols).select(
            *key_cols, F.struct(*columns).alias("stored")
        )
        is_earlier = F.struct(*DELIVERY_ORDER) < F.struct(
            *[f"stored.{name}" for name in DELIVERY_ORDER]
        )
        upserts_df = materialize(
            join_skewed(earliest_df, stored_df, key_cols, "left").filter(
                F.isnull("stored") | is_earlier
            )
        )
        replaced_df = upserts_df.filter(F.isnotnull("stored")).select("stored.*")
        return cls(
            table, upserts_df.select(columns), materialize_if_nonempty(replaced_df)
        )

    def commit(self, load_id: LoadId) -> None:
        self.table.upsert(self.winners, load_id, replaces=self.displaced)


class UniqueTrips(StreamJob):
    """Deduplicates trips, keeping the first valid delivery. Invalid messages are quarantined individually."""

    def __init__(self, topic: Topic, table_folder: str, state: JobState):
        super().__init__(state)
        folder = SharedPath(state.spark, table_folder)
        quarantine_schema = schema(
            _DELIVERY_SCHEMA, record=RECORD_TYPE, failed=TEXT_ARRAY
        )
        self.trips = FileTable(
            folder,
            schema(TRIP_SCHEMA, _DELIVERY_SCHEMA),
            key=["trip_id"],
            section=partition_by_id_range("trip_id"),
        )
        self.quarantine = state.table(
            "quarantine", quarantine_schema, section=partition_by_day("received_at")
        )
        self._topic = topic

    def _writer(self) -> DataStreamWriter:
        validated_df = validate_messages(self._topic.stream()).drop("extras")
        invalid_record = F.when(~F.col("valid"), F.col("record"))
        return foreach_micro_batch(
            validated_df.withColumn("record", invalid_record), self._take_read
        )

    def _take_read(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(batch_df)
        load_id = self.state.load(batch_id)
        run_concurrently(
            self.state.spark,
            lambda: FirstDeliveries.among(
                select_valid_trips(validated_df), self.trips
            ).commit(load_id),
            lambda: self.quarantine.upsert(
                validated_df.filter(~F.col("valid")), load_id
            ),
        )


class VehicleLatest(StreamJob):
    """Keeps each vehicle's most recently published trip. The state store holds one row per vehicle."""

    ORDER = ("published_at", "message_id", "seq", "received_at")

    def __init__(self, topic: Topic, table_folder: str, state: JobState):
        super().__init__(state)
        table_schema = schema(TRIP_SCHEMA, _DELIVERY_SCHEMA, published_at=UTC_TIME)
        self.vehicles = FileTable(
            SharedPath(state.spark, table_folder), table_schema, key=["vehicle_id"]
        )
        self._topic = topic

    def _writer(self) -> DataStreamWriter:
        trips_df = select_valid_trips(validate_messages(self._topic.stream())).select(
            self.vehicles.schema.names
        )
        latest_df = best_per_key(trips_df, self.vehicles.key, self.ORDER, latest=True)
        return foreach_micro_batch(latest_df, self._upsert).outputMode("update")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        self.vehicles.upsert(updates_df, self.state.load(batch_id), replaces=updates_df)
