"""Streaming jobs that monitor the feed: trip reconciliation, and window and session aggregates by publish time.

Messages can arrive days late and must still be counted, so no watermark is used. Instead, each micro-batch
recomputes only the affected windows or sessions and replaces them in the result table. It reads only the day or
ID-range partitions that contain them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stopflow.functions.numbers import to_id
from stopflow.functions.once import with_materialized_columns
from stopflow.functions.times import interval_start, seconds_between
from stopflow.operators.messages import (
    decode,
    extract_message_records,
    validate_messages,
)
from stopflow.operators.skew import join_skewed
from stopflow.operators.trips import with_stored_status
from stopflow.operators.validation import select_valid_trips, rename_trip_columns
from stopflow.paths import SharedPath
from stopflow.schemas import DOUBLE, LONG, TEXT, TRIP_SCHEMA, UTC_TIME, schema
from stopflow.sinks.sections import partition_by_day, partition_by_id_range, day_section
from stopflow.sinks.table import FileTable
from stopflow.sources.topic import Topic
from stopflow.state import JobState
from stopflow.streaming.job import (
    StreamJob,
    read_matching_rows,
    foreach_micro_batch,
    filter_by_matching_ids,
)
from stopflow.streaming.latest import FirstDeliveries
from stopflow.workspace import materialize, stage

_ARRIVAL_SCHEMA = schema(schema(message_id=LONG, received_at=UTC_TIME), TRIP_SCHEMA)

_WINDOW_KEY_SCHEMA = schema(window_start=UTC_TIME, route_id=LONG)
_ACTIVITY_SCHEMA = schema(
    _WINDOW_KEY_SCHEMA, messages=LONG, late_messages=LONG, ons=DOUBLE
)
_COUNTED_MESSAGE_SCHEMA = schema(
    _WINDOW_KEY_SCHEMA,
    message_id=LONG,
    seq=LONG,
    published_at=UTC_TIME,
    received_at=UTC_TIME,
    ons=DOUBLE,
)

_SESSION_KEY_SCHEMA = schema(vehicle_id=LONG, session_start=UTC_TIME)
_SESSION_SCHEMA = schema(
    _SESSION_KEY_SCHEMA,
    session_end=UTC_TIME,
    deliveries=LONG,
    messages=LONG,
    trips=LONG,
)
_VEHICLE_EVENT_SCHEMA = schema(
    vehicle_id=LONG, published_at=UTC_TIME, message_id=LONG, seq=LONG, trip_id=LONG
)


class TripCheck(StreamJob):
    """Classifies each incoming trip as new, known or conflicting by comparing it with `stored_df`."""

    def __init__(
        self, topic: Topic, stored_df: DataFrame, table_folder: str, state: JobState
    ):
        super().__init__(state)
        folder = SharedPath(state.spark, table_folder)
        self.checks = FileTable(
            folder,
            schema(_ARRIVAL_SCHEMA, status=TEXT),
            section=partition_by_day("received_at"),
        )
        self._topic = topic
        self._stored = stored_df

    def _writer(self) -> DataStreamWriter:
        trips_df = select_valid_trips(validate_messages(self._topic.stream()))
        return foreach_micro_batch(
            trips_df.select(_ARRIVAL_SCHEMA.names), self._take_read
        )

    def _take_read(self, batch_df: DataFrame, batch_id: int) -> None:
        trips_df = materialize(batch_df)
        stored_df = materialize(
            filter_by_matching_ids(
                self._stored.select(TRIP_SCHEMA.names), trips_df, "trip_id"
            ).distinct()
        )
        self.checks.upsert(
            with_stored_status(trips_df, stored_df), self.state.load(batch_id)
        )


class RouteActivity(StreamJob):
    """Aggregates valid messages and their boardings per route and window, counting late messages separately.

    Messages are deduplicated by keeping the earliest valid delivery.
    """

    def __init__(
        self,
        topic: Topic,
        table_folder: str,
        state: JobState,
        window_seconds: int = 300,
        late_after_seconds: int = 600,
    ):
        super().__init__(state)
        message_key = ["message_id", "seq"]
        day_partition = partition_by_day("window_start")
        self.activity = FileTable(
            SharedPath(state.spark, table_folder),
            _ACTIVITY_SCHEMA,
            key=_WINDOW_KEY_SCHEMA.names,
            section=day_partition,
        )
        # Store the counted deliveries twice, to support lookups by message and by window.
        self._counted = state.table(
            "counted",
            _COUNTED_MESSAGE_SCHEMA,
            key=message_key,
            section=partition_by_id_range("message_id"),
        )
        self._by_window = state.table(
            "by_window",
            _COUNTED_MESSAGE_SCHEMA,
            key=["window_start", *message_key],
            section=day_partition,
        )
        self._topic = topic
        self._window_seconds = window_seconds
        self._late_after_seconds = late_after_seconds

    def _writer(self) -> DataStreamWriter:
        valid_df = rename_trip_columns(
            validate_messages(self._topic.stream()).filter("valid")
        )
        windowed_df = valid_df.withColumn(
            "window_start", interval_start(F.col("published_at"), self._window_seconds)
        )
        return foreach_micro_batch(
            windowed_df.select(_COUNTED_MESSAGE_SCHEMA.names), self._take_read
        )

    def _take_read(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit `_counted` last, so a micro-batch retried before that commit computes the same changes.
        load_id = self.state.load(batch_id)
        if self._counted.has(load_id):
            return
        changes = FirstDeliveries.among(batch_df, self._counted)
        self._by_window.upsert(changes.winners, load_id, replaces=changes.displaced)
        if self._counted.is_unused():
            self.activity.append(self._totals(changes.winners), load_id)
        else:
            changed_df = (
                changes.winners
                if changes.displaced is None
                else changes.winners.union(changes.displaced)
            )
            totals_df = self._totals(
                read_matching_rows(
                    self._by_window, changed_df, _WINDOW_KEY_SCHEMA.names
                )
            )
            self.activity.upsert(
                totals_df,
                load_id,
                replaces=changed_df.select(_WINDOW_KEY_SCHEMA.names).distinct(),
            )
        changes.commit(load_id)

    def _totals(self, messages_df: DataFrame) -> DataFrame:
        is_late = (
            seconds_between(F.col("published_at"), F.col("received_at"))
            > self._late_after_seconds
        )
        return messages_df.groupBy(_WINDOW_KEY_SCHEMA.names).agg(
            F.count_if(~is_late).alias("messages"),
            F.count_if(is_late).alias("late_messages"),
            F.sum(F.when(is_late, 0.0).otherwise(F.col("ons"))).alias("ons"),
        )


class PublishSessions(StreamJob):
    """Groups each vehicle's messages into sessions. A late message may merge two sessions."""

    def __init__(
        self, topic: Topic, table_folder: str, state: JobState, gap_seconds: int = 300
    ):
        super().__init__(state)
        folder = SharedPath(state.spark, table_folder)
        self.sessions = FileTable(
            folder,
            _SESSION_SCHEMA,
            key=["vehicle_id", "session_end"],
            section=partition_by_day("session_end"),
        )
        self._sightings = state.table(
            "sightings", _VEHICLE_EVENT_SCHEMA, section=partition_by_day("published_at")
        )
        self._topic = topic
        self._gap_seconds = gap_seconds

    def _writer(self) -> DataStreamWriter:
        record = F.col("record")
        events_df = with_materialized_columns(
            extract_message_records(decode(self._topic.stream())),
            vehicle_id=to_id(record["vehicle_number"]),
            trip_id=to_id(record["trip_id"]),
        )
        events_df = events_df.filter(F.isnotnull("vehicle_id")).select(
            _VEHICLE_EVENT_SCHEMA.names
        )
        return foreach_micro_batch(events_df, self._take_read)

    def _take_read(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = self.state.load(batch_id)
        self._sightings.upsert(batch_df, load_id)
        new_events_df = self._sightings.read_loads([load_id])
        if self.sessions.is_unused():
            self.sessions.append(sessionize(new_events_df, self._gap_seconds), load_id)
            return
        event_time = F.col("published_at")
        gap = F.make_dt_interval(secs=F.lit(self._gap_seconds))
        new_ranges_df, vehicle_count = stage(
            _compute_vehicle_time_ranges(new_events_df, event_time, event_time)
        )
        if not vehicle_count:
            return
        first_day = new_ranges_df.agg(_epoch_day(F.min("since") - gap)).first()[0]
        candidate_sessions_df = self.sessions.read(
            range(first_day, day_section(date.max) + 1)
        )
        is_within_gap = (F.col("session_end") >= F.col("since") - gap) & (
            F.col("session_start") <= F.col("until") + gap
        )
        affected_sessions_df = materialize(
            join_skewed(candidate_sessions_df, new_ranges_df, ["vehicle_id"]).filter(
                is_within_gap
            )
        )
        old_ranges_df = _compute_vehicle_time_ranges(
            affected_sessions_df, F.col("session_start"), F.col("session_end")
        )
        merged_ranges_df, _ = stage(
            _compute_vehicle_time_ranges(
                new_ranges_df.union(old_ranges_df), F.col("since"), F.col("until")
            )
        )

        first_day, last_day = merged_ranges_df.agg(
            _epoch_day(F.min("since")), _epoch_day(F.max("until"))
        ).first()
        candidate_events_df = join_skewed(
            self._sightings.read(range(first_day, last_day + 1)),
            merged_ranges_df,
            ["vehicle_id"],
        )
        affected_events_df = candidate_events_df.filter(
            event_time.between(F.col("since"), F.col("until"))
        )
        self.sessions.upsert(
            sessionize(affected_events_df, self._gap_seconds),
            load_id,
            replaces=affected_sessions_df,
        )


def sessionize(events_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Group each vehicle's messages into sessions in which consecutive messages are at most `gap_seconds` apart.

    A time bucket of that length can't contain a session gap, so the window functions run over buckets rather than
    messages. This limits skew: a vehicle's bucket count is bounded by elapsed time, whatever its message volume.
    """
    bucketed_df = events_df.withColumn(
        "slot", interval_start(F.col("published_at"), gap_seconds)
    )
    buckets_df = bucketed_df.groupBy("vehicle_id", "slot").agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last")
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
    is_same_session = (
        seconds_between(F.lag("last").over(vehicle_window), F.col("first"))
        <= gap_seconds
    )
    boundaries_df = buckets_df.withColumn(
        "begins", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    session_starts_df = boundaries_df.select(
        "vehicle_id",
        "slot",
        F.max("begins").over(vehicle_window).alias("session_start"),
    )
    return (
        join_skewed(bucketed_df, session_starts_df, ["vehicle_id", "slot"])
        .groupBy(_SESSION_KEY_SCHEMA.names)
        .agg(
            F.max("published_at").alias("session_end"),
            F.count("*").alias("deliveries"),
            F.count_distinct(F.struct("message_id", "seq")).alias("messages"),
            F.count_distinct("trip_id").alias("trips"),
        )
    )


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _compute_vehicle_time_ranges(
    df: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    return df.groupBy("vehicle_id").agg(
        F.min(start_time).alias("since"), F.max(end_time).alias("until")
    )
