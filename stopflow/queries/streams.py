"""Queries on the topic. All except the delivery report consume every available message as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.operators import messages
from stopflow.operators.recovery import recover_dead_letters
from stopflow.plans import drills
from stopflow.reports.delivery import summarize_daily_outputs, build_delivery_report
from stopflow.schemas import TRIP_SCHEMA, UTC_TIME
from stopflow.sinks.table import open_trip_table
from stopflow.sources.feed import Feed
from stopflow.sources.topic import FolderTopic
from stopflow.state import JobState
from stopflow.streaming.job import StreamTable
from stopflow.streaming.latest import UniqueTrips, VehicleLatest
from stopflow.streaming.monitors import PublishSessions, RouteActivity, TripCheck
from stopflow.streaming.subscriber import Subscriber
from stopflow.workspace import new_scratch_folder

_NUM_MICRO_BATCHES = 3


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw record of every successfully decoded message."""
    records_df = messages.extract_message_records(
        messages.decode(Feed(spark, folder).topic().stream())
    )
    return _stored(
        records_df.select("message_id", "published_at", "received_at", "record"),
        "records",
    )


def message_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that fail to decode, with their raw payload and failure reason."""
    return _stored(
        messages.dead_letters(messages.decode(Feed(spark, folder).topic().stream())),
        "dead-letters",
    )


def dead_letter_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover trip records from dead-letter messages using lenient parsing."""
    dead_letters_df = messages.dead_letters(
        messages.decode(Feed(spark, folder).topic().stream())
    )
    return _stored(recover_dead_letters(dead_letters_df), "recovered")


def stream_trip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming trip as new, known, or in conflict with the trip table."""
    feed = Feed(spark, folder)
    job = TripCheck(
        feed.topic(),
        feed.stored_trips(),
        new_scratch_folder(spark, "checks"),
        JobState.fresh(spark, "monitor"),
    )
    job.catch_up()
    return job.checks.read()


def message_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the topic's redelivery count and delivery latency per day."""
    return build_delivery_report(Feed(spark, folder).topic().read())


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Run the subscriber against an empty trip table and return that table."""
    subscriber = _create_subscriber(Feed(spark, folder).topic())
    subscriber.drain()
    return _read_batch_trips(subscriber)


def stream_trips_live(spark: SparkSession, folder: str) -> DataFrame:
    """Run the subscriber as a wall-clock service, stop it after its first micro-batch, and return its trips."""
    subscriber = _create_subscriber(Feed(spark, folder).topic())
    subscriber.serve(should_stop=lambda query: query.lastProgress is not None)
    return _read_batch_trips(subscriber)


def daily_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Run the subscriber and return its archive of validated rows."""
    subscriber = _create_subscriber(Feed(spark, folder).topic())
    subscriber.drain()
    return subscriber.archive.read()


def stream_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the subscriber and return each batch's outcome with a breakdown of its messages by destination."""
    subscriber = _create_subscriber(Feed(spark, folder).topic())
    subscriber.drain()
    return subscriber.accounts.read()


def stream_trips_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop, crash and restart the subscriber, then return its trips with their archived row counts."""
    subscriber = drills.subscribe_with_restarts(
        Feed(spark, folder).topic().read(),
        FolderTopic(spark, new_scratch_folder(spark, "topic")),
        open_trip_table(spark, new_scratch_folder(spark, "trips")),
        new_scratch_folder(spark, "daily"),
        JobState.fresh(spark, "subscriber"),
    )
    return _read_trips_with_archive_counts(subscriber)


def stream_trips_late_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Replay messages to the subscriber out of order and return its trips with their archived row counts."""
    batch_index = F.pmod(
        F.xxhash64("message_id", "received_at"), F.lit(_NUM_MICRO_BATCHES)
    )
    micro_batches = [
        Feed(spark, folder).topic().read().filter(batch_index == i)
        for i in range(_NUM_MICRO_BATCHES)
    ]
    return _read_trips_with_archive_counts(
        _replay_micro_batches(spark, micro_batches, Subscriber.drain)
    )


def stream_housekeeping(spark: SparkSession, folder: str) -> DataFrame:
    """Replay messages in order so the subscriber compacts each completed day, and return daily output counts."""
    deliveries_df = Feed(spark, folder).topic().read()
    received_at = F.col("received_at")
    boundaries = (
        deliveries_df.agg(
            F.percentile_approx(
                received_at,
                [i / _NUM_MICRO_BATCHES for i in range(1, _NUM_MICRO_BATCHES)],
            )
        ).first()[0]
        or []
    )
    batch_index = sum(
        (
            (received_at > F.lit(str(boundary)).cast(UTC_TIME)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    subscriber = _replay_micro_batches(
        spark,
        [deliveries_df.filter(batch_index == i) for i in range(_NUM_MICRO_BATCHES)],
        Subscriber.catch_up,
    )
    subscriber.drain()
    subscriber.merge_days()
    tables = (
        subscriber.trips,
        subscriber.archive,
        subscriber.quarantine,
        subscriber.dead_letters,
    )
    return summarize_daily_outputs(*[table.read() for table in tables])


def stream_unique_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the topic's trips, keeping the first valid delivery of each."""
    job = UniqueTrips(
        Feed(spark, folder).topic(),
        new_scratch_folder(spark, "trips"),
        JobState.fresh(spark, "unique"),
    )
    job.catch_up()
    return job.trips.read().drop("seq")


def stream_vehicle_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently published trip for each vehicle."""
    state = JobState.fresh(spark, "latest")
    job = VehicleLatest(
        Feed(spark, folder).topic(), new_scratch_folder(spark, "vehicles"), state
    )
    job.catch_up()
    return job.vehicles.read().select(*TRIP_SCHEMA.names, "message_id", "published_at")


def stream_route_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and boardings per route in five-minute windows, reporting late messages separately."""
    state = JobState.fresh(spark, "monitor")
    job = RouteActivity(
        Feed(spark, folder).topic(), new_scratch_folder(spark, "activity"), state
    )
    job.catch_up()
    return job.activity.read()


def stream_publish_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each vehicle's published messages to detect reruns and runaway polling."""
    state = JobState.fresh(spark, "monitor")
    job = PublishSessions(
        Feed(spark, folder).topic(), new_scratch_folder(spark, "sessions"), state
    )
    job.catch_up()
    return job.sessions.read()


def _stored(stream_df: DataFrame, name: str) -> DataFrame:
    spark = stream_df.sparkSession
    table = StreamTable(
        stream_df, new_scratch_folder(spark, name), JobState.fresh(spark, "stream")
    )
    table.catch_up()
    return table.read()


def _create_subscriber(topic: FolderTopic) -> Subscriber:
    spark = topic.spark
    trip_table = open_trip_table(spark, new_scratch_folder(spark, "trips"))
    state = JobState.fresh(spark, "subscriber")
    return Subscriber(topic, trip_table, new_scratch_folder(spark, "daily"), state)


def _replay_micro_batches(
    spark: SparkSession, reads: list[DataFrame], consume: Callable[[Subscriber], None]
) -> Subscriber:
    """Publish and consume each micro-batch in `reads` in turn with a new subscriber, and return the subscriber."""
    topic = FolderTopic(spark, new_scratch_folder(spark, "topic"))
    subscriber = _create_subscriber(topic)
    for batch_df in reads:
        topic.publish(batch_df)
        consume(subscriber)
    return subscriber


def _read_trips_with_archive_counts(subscriber: Subscriber) -> DataFrame:
    join_keys = ["batch_start", "trip_id"]
    archive_counts_df = (
        subscriber.archive.read()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("archive_rows"))
    )
    return (
        _read_batch_trips(subscriber)
        .join(archive_counts_df, join_keys, "left")
        .fillna({"archive_rows": 0})
    )


def _read_batch_trips(subscriber: Subscriber) -> DataFrame:
    return subscriber.trips.read().select("batch_start", *TRIP_SCHEMA.names)
