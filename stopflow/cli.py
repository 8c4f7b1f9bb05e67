"""Command line for the jobs: `python -m stopflow <job> ...`, or `spark-submit stopflow/__main__.py ...`."""

import argparse
import logging
import os
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopflow.analytics.catalog import ANALYSES
from stopflow.functions.times import FLEET_TIME_ZONE
from stopflow.operators.landed import GatedFiles
from stopflow.operators.messages import BATCH_SECONDS
from stopflow.plans import (
    backfill,
    collect,
    curate,
    inventory,
    maintenance,
    publish,
    restore,
    routes,
    salvage,
)
from stopflow.queries.catalog import QUERIES
from stopflow.session import get_session
from stopflow.sinks import tsv
from stopflow.sinks.jdbc import DatabaseTripTable
from stopflow.sinks.table import Sink, open_trip_table
from stopflow.sources import feed
from stopflow.sources.landing import LandingFolder
from stopflow.sources.topic import FolderTopic, KafkaTopic, Topic
from stopflow.state import JobState
from stopflow.streaming.job import StreamJob
from stopflow.streaming.latest import UniqueTrips, VehicleLatest
from stopflow.streaming.monitors import PublishSessions, RouteActivity
from stopflow.streaming.subscriber import Subscriber, daily_archive
from stopflow.streaming.watcher import LandingWatcher

Job = Callable[[SparkSession, Namespace], None]

_MONITORS = {
    "unique-trips": UniqueTrips,
    "vehicle-latest": VehicleLatest,
    "route-activity": RouteActivity,
    "publish-sessions": PublishSessions,
}

_OPTIONS = {
    "roster": {"required": True, "help": "text file with one vehicle id per line"},
    "pages": {"required": True, "help": "Parquet table of fetched pages"},
    "landing": {"required": True, "help": "folder of day folders of JSON files"},
    "topic": {"required": True, "help": "topic folder, or topic name with --kafka"},
    "kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "trips": {"required": True, "help": "folder of the trip table, or a jdbc: URL"},
    "table": {"default": "trip", "help": "name of the trip table in the database"},
    "trip-folder": {"required": True, "help": "folder of the trip table"},
    "archive": {"required": True, "help": "folder for the archive"},
    "daily-archive": {"required": True, "help": "folder of the subscriber's archive"},
    "state": {
        "required": True,
        "help": "the job's own folder, for progress and reports",
    },
    "out": {"required": True, "help": "folder for the output"},
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "default: all days",
    },
    "files-per-load": {
        "type": int,
        "default": backfill.FILES_PER_LOAD,
        "help": "default: %(default)s",
    },
    "grace-seconds": {
        "type": int,
        "default": 0,
        "help": "how long to wait for a batch's stragglers",
    },
    "time-zone": {
        "default": FLEET_TIME_ZONE,
        "help": "zone of the local days (default: %(default)s)",
    },
    "batch-seconds": {
        "type": int,
        "default": BATCH_SECONDS,
        "help": "default: %(default)s",
    },
    "follow": {"action": "store_true", "help": "keep running until interrupted"},
    "kind": {"required": True, "choices": list(_MONITORS)},
    "stop-rows": {
        "required": True,
        "help": "Parquet table with a raw row for every stop",
    },
    "events": {"required": True, "help": "folder of the table of clean stop events"},
    "analyses": {
        "required": True,
        "nargs": "+",
        "choices": list(ANALYSES),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "feed": {"required": True, "help": "folder of the feed's Parquet tables"},
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
}

# Maps each JDBC property to the environment variable that supplies it.
_DATABASE_ENV_VARS = {"user": "STOPFLOW_DB_USER", "password": "STOPFLOW_DB_PASSWORD"}

_JOBS: dict[str, tuple[Job, list[str]]] = {}


def _register_job(name: str, options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options.split()
        return job

    return register


@_register_job("land", "roster pages landing state time-zone")
def _land(spark: SparkSession, args: Namespace) -> None:
    """Turn report pages into JSON files by day and vehicle."""
    landing = LandingFolder(spark, args.landing)
    state = JobState(spark, args.state)
    collect.land_pages(
        *_read_roster_and_pages(spark, args), landing, state, args.time_zone
    )


@_register_job("count", "landing state days")
def _count(spark: SparkSession, args: Namespace) -> None:
    """Print each day's landed files, undecodable files and records."""
    counts = inventory.count_landed_records(
        LandingFolder(spark, args.landing), JobState(spark, args.state), args.days
    )
    for row in counts.per_day.orderBy("service_date").collect():
        print(*row, sep="\t")


@_register_job("backfill", "landing trips table archive state days files-per-load")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the landed files that are new or have changed, and archive those accepted."""
    landing = LandingFolder(spark, args.landing)
    archive = LandingFolder(spark, args.archive)
    trip_sink = _create_trip_sink(spark, args)
    state = JobState(spark, args.state)
    backfill.backfill(
        landing, trip_sink, archive, state, args.days, args.files_per_load
    )


@_register_job("watch", "landing trips table archive state batch-seconds follow")
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load each file as it appears or changes in the landing folder."""
    landing = LandingFolder(spark, args.landing)
    archive = LandingFolder(spark, args.archive)
    _run_stream(
        LandingWatcher(
            landing,
            _create_trip_sink(spark, args),
            archive,
            JobState(spark, args.state),
        ),
        args,
    )


@_register_job("publish", "roster pages topic kafka state")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Turn report pages into one message per trip."""
    publish.publish_pages(
        *_read_roster_and_pages(spark, args),
        _topic(spark, args),
        JobState(spark, args.state),
    )


@_register_job(
    "subscribe",
    "topic kafka trips table archive state batch-seconds grace-seconds time-zone follow",
)
def _subscribe(spark: SparkSession, args: Namespace) -> None:
    """Load the topic in batches, and archive the validated rows by day."""
    topic = _topic(spark, args)
    trip_sink = _create_trip_sink(spark, args)
    state = JobState(spark, args.state)
    subscriber = Subscriber(
        topic,
        trip_sink,
        args.archive,
        state,
        args.batch_seconds,
        args.time_zone,
        args.grace_seconds,
    )
    if args.follow:
        subscriber.serve(_install_stop_handlers())
    else:
        subscriber.drain()


@_register_job("monitor", "kind topic kafka out state batch-seconds follow")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table from the topic in --out."""
    _run_stream(
        _MONITORS[args.kind](
            _topic(spark, args), args.out, JobState(spark, args.state)
        ),
        args,
    )


@_register_job("batch-route", "roster pages trips table out time-zone")
def _run_batch_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Land report pages and load them."""
    routes.run_batch_pipeline(
        *_read_roster_and_pages(spark, args),
        _create_trip_sink(spark, args),
        args.out,
        args.time_zone,
    )


@_register_job("stream-route", "roster pages trips table out batch-seconds time-zone")
def _run_streaming_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Publish report pages and consume the topic."""
    roster, pages = _read_roster_and_pages(spark, args)
    routes.run_stream_pipeline(
        roster,
        pages,
        _create_trip_sink(spark, args),
        args.out,
        args.batch_seconds,
        args.time_zone,
    )


@_register_job("salvage", "landing state days")
def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover the good trips of rejected files, from a landing folder or a backfill's quarantine."""
    files = LandingFolder(spark, args.landing).read(args.days)
    salvage.salvage_rejected_files(files, JobState(spark, args.state))


@_register_job("upsert", "landing trip-folder days")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed trips into the trip table by trip id."""
    files = LandingFolder(spark, args.landing).read(args.days)
    maintenance.upsert_trips(
        open_trip_table(spark, args.trip_folder), GatedFiles(files).trips()
    )


@_register_job("compact", "trip-folder out")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Leave one row per trip in the trip table, and move placeholder rows to --out."""
    maintenance.compact_trips(
        open_trip_table(spark, args.trip_folder), open_trip_table(spark, args.out)
    )


@_register_job("restore", "archive daily-archive trip-folder days")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Fill the trip table from the backfill's --archive and the subscriber's --daily-archive."""
    archives = LandingFolder(spark, args.archive), daily_archive(
        spark, args.daily_archive
    )
    restore.restore_trips(
        *archives, open_trip_table(spark, args.trip_folder), args.days
    )


@_register_job("export", "trips table out")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the trip table as tab-separated text."""
    tsv.export_trips(_create_trip_sink(spark, args).read(), args.out)


@_register_job("curate", "stop-rows events state")
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Clean an export of whole days into the table of stop events, in place of what it held for those days."""
    curate.write_stop_events(
        feed.read_stop_rows(spark, args.stop_rows),
        args.events,
        JobState(spark, args.state),
    )


@_register_job("analyse", "analyses events days out")
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run analyses on the table of stop events, and write each as Parquet under its name in --out."""
    events = curate.read_stop_events(spark, args.events, args.days)
    for name in dict.fromkeys(args.analyses):
        ANALYSES[name](events).write.parquet(f"{args.out}/{name}")


@_register_job("query", "name feed out")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of feed tables, and write its result as Parquet."""
    QUERIES[args.name](spark, args.feed).write.parquet(args.out)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "stopflow", description="Turn bus stop-event reports into trip tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stopflow").setLevel(logging.INFO)
    args.job(spark or get_session(), args)


def _read_roster_and_pages(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return feed.read_roster_file(spark, args.roster), feed.read_pages(spark, args.pages)


def _topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.topic, {"kafka.bootstrap.servers": args.kafka})
    return FolderTopic(spark, args.topic)


def _create_trip_sink(spark: SparkSession, args: Namespace) -> Sink:
    if not args.trips.startswith("jdbc:"):
        return open_trip_table(spark, args.trips)
    properties = {
        name: os.environ[env_var]
        for name, env_var in _DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    table = DatabaseTripTable(spark, args.trips, args.table, properties)
    table.create_missing_tables()
    return table


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.follow:
        job.follow(args.batch_seconds, _install_stop_handlers())
    else:
        job.catch_up()


def _install_stop_handlers() -> Callable[[object], bool]:
    """Trap SIGINT and SIGTERM for graceful shutdown, and return a predicate that checks if either was received."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    return lambda _: stop_requested.is_set()
