"""Queries on the stored trip table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.analytics.sketches import TripIdFilter
from stopflow.functions.times import local_date
from stopflow.operators.landed import GatedFiles
from stopflow.operators.messages import compute_message_trips
from stopflow.paths import SharedPath
from stopflow.plans import drills, maintenance
from stopflow.plans.backfill import backfill
from stopflow.plans.restore import restore_trips
from stopflow.reports import reconcile
from stopflow.reports import trips as reports
from stopflow.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA
from stopflow.sinks import tsv
from stopflow.sinks.table import FileTable, LoadId, open_trip_table
from stopflow.sources.feed import Feed
from stopflow.sources.landing import LandingFolder
from stopflow.state import JobState
from stopflow.streaming.subscriber import Subscriber, daily_archive
from stopflow.workspace import new_scratch_folder, run_concurrently


def trip_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed trips, retrying after one simulated write failure, and return the trip table."""
    table, file_trips_df = _prepare_table_and_file_trips(Feed(spark, folder))
    drills.append_with_retry(table, file_trips_df, table.next_load("backfill"))
    return table.read().select(TRIP_SCHEMA.names)


def trip_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed trips by ID and return the trip table with the action applied to each row."""
    table, file_trips_df = _prepare_table_and_file_trips(Feed(spark, folder))
    maintenance.upsert_trips(table, file_trips_df)
    return table.read().select(*TRIP_SCHEMA.names, "action")


def trip_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the trip table to one row per trip and return it."""
    table = _create_working_copy(Feed(spark, folder))
    maintenance.compact_trips(
        table,
        placeholders=open_trip_table(spark, new_scratch_folder(spark, "placeholders")),
    )
    return table.read().select(*TRIP_SCHEMA.names, "merged_rows")


def trip_load_during_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed trips while compaction is in progress and return the trip table."""
    table, file_trips_df = _prepare_table_and_file_trips(Feed(spark, folder))
    drills.load_during_compaction(
        table,
        open_trip_table(spark, new_scratch_folder(spark, "placeholders")),
        file_trips_df,
    )
    return table.read().select(*FILE_KEY_SCHEMA.names, *TRIP_SCHEMA.names)


def trip_table_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Run both loaders and return a new trip table restored solely from their archives."""
    feed = Feed(spark, folder)
    daily_folder = new_scratch_folder(spark, "daily")
    landing, archive = (
        LandingFolder(spark, new_scratch_folder(spark, name))
        for name in ("landing", "archive")
    )
    original_table, restored_table = (
        open_trip_table(spark, new_scratch_folder(spark, "trips")) for _ in range(2)
    )
    landing.write(feed.landed_files())
    run_concurrently(
        spark,
        lambda: backfill(
            landing, original_table, archive, JobState.fresh(spark, "backfill")
        ),
        Subscriber(
            feed.topic(),
            original_table,
            daily_folder,
            JobState.fresh(spark, "subscriber"),
        ).drain,
    )
    restore_trips(archive, daily_archive(spark, daily_folder), restored_table)
    archive_date = F.coalesce("service_date", local_date(F.col("batch_start"))).alias(
        "archive_date"
    )
    return restored_table.read().select(
        archive_date, "file_name", "batch_start", *TRIP_SCHEMA.names
    )


def trip_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the trip table as TSV and return the exported lines."""
    export_folder = new_scratch_folder(spark, "export")
    tsv.export_trips(Feed(spark, folder).stored_trips(), export_folder)
    return tsv.read_export(spark, export_folder)


def trip_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate stored trips and the columns with conflicting values."""
    return reports.find_trip_conflicts(Feed(spark, folder).stored_trips())


def trip_service_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored trips and vehicles by route, day type and direction, with all subtotals."""
    return reports.build_service_cube(Feed(spark, folder).stored_trips())


def legacy_trip_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored trip IDs truncated by the legacy heading parser, along with their full IDs."""
    feed = Feed(spark, folder)
    return reports.find_truncated_trip_ids(feed.stored_trips(), feed.landed_files())


def legacy_trip_id_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Restore each truncated trip ID that has exactly one candidate full ID, and return the trip table."""
    feed = Feed(spark, folder)
    table = _create_working_copy(feed)
    maintenance.restore_trip_ids(table, feed.landed_files())
    return table.read().select(*TRIP_SCHEMA.names, "action")


def unloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find loadable landed files whose trips are still missing from the trip table."""
    feed = Feed(spark, folder)
    return reconcile.find_unloaded_files(_extract_file_trips(feed), feed.stored_trips())


def batch_vs_stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the batch and streaming pipelines, returning trips that only one stores or whose values differ."""
    feed = Feed(spark, folder)
    trip_dfs = run_concurrently(
        spark,
        lambda: _extract_file_trips(feed),
        lambda: compute_message_trips(feed.topic().read()),
    )
    return reconcile.reconcile_batch_with_stream(*trip_dfs)


def approx_loaded_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check which landed trips are definitely new using a Bloom filter of the stored trip IDs."""
    feed = Feed(spark, folder)
    bloom_filter = TripIdFilter(
        SharedPath(spark, new_scratch_folder(spark, "trip-ids"))
    )
    file_trips_df, _ = run_concurrently(
        spark,
        lambda: _extract_file_trips(feed),
        lambda: bloom_filter.build(feed.stored_trips()),
    )
    return bloom_filter.screen(
        file_trips_df.groupBy("trip_id").agg(F.count("*").alias("files"))
    )


def _extract_file_trips(feed: Feed) -> DataFrame:
    return GatedFiles.of_table(feed.landed_files()).trips()


def _create_working_copy(feed: Feed) -> FileTable:
    """Copy the stored trips into a scratch table so the source data is never modified."""
    table = open_trip_table(feed.spark, new_scratch_folder(feed.spark, "trips"))
    table.append(feed.stored_trips(), LoadId("import", 0))
    return table


def _prepare_table_and_file_trips(feed: Feed) -> tuple[FileTable, DataFrame]:
    return tuple(
        run_concurrently(
            feed.spark,
            lambda: _create_working_copy(feed),
            lambda: _extract_file_trips(feed),
        )
    )
