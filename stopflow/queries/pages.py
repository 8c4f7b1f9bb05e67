"""Queries on the roster and the fetched report pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.operators import extraction, landed, messages
from stopflow.operators.repair import repair_pages
from stopflow.operators.screening import screen_batch_pages
from stopflow.plans import collect, curate, publish, routes
from stopflow.reports import pages as reports
from stopflow.reports import reconcile
from stopflow.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA
from stopflow.sinks.table import open_trip_table
from stopflow.sources.feed import Feed
from stopflow.sources.landing import LandingFolder
from stopflow.sources.topic import FolderTopic
from stopflow.state import JobState
from stopflow.workspace import new_scratch_folder, materialize


def roster_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicle IDs on the roster with their total count."""
    return reports.with_roster_size(Feed(spark, folder).roster())


def page_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's local date and whether the batch and streaming pipelines would parse it."""
    feed = Feed(spark, folder)
    return reports.screen_pages(feed.roster(), feed.pages())


def page_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's tables with their heading token, headers, row count and first data row."""
    return extraction.extract_page_tables(Feed(spark, folder).pages(), "page_id")


def extract_stop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw record of the first stop of each in-service trip on each page."""
    parsed_df = extraction.parse_pages(Feed(spark, folder).pages())
    return extraction.explode_page_records(parsed_df, "page_id").select(
        "page_id", "seq", "table_no", "record"
    )


def extract_broken_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract first-stop records after repairing nested, misnested or badly quoted markup.

    Pages that still fail are written to a report.
    """
    parsed_df = materialize(
        extraction.parse_pages(repair_pages(Feed(spark, folder).pages())).drop("html")
    )
    failed_df = parsed_df.filter(F.isnotnull("fault") | F.isnull("repaired")).select(
        "page_id", "repaired", "fault.*"
    )
    JobState.fresh(spark, "repair").report("failed_pages", failed_df)
    records_df = extraction.explode_page_records(parsed_df, "page_id", "repaired")
    return records_df.select("page_id", "seq", "table_no", "record", "repaired")


def extract_all_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw record of every stop of every trip to a table partitioned by day, and return it."""
    return curate.write_stop_records(
        Feed(spark, folder).pages(), new_scratch_folder(spark, "stops")
    )


def page_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages that fail extraction with the reason. Their HTML is saved for reprocessing."""
    failed_df = extraction.failed_pages(Feed(spark, folder).pages())
    report_df = JobState.fresh(spark, "extraction").report("failed_pages", failed_df)
    return report_df.select("page_id", "source_vehicle", "table_no", "reason")


def failed_page_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Recover records from failed pages by pairing tables with adjacent headings."""
    return extraction.salvage_records(
        extraction.failed_pages(Feed(spark, folder).pages())
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report table headers by day to detect schema drift: added, renamed and removed columns."""
    return reports.detect_header_drift(Feed(spark, folder).pages())


def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that differ between consecutive fetches of a vehicle's report on the same day."""
    return reports.detect_refetch_changes(Feed(spark, folder).pages())


def vehicle_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed record count per roster vehicle and day, or the reason no records landed."""
    feed = Feed(spark, folder)
    roster_df, pages_df = feed.roster(), feed.pages()
    return reports.vehicle_outcomes(
        roster_df,
        screen_batch_pages(roster_df, pages_df),
        reports.get_fetch_dates(pages_df),
    )


def published_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count published messages per day, with a running total."""
    feed = Feed(spark, folder)
    return reports.count_published_per_day(feed.roster(), feed.pages())


def pages_vs_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile trips extracted from the pages with those in the landing folder, by vehicle and day."""
    feed = Feed(spark, folder)
    return reconcile.reconcile_pages_with_landing(
        feed.roster(), feed.pages(), feed.landed_files()
    )


def land_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job against an empty landing folder and return the landed records."""
    feed = Feed(spark, folder)
    landing = LandingFolder(spark, new_scratch_folder(spark, "landing"))
    collect.land_pages(
        feed.roster(), feed.pages(), landing, JobState.fresh(spark, "collector")
    )
    source_vehicle = landed.file_name_to_vehicle(F.col("file_name")).alias(
        "source_vehicle"
    )
    return landed.extract_file_records(landing.read()).select(
        "service_date", source_vehicle, "seq", "record"
    )


def landing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job over the existing landed files and return all records with their file's `origin`."""
    feed = Feed(spark, folder)
    landing = LandingFolder(spark, new_scratch_folder(spark, "landing"))
    landing.write(feed.landed_files())
    existing_df = materialize(landing.names().withColumn("existed", F.lit(True)))
    collection = collect.land_pages(
        feed.roster(), feed.pages(), landing, JobState.fresh(spark, "collector")
    )
    written_df = collection.files.join(
        existing_df, FILE_KEY_SCHEMA.names, "left"
    ).select(
        *FILE_KEY_SCHEMA.names,
        F.when(F.col("existed"), "replaced").otherwise("created").alias("origin")
    )
    files_df = (
        landing.read()
        .join(written_df, FILE_KEY_SCHEMA.names, "left")
        .fillna({"origin": "kept"})
    )
    return landed.extract_file_records(files_df).select(
        *FILE_KEY_SCHEMA.names, "seq", "record", "origin"
    )


def publish_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the publisher against an empty topic and return the decoded messages."""
    feed = Feed(spark, folder)
    topic = FolderTopic(spark, new_scratch_folder(spark, "topic"))
    publish.publish_pages(
        feed.roster(), feed.pages(), topic, JobState.fresh(spark, "publisher")
    )
    return messages.decode(topic.read()).select(
        F.col("message_id").alias("page_id"),
        "seq",
        F.col("published_at").alias("fetched_at"),
        "record",
    )


def pages_to_trips_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch pipeline from pages to an empty trip table and return that table."""
    feed = Feed(spark, folder)
    trip_table = open_trip_table(spark, new_scratch_folder(spark, "trips"))
    routes.run_batch_pipeline(
        feed.roster(),
        feed.pages(),
        trip_table,
        new_scratch_folder(spark, "batch-route"),
    )
    source_vehicle = landed.file_name_to_vehicle(F.col("file_name")).alias(
        "source_vehicle"
    )
    return trip_table.read().select("service_date", source_vehicle, *TRIP_SCHEMA.names)


def pages_to_trips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming pipeline from pages to an empty trip table and return that table."""
    feed = Feed(spark, folder)
    trip_table = open_trip_table(spark, new_scratch_folder(spark, "trips"))
    routes.run_stream_pipeline(
        feed.roster(),
        feed.pages(),
        trip_table,
        new_scratch_folder(spark, "stream-route"),
    )
    return trip_table.read().select("batch_start", *TRIP_SCHEMA.names)
