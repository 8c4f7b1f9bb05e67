"""Queries on the landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.operators.landed import GatedFiles
from stopflow.operators.recovery import recover_bad_files
from stopflow.operators.skew import join_skewed
from stopflow.plans import curate, drills, inventory, salvage
from stopflow.plans.backfill import backfill
from stopflow.reports import files as reports
from stopflow.schemas import FILE_KEY_SCHEMA, LANDED_FILES_SCHEMA, TRIP_SCHEMA
from stopflow.sinks.table import FileTable, open_trip_table
from stopflow.sources.feed import Feed
from stopflow.sources.landing import LandingFolder
from stopflow.sources.topic import FolderTopic
from stopflow.state import JobState
from stopflow.streaming.watcher import LandingWatcher
from stopflow.workspace import new_scratch_folder

_NUM_ARRIVAL_BATCHES = 2


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records of every parseable landed file, in order."""
    return inventory.scan_records(
        Feed(spark, folder).landed_files(), JobState.fresh(spark, "scan")
    )


def landing_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed files, undecodable files and records per day."""
    return inventory.count_records(
        Feed(spark, folder).landed_files(), JobState.fresh(spark, "counter")
    ).per_day


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed records to a table partitioned by day, with ten declared columns and a map of extra fields."""
    return curate.write_record_table(
        Feed(spark, folder).landed_files(), new_scratch_folder(spark, "records")
    )


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed files in which a validated field is missing from every record."""
    return reports.find_missing_columns(Feed(spark, folder).landed_files())


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that a backfill drops as duplicates, and flag those that differ from the retained record."""
    return reports.find_duplicate_records(Feed(spark, folder).landed_files())


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's backfill outcome and a breakdown of its record counts."""
    return GatedFiles.of_table(Feed(spark, folder).landed_files()).accounts()


def vehicle_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed records whose vehicle differs from the requested vehicle."""
    return reports.find_vehicle_mismatches(Feed(spark, folder).landed_files())


def roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find rostered vehicles that never report, and reporting vehicles missing from the roster."""
    feed = Feed(spark, folder)
    return reports.compute_roster_coverage(feed.roster(), feed.landed_files())


def vehicle_silent_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each rostered vehicle's reporting gaps (consecutive days without landed data)."""
    feed = Feed(spark, folder)
    return reports.find_reporting_gaps(feed.roster(), feed.landed_files())


def linked_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of landed files, where files are linked by shared trips."""
    return reports.find_linked_file_groups(Feed(spark, folder).landed_files())


def rejected_file_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Recover valid trips from rejected files using row-level validation."""
    return salvage.salvage_rejected_files(
        Feed(spark, folder).landed_files(), JobState.fresh(spark, "salvage")
    )


def bad_file_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover complete trip records from malformed landed files."""
    return recover_bad_files(Feed(spark, folder).landed_files())


def backfill_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill over all landed files into an empty trip table, and return that table."""
    trips, archive, state = _create_empty_outputs(spark)
    backfill(_build_landing_folder(spark, folder), trips, archive, state)
    return _read_file_trips(trips)


def accepted_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill, and return the archived copy of each loaded file with its trip count."""
    trips, archive, state = _create_empty_outputs(spark)
    loader = backfill(_build_landing_folder(spark, folder), trips, archive, state)
    trip_counts = loader.accounts().select(
        *FILE_KEY_SCHEMA.names, F.col("trips_stored").alias("trips")
    )
    return archive.read().join(trip_counts, FILE_KEY_SCHEMA.names, "left")


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Crash, resume and rerun a backfill, then return each trip with its source file's archive copy count."""
    trips, archive, state = _create_empty_outputs(spark)
    drills.backfill_with_crash(
        _build_landing_folder(spark, folder), trips, archive, state
    )
    copy_counts = (
        archive.names()
        .groupBy(*FILE_KEY_SCHEMA.names)
        .agg(F.count("*").alias("archive_copies"))
    )
    return join_skewed(
        _read_file_trips(trips), copy_counts, FILE_KEY_SCHEMA.names, "left"
    ).fillna({"archive_copies": 0})


def backfill_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, land the updated files and backfill again.

    Return each trip with its source file's change status and whether the archive holds exactly one copy of
    that file's latest version.
    """
    trips, archive, state = _create_empty_outputs(spark)
    loader = backfill(_build_landing_folder(spark, folder), trips, archive, state)
    previous_checksums = loader.checksums().withColumnRenamed("checksum", "before")
    loader.landing.write(Feed(spark, folder).landed_updates())
    loader.load()

    version_keys = [*FILE_KEY_SCHEMA.names, "checksum"]
    copy_counts = archive.open(archive.listing()).groupBy(version_keys).count()
    files = (
        loader.checksums()
        .join(previous_checksums, FILE_KEY_SCHEMA.names, "left")
        .join(copy_counts, version_keys, "left")
    )
    file_state = (
        F.when(F.isnull("before"), "added")
        .when(files.before != files.checksum, "changed")
        .otherwise("unchanged")
    )
    file_statuses = files.select(
        *FILE_KEY_SCHEMA.names,
        file_state.alias("file_state"),
        F.expr("count <=> 1").alias("archive_current")
    )
    return join_skewed(
        _read_file_trips(trips), file_statuses, FILE_KEY_SCHEMA.names, "left"
    )


def stream_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed files in batches that mix service dates, restarting the watcher between batches."""
    files = Feed(spark, folder).landed_files()
    arrivals = FolderTopic(
        spark, new_scratch_folder(spark, "arrivals"), LANDED_FILES_SCHEMA
    )
    landing = LandingFolder(spark, new_scratch_folder(spark, "landing"))
    trips, archive, state = _create_empty_outputs(spark)
    for batch_index in range(_NUM_ARRIVAL_BATCHES):
        arrivals.publish(
            files.filter(
                F.pmod(F.xxhash64(*FILE_KEY_SCHEMA.names), F.lit(_NUM_ARRIVAL_BATCHES))
                == batch_index
            )
        )
        LandingWatcher(landing, trips, archive, state, arrivals.stream()).catch_up()
    return _read_file_trips(trips)


def _build_landing_folder(spark: SparkSession, folder: str) -> LandingFolder:
    """Rebuild the original per-day folder layout from the landed files table."""
    landing = LandingFolder(spark, new_scratch_folder(spark, "landing"))
    landing.write(Feed(spark, folder).landed_files())
    return landing


def _create_empty_outputs(
    spark: SparkSession,
) -> tuple[FileTable, LandingFolder, JobState]:
    trips = open_trip_table(spark, new_scratch_folder(spark, "trips"))
    return (
        trips,
        LandingFolder(spark, new_scratch_folder(spark, "archive")),
        JobState.fresh(spark, "backfill"),
    )


def _read_file_trips(trips: FileTable) -> DataFrame:
    return trips.read().select(*FILE_KEY_SCHEMA.names, *TRIP_SCHEMA.names)
