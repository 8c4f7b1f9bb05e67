"""Restore job that rebuilds a lost trip table from the raw and daily archives."""

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators.landed import GatedFiles
from stopflow.operators.skew import best_per_key, join_skewed
from stopflow.operators.validation import rename_trip_columns
from stopflow.schemas import TRIP_SCHEMA, TRIP_DETAIL_COLUMNS
from stopflow.sinks.sections import day_section
from stopflow.sinks.table import TRIP_ORIGIN_SCHEMA, FileTable
from stopflow.sources.landing import LandingFolder
from stopflow.workspace import run_concurrently, scratch, stage

log = logging.getLogger(__name__)


class RestoreResult(NamedTuple):
    file_trips: int
    batch_trips: int


def restore_trips(
    raw_archive: LandingFolder,
    daily_archive: FileTable,
    trips: FileTable,
    days: Iterable[date] | None = None,
) -> RestoreResult:
    """Restore trips from the archived files and batches for `days` (default: all) in a single commit.

    Existing rows from those files and batches are replaced, so the restore is idempotent. Loaders can resume
    with their existing state, and their corrections apply to the restored rows.
    """
    spark, days = raw_archive.spark, None if days is None else list(days)
    with scratch(spark):
        (file_trips, file_trip_count), (batch_trips, batch_trip_count) = (
            run_concurrently(
                spark,
                lambda: stage(GatedFiles(raw_archive.read(days)).trips()),
                lambda: stage(_read_archived_trips(daily_archive, days)),
            )
        )
        restored = file_trips.unionByName(batch_trips, allowMissingColumns=True)

        def merge_restored(stored: DataFrame) -> DataFrame:
            unmatched = join_skewed(
                stored,
                restored.select(TRIP_ORIGIN_SCHEMA.names).distinct(),
                TRIP_ORIGIN_SCHEMA.names,
                "left_anti",
            )
            return unmatched.unionByName(restored, allowMissingColumns=True)

        trips.rewrite(merge_restored, trips.next_load("archives"))
    log.info(
        "restored %d trips from the raw archive and %d from the daily archive",
        file_trip_count,
        batch_trip_count,
    )
    return RestoreResult(file_trip_count, batch_trip_count)


def _read_archived_trips(archive: FileTable, days: list[date] | None) -> DataFrame:
    """Read archived trips, deduplicated per batch. Rows are already converted, so revalidating would corrupt them."""
    if days is None:
        archived = archive.read()
    else:
        partitions = set(map(day_section, days))
        archived = archive.read(partitions).filter(
            F.unix_date("archive_date").isin(partitions)
        )
    sort_keys = ["received_at", "message_id"]
    candidates = rename_trip_columns(archived).select(
        "batch_start", *sort_keys, *TRIP_SCHEMA.names
    )
    return best_per_key(
        candidates, ["batch_start", "trip_id"], [*sort_keys, *TRIP_DETAIL_COLUMNS]
    ).drop(*sort_keys)
