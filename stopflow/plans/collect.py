"""Collection job that ingests report pages for rostered vehicles into the landing folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.times import FLEET_TIME_ZONE
from stopflow.operators.landed import vehicle_to_file_name
from stopflow.operators.screening import (
    screen_batch_pages,
    get_latest_reports,
    parse_roster_entries,
)
from stopflow.reports.pages import (
    select_failed_pages,
    get_fetch_dates,
    vehicle_outcomes,
)
from stopflow.sources.landing import LandingFolder
from stopflow.state import JobState
from stopflow.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionResult:
    """Result of a collection run. Both reports are also saved in the job's state folder."""

    files: DataFrame
    files_written: int
    failed_pages: DataFrame
    vehicle_outcomes: DataFrame
    roster_size: int


def land_pages(
    roster: DataFrame,
    pages: DataFrame,
    landing: LandingFolder,
    state: JobState,
    time_zone: str = FLEET_TIME_ZONE,
) -> CollectionResult:
    """Write `<day>/<vehicle>.json` from the latest non-empty page for each vehicle and day.

    Existing files are fully overwritten. If a vehicle has no new records for a day, its file is kept, so an
    outage never erases data. Records are written raw, without validation or deduplication.
    """
    screened_pages = materialize(screen_batch_pages(roster, pages, time_zone))
    files = get_latest_reports(screened_pages).select(
        "service_date",
        vehicle_to_file_name(F.col("source_vehicle")).alias("file_name"),
        F.to_json("records.record").alias("file_text"),
    )
    outcomes = vehicle_outcomes(
        roster, screened_pages, get_fetch_dates(pages, time_zone)
    )
    results = run_concurrently(
        state.spark,
        lambda: landing.write(files),
        lambda: state.report("failed_pages", select_failed_pages(screened_pages)),
        lambda: state.report("vehicle_outcomes", outcomes),
        parse_roster_entries(roster).count,
    )
    collection_result = CollectionResult(files, *results)
    log.info(
        "landed %d files for a roster of %d",
        collection_result.files_written,
        collection_result.roster_size,
    )
    return collection_result
