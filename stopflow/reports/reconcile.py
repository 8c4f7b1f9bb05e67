"""Reconciliation reports that compare pipeline stages to find data that must be re-landed or reloaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.operators.extraction import explode_page_records
from stopflow.operators.landed import extract_file_records, file_name_to_vehicle
from stopflow.operators.screening import (
    VEHICLE_DAY_KEYS,
    screen_batch_pages,
    get_latest_reports,
)
from stopflow.operators.skew import join_skewed
from stopflow.operators.trips import filter_in_service
from stopflow.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA


def reconcile_pages_with_landing(
    roster: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Compare the trips in the latest page with those in the landed file for each vehicle and day."""
    trip_id = F.col("record")["trip_id"].alias("trip_id")
    page_records = explode_page_records(
        get_latest_reports(screen_batch_pages(roster, pages)), *VEHICLE_DAY_KEYS
    )
    landed_records = extract_file_records(files).withColumn(
        "source_vehicle", file_name_to_vehicle(F.col("file_name"))
    )
    row_counts = _count_rows_per_side(
        page_records.select(*VEHICLE_DAY_KEYS, trip_id),
        landed_records.select(*VEHICLE_DAY_KEYS, trip_id),
    )
    has_trip_id = F.isnotnull("trip_id")
    in_pages = F.col("left") > 0
    in_landing = F.col("right") > 0
    return row_counts.groupBy(*VEHICLE_DAY_KEYS).agg(
        F.count_if(has_trip_id & in_pages).alias("page_trips"),
        F.count_if(has_trip_id & in_landing).alias("landed_trips"),
        F.count_if(has_trip_id & _is_on_both_sides()).alias("shared_trips"),
        _reconciliation_status(
            "pages_only", "landing_only", agrees=~has_trip_id | _is_on_both_sides()
        ),
    )


def reconcile_batch_with_stream(
    batch_trips: DataFrame, stream_trips: DataFrame
) -> DataFrame:
    """Return each trip's batch and stream row counts, and whether both pipelines store the same variants."""
    row_counts = _count_rows_per_side(
        *(
            filter_in_service(trips).select(TRIP_SCHEMA.names)
            for trips in (batch_trips, stream_trips)
        )
    )
    return row_counts.groupBy("trip_id").agg(
        F.sum("left").alias("batch_rows"),
        F.sum("right").alias("stream_rows"),
        _reconciliation_status("batch_only", "stream_only", agrees=_is_on_both_sides()),
    )


def find_unloaded_files(file_trips: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Return the loadable files that have some or all of their trips missing from the trip table."""
    stored_ids = (
        stored_trips.select("trip_id").distinct().withColumn("stored", F.lit(True))
    )
    counts_per_file = (
        join_skewed(filter_in_service(file_trips), stored_ids, ["trip_id"], "left")
        .groupBy(*FILE_KEY_SCHEMA.names)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.isnull("stored")).alias("missing_trips"),
        )
    )
    status = F.when(F.col("missing_trips") == F.col("trips"), "not_loaded").otherwise(
        "partly_loaded"
    )
    return counts_per_file.filter(F.col("missing_trips") > 0).withColumn(
        "status", status
    )


def _count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames with their occurrence counts in `left` and `right`."""
    combined = left.withColumn("is_left", F.lit(True)).union(
        right.withColumn("is_left", F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
    )


def _is_on_both_sides() -> Column:
    return (F.col("left") > 0) & (F.col("right") > 0)


def _reconciliation_status(
    left_only_status: str, right_only_status: str, agrees: Column
) -> Column:
    return (
        F.when(F.sum("right") == 0, left_only_status)
        .when(F.sum("left") == 0, right_only_status)
        .when(F.bool_and(agrees), "same")
        .otherwise("different")
        .alias("status")
    )
