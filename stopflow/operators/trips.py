"""Merge and compaction operators for the trip table, which may contain duplicate trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators.skew import (
    aggregate_in_bounded_partitions,
    best_per_key,
    join_skewed,
)
from stopflow.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA, TRIP_DETAIL_COLUMNS


def filter_in_service(trips: DataFrame) -> DataFrame:
    """Return in-service trips. IDs of 0 and below are placeholders shared by many unrelated rows."""
    return trips.filter(F.col("trip_id") > 0)


def filter_placeholder_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("trip_id") <= 0)


def count_variants(trips: DataFrame) -> DataFrame:
    """Return each distinct trip row with its occurrence count in `copies`."""
    return trips.groupBy(*TRIP_SCHEMA.names).agg(F.count("*").alias("copies"))


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep one row per in-service trip, ranking variants by fewest nulls, highest count, then smallest values.

    Any additional columns, such as the row's origin, come from a single row of the selected variant.
    """
    return aggregate_in_bounded_partitions(
        filter_in_service(trips), "trip_id", _select_best_variants
    )


def _select_best_variants(trips: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in trips.columns
        if name not in (*TRIP_SCHEMA.names, "merged_rows")
    ]
    grouped = trips.groupBy(*TRIP_SCHEMA.names)
    variant_counts = grouped.agg(
        F.count("*").alias("copies"), F.min(F.struct(*extra_columns)).alias("others")
    )
    null_count = sum(F.isnull(name).cast("int") for name in TRIP_DETAIL_COLUMNS)
    values_with_nulls_last = [
        term for name in TRIP_DETAIL_COLUMNS for term in (F.isnull(name), F.col(name))
    ]
    sort_keys = [null_count, -F.col("copies"), *values_with_nulls_last]
    best_variants = best_per_key(
        variant_counts, ["trip_id"], sort_keys, F.sum("copies").alias("merged_rows")
    )
    return best_variants.select(*TRIP_SCHEMA.names, "merged_rows", "others.*")


def merge_trips(stored: DataFrame, file_trips: DataFrame) -> DataFrame:
    """Upsert incoming trips, replacing all stored rows with the same trip ID, and record the `action` taken.

    If several files contain the same trip, use the one with the latest service date, then the greatest file name.
    """
    latest_trips = best_per_key(
        filter_in_service(file_trips), ["trip_id"], FILE_KEY_SCHEMA.names, latest=True
    )
    details = F.struct(*TRIP_DETAIL_COLUMNS)
    # All stored rows match the incoming row if and only if their min and max both do.
    stored_bounds = stored.groupBy("trip_id").agg(
        F.min(details).alias("least"), F.max(details).alias("greatest")
    )
    action = (
        F.when(F.isnull("least"), "inserted")
        .when((F.col("least") == details) & (F.col("greatest") == details), "unchanged")
        .otherwise("updated")
    )
    merged = (
        latest_trips.join(stored_bounds, "trip_id", "left")
        .withColumn("action", action)
        .drop("least", "greatest")
    )
    unmatched = join_skewed(
        stored, latest_trips.select("trip_id"), ["trip_id"], "left_anti"
    )
    return merged.unionByName(
        unmatched.withColumn("action", F.lit("untouched")), allowMissingColumns=True
    )


def with_stored_status(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `status`: `known` if a stored row matches all five columns, `conflict` if only the ID exists, else `new`."""
    stored_ids = (
        stored.select("trip_id").distinct().withColumn("id_stored", F.lit(True))
    )
    stored_rows = (
        stored.select(*TRIP_SCHEMA.names)
        .distinct()
        .withColumn("row_stored", F.lit(True))
    )
    joined = join_skewed(
        join_skewed(trips, stored_ids, ["trip_id"], "left"),
        stored_rows,
        TRIP_SCHEMA.names,
        "left",
    )
    status = (
        F.when(F.col("row_stored"), "known")
        .when(F.col("id_stored"), "conflict")
        .otherwise("new")
    )
    return joined.withColumn("status", status).drop("id_stored", "row_stored")
