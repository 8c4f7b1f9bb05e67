"""Data quality and summary reports for the trip table."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.functions.records import names_where
from stopflow.operators.landed import extract_file_records, with_record_ids
from stopflow.operators.trips import filter_in_service, count_variants
from stopflow.schemas import TRIP_DETAIL_COLUMNS

_CUBE_DIMENSIONS = ["route_id", "service_key", "direction"]


def find_trip_conflicts(stored_trips: DataFrame) -> DataFrame:
    """Return trips stored more than once, with the names of the columns whose values conflict."""
    # Wrap each column in a struct so that `min` and `max` treat null as a value instead of ignoring it.
    conflict_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in TRIP_DETAIL_COLUMNS
    }
    variants_by_trip = count_variants(stored_trips).groupBy("trip_id")
    return variants_by_trip.agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("variants"),
        names_where(**conflict_conditions).alias("differing"),
    ).filter(F.col("stored_rows") > 1)


def build_service_cube(stored_trips: DataFrame) -> DataFrame:
    """Count distinct trips and vehicles by route, day type and direction, with all subtotals.

    Trip IDs and vehicle IDs are unpivoted into one column, so the cube needs one distinct count instead of two
    and the low-cardinality vehicle IDs are not expanded once per trip.
    """
    distinct_ids = (
        filter_in_service(stored_trips)
        .unpivot(_CUBE_DIMENSIONS, ["trip_id", "vehicle_id"], "kind", "id")
        .distinct()
    )
    grouping_sets = [
        [*subset, "kind", "id"]
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for subset in combinations(_CUBE_DIMENSIONS, size)
    ]
    grouping_id = sum(
        F.grouping(name) * 2**bit for bit, name in enumerate(reversed(_CUBE_DIMENSIONS))
    )
    ids_per_group = distinct_ids.groupingSets(
        grouping_sets, *_CUBE_DIMENSIONS, "kind", "id"
    ).agg(grouping_id.cast("int").alias("rolled_up"))
    return ids_per_group.groupBy("rolled_up", *_CUBE_DIMENSIONS).agg(
        F.count_if(F.col("kind") == "trip_id").alias("trips"),
        F.count_if((F.col("kind") == "vehicle_id") & F.isnotnull("id")).alias(
            "vehicles"
        ),
    )


def find_truncated_trip_ids(stored_trips: DataFrame, files: DataFrame) -> DataFrame:
    """Return stored trip IDs whose trailing 2s a legacy heading parser stripped, with the full ID if unambiguous.

    A stored ID is flagged if it matches no landed ID for that vehicle but equals the truncated form of one.
    """
    join_keys = ["trip_id", "vehicle_id"]
    landed_records = with_record_ids(
        extract_file_records(files), full_id="trip_id", vehicle_id="vehicle_number"
    )
    landed_ids = landed_records.filter(
        (F.col("full_id") > 0) & F.isnotnull("vehicle_id")
    ).select("full_id", "vehicle_id")
    truncated_id = F.rtrim(F.col("full_id").cast("string"), F.lit("2")).try_cast(
        "bigint"
    )
    id_variants = F.array_compact(F.array_distinct(F.array("full_id", truncated_id)))
    truncation_candidates = (
        landed_ids.distinct()
        .withColumn("trip_id", F.explode(id_variants))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("candidates"), F.min("full_id").alias("least_full_id"))
        .filter(F.col("least_full_id") > F.col("trip_id"))
    )
    stored_counts = stored_trips.groupBy(*join_keys).agg(
        F.count("*").alias("stored_rows")
    )
    full_id = F.when(F.col("candidates") == 1, F.col("least_full_id"))
    # Use a sort-merge join: both sides are already shuffled by the join keys, and either may hold millions of rows
    # in a few compressed megabytes, which looks small enough to broadcast.
    return (
        stored_counts.join(truncation_candidates.hint("merge"), join_keys)
        .withColumn("full_trip_id", full_id)
        .drop("least_full_id")
    )
