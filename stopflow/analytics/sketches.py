"""Mergeable sketches for approximating queries that are too expensive to compute exactly."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.numbers import to_id
from stopflow.functions.once import with_materialized_columns
from stopflow.operators.skew import join_skewed
from stopflow.operators.validation import VALIDATED_FIELDS
from stopflow.paths import SharedPath

# A theta sketch keeps the 2^13 smallest hashes in at most 64 KB. It is exact up to that cardinality and within 1.1%
# above it. Unlike Spark's HyperLogLog, its estimate is independent of row order, so results are deterministic.
_SKETCH_BITS = 13

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# This many counters keeps the count error below 0.1% of the total row count.
_MAX_TRACKED_VALUES = 4096
_MERGE_GROUPS = 256


def build_daily_route_sketches(stop_rows: DataFrame) -> DataFrame:
    """Return the row count and theta sketches of trip and vehicle ids for each route and day."""
    id_cols = ["route_number", "vehicle_number", "trip_id"]
    ids_df = with_materialized_columns(
        stop_rows.select("service_date", *id_cols),
        **{name: to_id(F.col(name)) for name in id_cols},
    )
    return (
        ids_df.dropna()
        .filter(F.col("trip_id") > 0)
        .groupBy(F.col("route_number").alias("route_id"), "service_date")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("trip_id", _SKETCH_BITS).alias("trip_sketch"),
            F.theta_sketch_agg("vehicle_number", _SKETCH_BITS).alias("vehicle_sketch"),
        )
    )


def estimate_cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate each route's daily distinct trips and cumulative distinct trips and vehicles from its sketches."""

    def estimate_cumulative(sketch_col: str) -> Column:
        cumulative_window = Window.partitionBy("route_id").orderBy("service_date")
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_col, _SKETCH_BITS).over(cumulative_window)
        )

    return sketches.select(
        "route_id",
        "service_date",
        "row_count",
        F.theta_sketch_estimate("trip_sketch").alias("trips"),
        estimate_cumulative("trip_sketch").alias("trips_to_date"),
        estimate_cumulative("vehicle_sketch").alias("vehicles_to_date"),
    )


def speed_quantiles(
    events: DataFrame, percents: tuple[int, ...] = (50, 85, 99)
) -> DataFrame:
    """Estimate percentiles of maximum speed per route and day type. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "maximum_speed", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    quantiles_df = events.groupBy("route_id", "service_key").agg(
        F.count("*").alias("readings"), estimates.alias("at")
    )
    return quantiles_df.withColumns(
        {f"p{p}": F.col("at")[index] for index, p in enumerate(percents)}
    ).drop("at")


def find_frequent_values(stop_rows: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find the frequent raw values (heavy hitters) of each validated field.

    The result includes every value with a relative frequency of at least `min_support`, and none below half that.
    Each task keeps a fixed number of counters per field, which avoids shuffling the long tail of rare values.
    The partial sketches are merged in two stages.
    """
    max_tracked = max(_MAX_TRACKED_VALUES, math.ceil(16 / min_support))
    top_k = math.ceil(2 / min_support)
    partial_sketches = stop_rows.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *[
            F.expr(f"approx_top_k_accumulate({field}, {max_tracked})").alias(field)
            for field in VALIDATED_FIELDS
        ],
    )
    # Group by a constant so that empty input produces no rows; otherwise the merge would fail.
    merged_sketches = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        *[
            F.expr(f"approx_top_k_combine({field}, {max_tracked})").alias(field)
            for field in VALIDATED_FIELDS
        ],
    )
    field_sketches = merged_sketches.unpivot(
        "rows", VALIDATED_FIELDS, "field", "summary"
    )
    counts = field_sketches.select(
        "field", "rows", F.inline(F.expr(f"approx_top_k_estimate(summary, {top_k})"))
    )
    frequent_values = counts.filter(
        F.isnotnull("item") & (F.col("count") >= 0.75 * min_support * F.col("rows"))
    )
    return frequent_values.select(
        "field",
        F.col("item").alias("raw_value"),
        F.col("count").alias("estimated_rows"),
    )


@dataclass(frozen=True)
class TripIdFilter:
    """A persisted Bloom filter of trip ids, using about two bytes per id with a false positive rate of about 0.5%.

    All bits for an id fall in one 64-bit word, and each word is stored as a table row. The filter is built with
    an aggregation and probed with a join, so it never has to fit on one machine.
    """

    path: SharedPath

    IDS_PER_WORD = 4
    BITS_PER_ID = 6

    def build(self, trips: DataFrame) -> None:
        id_count = trips.agg(F.approx_count_distinct("trip_id")).first()[0]
        word_count = id_count // self.IDS_PER_WORD + 1
        hashed_trips = trips.select(
            self._word_no(word_count).alias("word_no"), self._mask().alias("mask")
        )
        hashed_trips.groupBy("word_no").agg(
            F.bit_or("mask").alias("word")
        ).write.parquet(str(self.path / "words"))
        self.path.save_note("word_count.json", word_count)

    def screen(self, trips: DataFrame) -> DataFrame:
        """Add `maybe_stored`, which is false only for ids that are definitely not in the filter."""
        words = self.path.spark.read.schema("word_no bigint, word bigint").parquet(
            str(self.path / "words")
        )
        hashed_trips = trips.withColumn(
            "word_no", self._word_no(self.path.read_note("word_count.json"))
        )
        mask = self._mask()
        all_bits_set = F.col("word").bitwiseAND(mask).eqNullSafe(mask)
        return join_skewed(hashed_trips, words, ["word_no"], "left").select(
            *trips.columns, all_bits_set.alias("maybe_stored")
        )

    def _word_no(self, word_count: int) -> Column:
        return F.pmod(F.xxhash64("trip_id"), F.lit(word_count))

    def _mask(self) -> Column:
        id_hash = F.xxhash64(F.lit("bits"), "trip_id")
        one = F.lit(1).cast("bigint")
        bit_positions = [
            F.shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(self.BITS_PER_ID)
        ]
        return reduce(
            lambda mask, pos: mask.bitwiseOR(F.call_function("shiftleft", one, pos)),
            bit_positions,
            F.lit(0),
        )
