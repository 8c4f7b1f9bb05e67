"""Detect faulty passenger counters and speed sensors."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.analytics.events import RUN, STOP_ORDER, with_stop_numbers
from stopflow.functions.numbers import safe_ratio
from stopflow.operators.quantiles import build_histogram, percentile
from stopflow.operators.skew import join_skewed, with_running_sums
from stopflow.operators.validation import validate, rename_trip_columns
from stopflow.workspace import materialize

# Bus-day features mapped to the minimum scale used for their z-scores. Without this floor, a nearly constant
# feature would turn a tiny deviation into a very large score.
BUS_DAY_FEATURES = {
    "invalid_share": 0.01,
    "impossible_share": 0.01,
    "imbalance": 0.02,
    "riders_per_stop": 0.25,
    "mean_speed": 1.0,
    "top_speed": 5.0,
}


def counter_imbalance(events: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compute the imbalance between boardings and alightings for each bus.

    A bus is flagged as `suspect` if its absolute imbalance exceeds `tolerance` on more than half of its days.
    """
    daily_totals = events.groupBy("vehicle_id", "service_date").agg(
        F.sum("ons").alias("ons"), F.sum("offs").alias("offs")
    )
    vehicle_stats = daily_totals.groupBy("vehicle_id").agg(
        F.count("*").alias("days"),
        F.sum("ons").alias("ons"),
        F.sum("offs").alias("offs"),
        _imbalance(F.sum("ons"), F.sum("offs")).alias("imbalance"),
        F.count_if(F.abs(_imbalance(F.col("ons"), F.col("offs"))) > tolerance).alias(
            "bad_days"
        ),
    )
    return vehicle_stats.withColumn("suspect", F.col("bad_days") * 2 > F.col("days"))


def implausible_readings(events: DataFrame, fence: float = 3.0) -> DataFrame:
    """Return implausible readings that passed validation: negative values, fractional counts and speed outliers.

    A speed is an outlier if it is more than `fence` interquartile ranges outside its route's quartiles.
    """
    events = materialize(
        events.select(*RUN, *STOP_ORDER, "route_id", "ons", "offs", "maximum_speed")
    )
    quartiles = (
        build_histogram(events, ["route_id"], "maximum_speed")
        .groupBy("route_id")
        .agg(
            percentile("maximum_speed", 25).alias("q1"),
            percentile("maximum_speed", 75).alias("q3"),
        )
    )
    speed = F.col("maximum_speed")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = fence * (q3 - q1)
    reasons = {
        "ons": F.when(_has_fraction(F.col("ons")), "fraction"),
        "offs": F.when(_has_fraction(F.col("offs")), "fraction"),
        "maximum_speed": F.when(
            (speed < q1 - margin) | (speed > q3 + margin), "outlier"
        ),
    }
    field_checks = [
        F.struct(
            F.lit(field).alias("field"),
            "route_id",
            F.col(field).alias("reading"),
            F.when(F.col(field) < 0, "negative").otherwise(reason).alias("reason"),
        )
        for field, reason in reasons.items()
    ]
    joined_df = join_skewed(with_stop_numbers(events), quartiles, ["route_id"])
    return joined_df.select(*RUN, "stop_no", F.inline(F.array(*field_checks))).filter(
        F.isnotnull("reason")
    )


def build_bus_day_features(stop_rows: DataFrame) -> DataFrame:
    """Compute features per bus and service date. Invalid rows with a vehicle id count towards `invalid_share`."""
    validated_df = rename_trip_columns(validate(stop_rows)).filter(
        F.isnotnull("vehicle_id")
    )
    is_valid = F.col("valid")
    ons, offs, speed = (
        F.when(is_valid, F.col(name)) for name in ("ons", "offs", "maximum_speed")
    )
    is_impossible = (
        (F.least(ons, offs, speed) < 0) | _has_fraction(ons) | _has_fraction(offs)
    )
    return validated_df.groupBy("service_date", "vehicle_id").agg(
        F.count("*").alias("row_count"),
        (F.count_if(~is_valid) / F.count("*")).alias("invalid_share"),
        (F.count_if(is_impossible) / F.count("*")).alias("impossible_share"),
        _imbalance(F.sum(ons), F.sum(offs)).alias("imbalance"),
        F.avg(ons + offs).alias("riders_per_stop"),
        F.avg(speed).alias("mean_speed"),
        F.max(speed).alias("top_speed"),
    )


def compute_anomaly_scores(stop_rows: DataFrame) -> DataFrame:
    """Rank bus-days by anomaly score and report the `most_unusual` feature of each.

    Features are standardized using their median and interquartile range across all bus-days. Unlike the mean and
    variance, these are robust to the outliers being detected. The `score` is log1p of the Euclidean norm of the
    z-scores, which keeps extreme readings on a readable scale while preserving their order.
    """
    features = materialize(build_bus_day_features(stop_rows))
    quartiles = features.agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in BUS_DAY_FEATURES]
    ).first()
    z_scores = {
        name: _robust_z_score(F.col(name), feature_quartiles, min_scale)
        for (name, min_scale), feature_quartiles in zip(
            BUS_DAY_FEATURES.items(), quartiles, strict=True
        )
    }
    named_scores = [
        F.struct(z_score.alias("size"), F.lit(name).alias("name"))
        for name, z_score in z_scores.items()
    ]
    distance = reduce(F.hypot, z_scores.values())
    scored_df = features.withColumns(
        {"score": F.log1p(distance), "most_unusual": F.greatest(*named_scores)["name"]}
    )
    sort_cols = ["calmness", "service_date", "vehicle_id"]
    ranked_df = with_running_sums(
        scored_df.withColumn("calmness", -F.col("score")),
        [],
        sort_cols,
        {"rank": F.lit(1)},
    )
    return ranked_df.select(*scored_df.columns, "rank")


def _robust_z_score(
    feature: Column, quartiles: list[float] | None, min_scale: float
) -> Column:
    """Return the absolute z-score based on the median and interquartile range, or 0 if it is unknown."""
    if not quartiles or not all(map(math.isfinite, quartiles)):
        return F.lit(0.0)
    q1, median, q3 = quartiles
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    scale = max((q3 - q1) / 1.349, min_scale)
    # A feature can only be NaN if a sum overflowed.
    return F.nanvl(
        F.coalesce(F.abs(feature - median) / scale, F.lit(0.0)), F.lit(math.inf)
    )


def _imbalance(ons: Column, offs: Column) -> Column:
    return safe_ratio(ons - offs, ons + offs)


def _has_fraction(count: Column) -> Column:
    return count != F.rint(count)
