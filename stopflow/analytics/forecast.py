"""Predict a run's boardings from its route, direction, day type and start time.

The model is multiplicative. It starts from the network mean for the day type and direction, then applies
observed-to-expected ratios by route, by route and hour, and finally by segment (all features combined).
Factors based on few runs are shrunk towards 1, so an unseen route or hour falls back to the coarser estimate.
Training is a single aggregation over the runs, regardless of the number of routes.
"""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.analytics.events import RUN
from stopflow.functions.times import service_hour
from stopflow.operators.skew import join_skewed
from stopflow.workspace import materialize

HELD_OUT_DAYS = 7

_SERVICE_KEYS = ["service_key", "direction"]
_SEGMENT_KEYS = ["route_id", "hour", *_SERVICE_KEYS]

# Grouping keys for each refinement level, paired with the prior weight measured in average runs.
# Group size is bounded by the segments per route: 25 hours (including null) x 3 day types x 2 directions.
_SHRINKAGE_LEVELS = [(["route_id"], 3), (["route_id", "hour"], 1), (_SEGMENT_KEYS, 15)]


def forecast_boardings(
    runs: DataFrame, held_out_days: int = HELD_OUT_DAYS, glitch_deviations: float = 4
) -> DataFrame:
    """Return `predicted_ons` and `baseline_ons` for runs in the last `held_out_days` days, training on the rest.

    The baseline is the route's training mean, or the global training mean for an unseen route.

    Labels more than `glitch_deviations` standard deviations above the mean on a log scale are treated as counter
    glitches and clipped to that threshold for training; pass infinity to disable this. Negative labels are
    clipped to 0.
    """
    hour = service_hour(F.col("start_time")) % 24
    runs = materialize(
        runs.withColumn("hour", hour).select(*RUN, *_SEGMENT_KEYS, "ons")
    )
    max_date = F.lit(runs.agg(F.max("service_date").cast("string")).first()[0]).cast(
        "date"
    )
    is_held_out = F.datediff(max_date, "service_date") < held_out_days
    model = _fit(
        runs.select(*_SEGMENT_KEYS, F.when(~is_held_out, F.col("ons")).alias("label")),
        glitch_deviations,
    )
    return join_skewed(runs.filter(is_held_out), model, _SEGMENT_KEYS).select(
        *RUN, "route_id", "ons", "predicted_ons", "baseline_ons"
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and the baseline on the held-out runs."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("ons")) ** 2))

    return forecast.agg(
        F.count("*").alias("held_out_runs"),
        rmse("predicted_ons").alias("model_rmse"),
        rmse("baseline_ons").alias("baseline_rmse"),
    )


def _fit(examples: DataFrame, glitch_deviations: float) -> DataFrame:
    """Return model and baseline predictions for every segment in the input. Null labels do not affect the fit."""
    label = F.col("label")
    log_label = F.log1p(F.abs(label))
    outlier_threshold = F.expm1(
        F.avg(log_label) + glitch_deviations * F.stddev_pop(log_label)
    )
    max_float = F.lit(sys.float_info.max)
    label_cap, global_mean = examples.agg(
        F.least(outlier_threshold, F.max(F.abs(label)), max_float), F.avg(label)
    ).first()
    # Normalize labels by the cap so that sums and products cannot overflow.
    scale = label_cap or 1.0
    scaled_label = (
        F.when(label < 0, 0.0).when(label > label_cap, label_cap).otherwise(label)
        / scale
    )
    segments = materialize(
        examples.groupBy(*_SEGMENT_KEYS).agg(
            F.count(label).alias("runs"),
            F.coalesce(F.sum(scaled_label), F.lit(0.0)).alias("ons"),
            F.sum(label).alias("raw_ons"),
        )
    )
    mean_ons_per_run = (
        segments.agg(F.try_divide(F.sum("ons"), F.sum("runs"))).first()[0] or 0.0
    )
    network_mean = (F.sum("ons") + mean_ons_per_run) / (F.sum("runs") + 1)
    model = join_skewed(
        segments,
        segments.groupBy(*_SERVICE_KEYS).agg(network_mean.alias("predicted_ons")),
        _SERVICE_KEYS,
    )

    estimate = F.col("predicted_ons")
    for keys, prior_runs in _SHRINKAGE_LEVELS:
        window = Window.partitionBy(*keys)
        prior = prior_runs * (mean_ons_per_run or 1.0)
        observed = F.sum("ons").over(window)
        expected = F.sum(estimate * F.col("runs")).over(window)
        model = model.withColumn(
            "predicted_ons", estimate * (observed + prior) / (expected + prior)
        )

    route_window = Window.partitionBy("route_id")
    route_mean = F.try_divide(
        F.sum("raw_ons").over(route_window), F.sum("runs").over(route_window)
    )
    prediction = F.least(estimate * scale, max_float).alias("predicted_ons")
    return model.select(
        *_SEGMENT_KEYS,
        prediction,
        F.coalesce(route_mean, F.lit(global_mean or 0.0)).alias("baseline_ons")
    )
