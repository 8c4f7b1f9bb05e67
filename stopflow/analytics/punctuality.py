"""Schedule adherence, headway and dwell time analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopflow.analytics.events import RUN
from stopflow.analytics.regression import fit_least_squares
from stopflow.functions.times import service_hour
from stopflow.operators.quantiles import build_histogram, percentile
from stopflow.operators.skew import compute_num_partitions

_STOP_KEYS = ["route_id", "direction", "stop_id"]


def schedule_adherence(
    events: DataFrame, early_seconds: int = 60, late_seconds: int = 300
) -> DataFrame:
    """Count early, on-time and late arrivals and summarize delays by route, day type and scheduled hour."""
    group_keys = ["route_id", "service_key", "sched_hour"]
    delay, row_count = F.col("delay"), F.col("rows")
    arrivals = events.withColumns(
        {
            "sched_hour": service_hour(F.col("sched_time")),
            "delay": F.col("arrive_time") - F.col("sched_time"),
        }
    )
    buckets = {
        "early": delay < -early_seconds,
        "on_time": delay.between(-early_seconds, late_seconds),
        "late": delay > late_seconds,
    }
    return (
        build_histogram(arrivals.filter(delay.isNotNull()), group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("arrivals"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(bucket)
                for bucket, condition in buckets.items()
            ],
            (F.sum(delay.cast("double") * row_count) / F.sum(row_count)).alias(
                "mean_delay"
            ),
            percentile("delay", 90).alias("p90_delay"),
        )
    )


def stop_headways(
    events: DataFrame,
    bunched_under_seconds: int = 120,
    expected_rows: int | None = None,
) -> DataFrame:
    """Compute headway statistics and bus bunching counts per route, direction and stop.

    The grouping key is nearly unique per event, so the partition count scales with the number of events.
    Pass an estimate as `expected_rows` to avoid counting them; it does not affect the result.
    """
    num_partitions = compute_num_partitions(
        events.sparkSession, events.count() if expected_rows is None else expected_rows
    )
    stop_day_keys = [*_STOP_KEYS, "service_date"]
    non_null_events = events.filter(F.isnotnull("stop_id") & F.isnotnull("arrive_time"))
    arrivals = (
        non_null_events.repartition(num_partitions, *_STOP_KEYS, *RUN)
        .groupBy(*_STOP_KEYS, *RUN)
        .agg(F.min("arrive_time").alias("second"))
    )
    # The window sorts only each day's distinct arrival times. Buses arriving in the same second have a headway of 0.
    arrival_times = (
        arrivals.repartition(num_partitions, *stop_day_keys)
        .groupBy(*stop_day_keys, "second")
        .agg((F.count("*") - 1).alias("ties"))
    )
    gap = F.col("second") - F.lag("second").over(
        Window.partitionBy(*stop_day_keys).orderBy("second")
    )
    headway_count = F.count("gap") + F.sum("ties")
    gaps_by_stop = arrival_times.withColumn("gap", gap).groupBy(*_STOP_KEYS)
    return gaps_by_stop.agg(
        headway_count.alias("headways"),
        F.try_divide(
            F.coalesce(F.sum(F.col("gap").cast("double")), F.lit(0)), headway_count
        ).alias("mean_headway"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("max_headway"),
        (F.count_if(F.col("gap") < bunched_under_seconds) + F.sum("ties")).alias(
            "bunched"
        ),
    ).filter(F.col("headways") > 0)


def dwell_time_model(
    events: DataFrame, longest_dwell: int = 600, least_observations: int = 30
) -> DataFrame:
    """Fit dwell = base + seconds_per_on * ons + seconds_per_off * offs for each route using least squares.

    If boardings and alightings are constant or collinear, there is no unique solution, so the coefficients
    and RMSE are null.
    """
    dwell = F.col("leave_time") - F.col("arrive_time")
    valid_events = events.filter(
        dwell.between(0, longest_dwell) & (F.col("ons") >= 0) & (F.col("offs") >= 0)
    )
    fits = fit_least_squares(
        valid_events.withColumn("dwell", dwell), "route_id", ["ons", "offs"], "dwell"
    )
    weight_names = ["base_seconds", "seconds_per_on", "seconds_per_off"]
    weights = [
        F.col("weights")[index].alias(name) for index, name in enumerate(weight_names)
    ]
    return fits.filter(F.col("observations") >= least_observations).select(
        "route_id", "observations", *weights, "rmse"
    )
