"""Ridership metrics per trip, route, stop and bus, computed from clean stop events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.analytics.events import RUN, STOP_ORDER, with_stop_numbers
from stopflow.functions.numbers import safe_ratio
from stopflow.operators.skew import join_skewed
from stopflow.workspace import materialize

_ROUTE_DIRECTION_KEYS = ["route_id", "direction"]


def aggregate_runs(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events to one row per run, with first-stop attributes and totals across all stops."""
    first_stop = F.struct(
        "route_id", "direction", "service_key", F.col("ons").alias("first_stop_ons")
    )
    runs = events.groupBy(*RUN).agg(
        F.min_by(first_stop, F.struct(*STOP_ORDER)).alias("first_stop"),
        F.min("sched_time").alias("start_time"),
        F.count("*").alias("stops"),
        F.sum("ons").alias("ons"),
        F.sum("offs").alias("offs"),
        F.max("maximum_speed").alias("top_speed"),
        *extra_aggs,
    )
    return runs.select("*", "first_stop.*").drop("first_stop")


def trip_ridership(events: DataFrame) -> DataFrame:
    """Return each run's ridership, peak load and first-stop boardings (the only count the loaders retain)."""
    events_with_load = with_stop_numbers(events, load=F.col("ons") - F.col("offs"))
    return aggregate_runs(events_with_load, F.max("load").alias("peak_load")).select(
        *RUN,
        *_ROUTE_DIRECTION_KEYS,
        "service_key",
        "start_time",
        "stops",
        "first_stop_ons",
        "ons",
        "offs",
        "peak_load",
        "top_speed",
    )


def route_daily_ridership(events: DataFrame) -> DataFrame:
    """Return daily runs and boardings per route, with a rolling seven-day total and boardings a week earlier."""
    daily_totals = (
        aggregate_runs(events)
        .groupBy("route_id", "service_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum("ons").alias("ons"),
        )
    )
    date_window = Window.partitionBy("route_id").orderBy(F.unix_date("service_date"))
    return daily_totals.withColumns(
        {
            "ons_7_days": F.sum("ons").over(date_window.rangeBetween(-6, 0)),
            "ons_week_before": F.sum("ons").over(date_window.rangeBetween(-7, -7)),
        }
    )


def busiest_stops(events: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` stops by boardings for each route and direction, with their share of its total."""
    stop_totals = materialize(
        events.filter(F.isnotnull("stop_id"))
        .groupBy(*_ROUTE_DIRECTION_KEYS, "stop_id")
        .agg(F.count("*").alias("visits"), F.sum("ons").alias("ons"))
    )
    # Use the window only for ranking so Spark can apply the top-k limit per partition before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*_ROUTE_DIRECTION_KEYS).orderBy(F.desc("ons"), "stop_id")
    )
    top_stops = stop_totals.withColumn("place", rank).filter(F.col("place") <= places)
    route_totals = stop_totals.groupBy(*_ROUTE_DIRECTION_KEYS).agg(
        F.sum("ons").alias("all_ons")
    )
    share = safe_ratio(F.col("ons"), F.col("all_ons"))
    return join_skewed(top_stops, route_totals, _ROUTE_DIRECTION_KEYS).select(
        *_ROUTE_DIRECTION_KEYS,
        "place",
        "stop_id",
        "visits",
        "ons",
        share.alias("share"),
    )
