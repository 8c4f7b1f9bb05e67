"""Bus service analytics queries over the cleaned stop events."""

from pyspark.sql import DataFrame, SparkSession

from stopflow.analytics import (
    demand,
    equipment,
    forecast,
    network,
    punctuality,
    ridership,
    sketches,
)
from stopflow.analytics.events import stop_events, stop_readings, unordered_events
from stopflow.sources.feed import Feed
from stopflow.state import JobState
from stopflow.workspace import materialize


def trip_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's total ridership across all stops and its peak load."""
    return ridership.trip_ridership(_load_stop_events(spark, folder))


def route_daily_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily runs and boardings per route, with rolling seven-day and prior-week figures."""
    return ridership.route_daily_ridership(_load_stop_events(spark, folder))


def busiest_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five stops by boardings for each route and direction."""
    return ridership.busiest_stops(unordered_events(_rows(spark, folder)))


def counter_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles whose boarding and alighting counts don't balance."""
    return equipment.counter_imbalance(unordered_events(_rows(spark, folder)))


def implausible_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that pass validation but fail plausibility checks."""
    return equipment.implausible_readings(_load_stop_events(spark, folder))


def vehicle_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank vehicle-days for equipment checks by anomalies in their counts, speeds and failures."""
    return equipment.compute_anomaly_scores(_rows(spark, folder))


def schedule_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute schedule adherence by route, day type and hour."""
    return punctuality.schedule_adherence(unordered_events(_rows(spark, folder)))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headways and the frequency of bus bunching at each stop."""
    export_row_count = Feed(spark, folder).stop_rows().count()
    return punctuality.stop_headways(
        stop_readings(_rows(spark, folder)), expected_rows=export_row_count
    )


def dwell_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a dwell time model per route: base seconds per stop, plus seconds per boarding and per alighting."""
    return punctuality.dwell_time_model(unordered_events(_rows(spark, folder)))


def interlined_route_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of routes connected by shared work assignments."""
    return network.interlined_groups(stop_readings(_rows(spark, folder)))


def route_transfer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of transfers from the busiest route to every other route."""
    return network.transfer_reach(unordered_events(_rows(spark, folder)))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate central and upper quantiles of maximum speed per route and day type."""
    return sketches.speed_quantiles(unordered_events(_rows(spark, folder)))


def route_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group routes into four clusters by their time-of-day boarding profile."""
    return demand.cluster_profiles(
        demand.build_demand_profiles(unordered_events(_rows(spark, folder)))
    )


def boardings_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual boardings for the latest week's runs, and write a forecast error report."""
    predictions_df = materialize(
        forecast.forecast_boardings(
            ridership.aggregate_runs(_load_stop_events(spark, folder))
        )
    )
    JobState.fresh(spark, "forecast").report(
        "errors", forecast.evaluate_forecast(predictions_df)
    )
    return predictions_df.drop("baseline_ons")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return Feed(spark, folder).stop_rows(spread=True)


def _load_stop_events(spark: SparkSession, folder: str) -> DataFrame:
    return stop_events(_rows(spark, folder))
