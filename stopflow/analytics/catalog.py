"""Registry of analyses that depend only on clean stop events and can share one curated input table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stopflow.analytics import (
    demand,
    equipment,
    forecast,
    network,
    punctuality,
    ridership,
    sketches,
)

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trip_ridership": lambda events: ridership.trip_ridership(events.drop("stop_no")),
    "route_daily_ridership": ridership.route_daily_ridership,
    "busiest_stops": ridership.busiest_stops,
    "counter_imbalance": equipment.counter_imbalance,
    "implausible_readings": equipment.implausible_readings,
    "schedule_adherence": punctuality.schedule_adherence,
    "stop_headways": punctuality.stop_headways,
    "dwell_time_model": punctuality.dwell_time_model,
    "interlined_route_groups": network.interlined_groups,
    "route_transfer_reach": network.transfer_reach,
    "approx_speed_quantiles": sketches.speed_quantiles,
    "route_demand_clusters": lambda events: demand.cluster_profiles(
        demand.build_demand_profiles(events)
    ),
    "boardings_forecast": lambda events: forecast.forecast_boardings(
        ridership.aggregate_runs(events)
    ),
}
