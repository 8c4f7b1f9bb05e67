"""Route connectivity analysis.

Duplicate events do not affect graph edges, so only `transfer_reach` requires deduplicated input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators.graph import (
    find_connected_components,
    count_neighbours,
    find_shortest_paths,
)
from stopflow.workspace import materialize, run_concurrently


def interlined_groups(events: DataFrame) -> DataFrame:
    """Find connected components of routes linked by shared vehicle assignments, through which delays propagate."""
    assignment = F.struct("service_date", "vehicle_id", "train")
    route_assignments = materialize(
        events.select(
            F.col("route_id").alias("node"), assignment.alias("link")
        ).distinct()
    )
    components, neighbour_counts = run_concurrently(
        events.sparkSession,
        lambda: find_connected_components(
            route_assignments.select("node").distinct(), route_assignments
        ),
        lambda: materialize(count_neighbours(route_assignments)),
    )
    return components.join(neighbour_counts, "node").select(
        F.col("node").alias("route_id"),
        F.col("neighbours").alias("linked_routes"),
        F.col("first").alias("group_id"),
        F.col("size").alias("group_size"),
    )


def transfer_reach(events: DataFrame) -> DataFrame:
    """Return the minimum transfers to each route from the one with the most events, or null if unreachable."""
    route_stops = materialize(
        events.groupBy(
            F.col("route_id").alias("node"), F.col("stop_id").alias("link")
        ).count()
    )
    routes = route_stops.groupBy("node").agg(F.sum("count").alias("events"))
    busiest_route = routes.orderBy(F.desc("events"), "node").limit(1)
    shortest_paths = find_shortest_paths(
        route_stops.filter(F.isnotnull("link")).drop("count"), busiest_route
    )
    return routes.join(shortest_paths, "node", "left").select(
        F.col("node").alias("route_id"),
        F.col("hops").alias("transfers"),
        F.col("via").alias("via_route"),
    )
