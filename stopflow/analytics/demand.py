"""Cluster routes by their hourly boarding profiles."""

import math
import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stopflow.functions.times import service_hour
from stopflow.workspace import materialize

HOURS = range(24)

_KMEANS_SEED = 1

Centroid = list[float]


def build_demand_profiles(events: DataFrame) -> DataFrame:
    """Compute the share of each route's boardings in each hour of the day."""
    boardings = events.filter(F.isnotnull("sched_time") & (F.col("ons") > 0))
    hour = (service_hour(F.col("sched_time")) % len(HOURS)).cast("int").alias("hour")
    # Validation accepts any finite count. Scaling by a power of two prevents overflow without changing the shares.
    scaled_ons = F.greatest(F.col("ons") * 2.0**-64, F.lit(sys.float_info.min))
    hourly_totals = boardings.groupBy("route_id", hour).agg(
        F.sum(scaled_ons).alias("ons")
    )
    route_totals = hourly_totals.groupBy("route_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "ons"))).alias("by_hour"),
        F.sum("ons").alias("ons"),
    )
    shares = F.transform(
        F.sequence(F.lit(HOURS[0]), F.lit(HOURS[-1])),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0.0)) / F.col("ons"),
    )
    return route_totals.select("route_id", shares.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each route's k-means `cluster_no` and `distance` to its centroid.

    Clusters are numbered in order of their lowest route id.

    MLlib provides the initial centroids, but may leave a cluster empty or stop early. They are refined until each
    is the mean of its assigned routes and no cluster is empty while any route differs from its centroid.
    """
    profiles = materialize(profiles)
    centroids = _first_centres(profiles, num_clusters)
    if not centroids:
        return profiles.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
    previous_cost = math.inf
    while True:
        assignments = _assign_clusters(profiles, centroids)
        cluster_stats = _summarize_clusters(assignments)
        outliers = [cluster.farthest for cluster in cluster_stats if cluster.can_split]
        converged = all(
            math.dist(cluster.mean, centroids[cluster.cluster_no]) < 1e-12
            for cluster in cluster_stats
        )
        cost = sum(cluster.cost for cluster in cluster_stats)
        if len(cluster_stats) < num_clusters and outliers:
            centroids = [
                *[centroids[cluster.cluster_no] for cluster in cluster_stats],
                max(outliers).profile,
            ]
        # Any reassignment lowers the cost. Once it stops decreasing, centroids move only due to rounding error.
        elif converged or cost >= previous_cost:
            return _compute_centroid_distances(assignments, cluster_stats)
        else:
            centroids, previous_cost = [cluster.mean for cluster in cluster_stats], cost


def _first_centres(profiles: DataFrame, num_clusters: int) -> list[Centroid]:
    distinct_profiles = materialize(
        profiles.groupBy("profile").agg(F.count("*").alias("routes"))
    )
    # MLlib needs more distinct points than clusters. If there are too few, use each point as a centroid.
    if len(sample_rows := distinct_profiles.take(num_clusters + 1)) <= num_clusters:
        return [row.profile for row in sample_rows]
    kmeans = KMeans(
        k=num_clusters, weightCol="routes", seed=_KMEANS_SEED, initSteps=5, tol=0.0
    )
    model = kmeans.fit(
        distinct_profiles.withColumn("features", array_to_vector("profile"))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _distance_to_centroid(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
        "distance"
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Assign each route to its nearest centroid. `apart` is true unless its profile equals that centroid exactly."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _distance_to_centroid(centroid),
            (centroid != F.col("profile")).alias("apart"),
            index.alias("cluster_no"),
        )

    assignments = profiles.withColumn(
        "nearest", F.array_min(F.transform(F.lit(centroids), build_candidate))
    )
    return assignments.select("route_id", "profile", "nearest.*")


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect per-cluster statistics for one iteration of Lloyd's algorithm, sorted by lowest route id."""
    cluster_stats = assignments.groupBy("cluster_no").agg(
        F.min("route_id").alias("least_route"),
        F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias("mean"),
        F.sum(F.col("distance") ** 2).alias("cost"),
        F.max(F.struct("distance", "apart", "profile")).alias("farthest"),
        (F.min("profile") != F.max("profile")).alias("can_split"),
    )
    return sorted(cluster_stats.collect(), key=lambda cluster: cluster.least_route)


def _compute_centroid_distances(
    assignments: DataFrame, cluster_stats: list[Row]
) -> DataFrame:
    cluster_ids = F.lit([cluster.cluster_no for cluster in cluster_stats])
    centroids = F.lit([cluster.mean for cluster in cluster_stats])
    index = (F.array_position(cluster_ids, F.col("cluster_no")) - 1).cast("int")
    return assignments.select(
        "route_id",
        "profile",
        index.alias("cluster_no"),
        _distance_to_centroid(centroids[index]),
    )
