"""Tests for models and sketches on synthetic data with known ground truth."""

import math
import random
from datetime import timedelta
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stopflow.analytics import demand, equipment, forecast, punctuality, sketches
from stopflow.paths import SharedPath
from stopflow.schemas import DATE, DOUBLE, LONG, STOP_ROWS_SCHEMA, TEXT, schema
from tests.support.compare import assert_same_rows
from tests.support.made_up import DAY, create_df, record

RUNS_SCHEMA = schema(
    service_date=DATE,
    vehicle_id=LONG,
    trip_id=LONG,
    route_id=LONG,
    direction=TEXT,
    service_key=TEXT,
    start_time=LONG,
    ons=DOUBLE,
)


@pytest.fixture(scope="module")
def runs(spark):
    """Generate two weeks of runs on ten routes with distinct peak hours, plus a new route with no start time on the last day."""
    rng, rows = random.Random(1), []
    for trip_id in range(4000):
        route = rng.randrange(10)
        hour = rng.randrange(6, 20)
        ons = (60 if abs(hour - route - 7) < 2 else 10) * rng.uniform(0.7, 1.3)
        rows.append(
            (
                DAY + timedelta(trip_id % 14),
                1,
                trip_id,
                route,
                "Out",
                "Weekday",
                hour * 3600,
                ons,
            )
        )
    return create_df(
        spark,
        [*rows, (DAY + timedelta(13), 1, -1, 99, "Back", "Sunday", None, 5.0)],
        RUNS_SCHEMA,
    )


def test_forecast_learns_peak_hour_per_route(runs):
    predictions_df = forecast.forecast_boardings(runs)
    metrics = forecast.evaluate_forecast(predictions_df).first()
    assert metrics.model_rmse < 0.4 * metrics.baseline_rmse
    assert (
        10 < predictions_df.filter(F.col("route_id") == 99).first().predicted_ons < 60
    )


def test_forecast_does_not_leak_holdout_labels(runs):
    is_holdout = F.col("service_date") >= DAY + timedelta(7)
    corrupted_df = runs.withColumn(
        "ons", F.when(is_holdout, -1e12).otherwise(F.col("ons"))
    )
    expected_df, actual_df = (
        forecast.forecast_boardings(df).drop("ons") for df in (runs, corrupted_df)
    )
    assert_same_rows(actual_df, expected_df)
    untrained_df = forecast.forecast_boardings(runs.filter(is_holdout))
    assert_same_rows(untrained_df.select("predicted_ons").distinct(), [(0.0,)])


@pytest.mark.parametrize("peaks", [[8], [8, 8, 17], [8] * 300 + [12, 17, 21]])
def test_cluster_count_matches_distinct_profile_count(spark, peaks):
    rows = [
        (route, [float(hour == peak) for hour in range(24)])
        for route, peak in enumerate(peaks)
    ]
    clustered_df = demand.cluster_profiles(
        spark.createDataFrame(rows, "route_id bigint, profile array<double>")
    )
    expected = [
        (route, sorted(set(peaks)).index(peak), 0.0) for route, peak in enumerate(peaks)
    ]
    assert_same_rows(clustered_df.drop("profile"), expected)


def test_injected_faults_rank_first_and_report_anomalous_feature(spark):
    faults = {
        1: ("imbalance", {"ons": "5", "offs": "0"}),
        2: ("invalid_share", {"train": "n/a"}),
        3: ("mean_speed", {"maximum_speed": "0"}),
    }
    rng, rows = random.Random(2), []
    for vehicle_id, seq in [
        (vehicle_id, seq) for vehicle_id in range(60) for seq in range(100)
    ]:
        readings = {
            "ons": rng.randrange(6),
            "offs": rng.randrange(6),
            "maximum_speed": rng.randrange(20, 40),
        }
        fields = (
            record(vehicle_number=vehicle_id, **readings)
            | faults.get(vehicle_id, (None, {}))[1]
        )
        rows.append(
            (
                str(vehicle_id),
                seq,
                DAY,
                *[str(fields.get(name)) for name in STOP_ROWS_SCHEMA.names[3:]],
            )
        )
    ranked_df = equipment.compute_anomaly_scores(
        create_df(spark, rows, STOP_ROWS_SCHEMA)
    )
    top_anomalies_df = ranked_df.filter(F.col("rank") <= len(faults)).select(
        "vehicle_id", "most_unusual"
    )
    assert_same_rows(
        top_anomalies_df,
        [(vehicle_id, feature) for vehicle_id, (feature, _) in faults.items()],
    )


def test_trip_id_filter_uses_all_64_bits_with_low_false_positive_rate(spark, tmp_path):
    stored_df = spark.range(100_000).select((F.col("id") * 2**33 + 1).alias("trip_id"))
    sketches.TripIdFilter(SharedPath(spark, str(tmp_path))).build(
        stored_df.union(stored_df)
    )
    reloaded_filter = sketches.TripIdFilter(SharedPath(spark, str(tmp_path)))
    unseen_df = stored_df.select((F.col("trip_id") + 2**32).alias("trip_id"))
    assert reloaded_filter.screen(stored_df).filter(~F.col("maybe_stored")).count() == 0
    assert reloaded_filter.screen(unseen_df).filter("maybe_stored").count() < 1000


def test_finds_frequent_values_when_cardinality_exceeds_counter_capacity(spark):
    row_id = F.col("id")
    trip_id = (
        F.when(row_id % 200 == 0, "common")
        .when(row_id % 500 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    fields = {name: F.lit(None).cast("string") for name in record()} | {
        "trip_id": trip_id
    }
    (result,) = sketches.find_frequent_values(
        spark.range(400_000, numPartitions=7).withColumns(fields)
    ).collect()
    assert (result.raw_value, result.estimated_rows) == (
        "common",
        pytest.approx(2000, abs=1000),
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    row_id = F.col("id")
    stops_df = spark.range(90_000, numPartitions=1).select(
        F.date_add(F.lit(DAY), (row_id % 3).cast("int")).alias("service_date"),
        F.lit("7").alias("route_number"),
        (row_id % 50).cast("string").alias("vehicle_number"),
        (row_id + 1).cast("string").alias("trip_id"),
    )
    estimates, estimates_with_duplicates = (
        sorted(
            sketches.estimate_cumulative_distinct(
                sketches.build_daily_route_sketches(df)
            )
            .drop("row_count")
            .collect()
        )
        for df in (stops_df, stops_df.union(stops_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[0].trips == estimates[0].trips_to_date
    assert [day.trips_to_date for day in estimates] == pytest.approx(
        [30_000, 60_000, 90_000], rel=0.05
    )


def test_dwell_model_recovers_exact_coefficients_and_returns_null_for_constant_boardings(
    spark,
):
    route = F.col("id") % 40
    stop_index = F.floor(F.col("id") / 40)
    ons = F.when(route == 0, stop_index % 5).otherwise(route / 10)
    stops_df = spark.range(6000, numPartitions=7).withColumns(
        {"route_id": route, "ons": ons, "offs": stop_index % 7 * 1.0}
    )
    leave_time = (104 + 3 * F.col("ons") + 2 * F.col("offs")).cast("bigint")
    fits_df = punctuality.dwell_time_model(
        stops_df.withColumns({"arrive_time": F.lit(100), "leave_time": leave_time})
    )
    assert_same_rows(
        fits_df,
        [
            (0, 150, 4.0, 3.0, 2.0, 0.0),
            *[(route_id, 150, *[None] * 4) for route_id in range(1, 40)],
        ],
    )


@pytest.mark.parametrize("glitch", [(1e8, 1e8), (1e200, 0.0)])
def test_dwell_model_matches_exact_least_squares_with_extreme_outlier(spark, glitch):
    rng = random.Random(3)
    stops = [
        (float(rng.randrange(6)), float(rng.randrange(6)), rng.randrange(90))
        for _ in range(40)
    ]
    stops.append((*glitch, 30))
    columns = [list(map(Fraction, column)) for column in zip(*stops, strict=True)]
    means = [sum(column) / len(stops) for column in columns]

    def comoment(i: int, j: int) -> Fraction:
        return sum(
            (a - means[i]) * (b - means[j])
            for a, b in zip(columns[i], columns[j], strict=True)
        )

    determinant = comoment(0, 0) * comoment(1, 1) - comoment(0, 1) ** 2
    ons_coef = (
        comoment(1, 1) * comoment(0, 2) - comoment(0, 1) * comoment(1, 2)
    ) / determinant
    offs_coef = (
        comoment(0, 0) * comoment(1, 2) - comoment(0, 1) * comoment(0, 2)
    ) / determinant
    mse = (
        comoment(2, 2) - ons_coef * comoment(0, 2) - offs_coef * comoment(1, 2)
    ) / len(stops)
    expected = [
        means[2] - ons_coef * means[0] - offs_coef * means[1],
        ons_coef,
        offs_coef,
        math.sqrt(mse),
    ]

    events_df = spark.createDataFrame(
        stops, "ons double, offs double, leave_time bigint"
    )
    fits_df = punctuality.dwell_time_model(
        events_df.withColumns({"route_id": F.lit(7), "arrive_time": F.lit(0)})
    )
    assert fits_df.collect() == [(7, 41, *map(float, expected))]


def test_speed_outliers_are_ranked_by_magnitude(spark):
    speeds = ["1e8", "1e12", "1e300", *["30"] * 20]
    records = [
        record(vehicle_number=str(vehicle_id), maximum_speed=speed)
        for vehicle_id, speed in enumerate(speeds)
    ]
    rows = [
        (str(vehicle_id), 0, DAY, *map(fields.get, STOP_ROWS_SCHEMA.names[3:]))
        for vehicle_id, fields in enumerate(records)
    ]
    top_anomalies = (
        equipment.compute_anomaly_scores(create_df(spark, rows, STOP_ROWS_SCHEMA))
        .orderBy("rank")
        .take(3)
    )
    assert [row.vehicle_id for row in top_anomalies] == [2, 1, 0] and all(
        math.isfinite(row.score) for row in top_anomalies
    )


@pytest.mark.parametrize("factor", [1e12, 1e290])
def test_forecast_scales_linearly_with_labels(runs, factor):
    unscaled_df = forecast.forecast_boardings(runs, glitch_deviations=math.inf)
    scaled_df = forecast.forecast_boardings(
        runs.withColumn("ons", F.col("ons") * factor), glitch_deviations=math.inf
    )
    predicted = F.col("predicted_ons")
    assert_same_rows(
        scaled_df.select("trip_id", predicted / factor),
        unscaled_df.select("trip_id", predicted),
    )


def test_clustering_converges_from_worst_case_initial_centroids(spark, monkeypatch):
    profiles = [[route / 60, 1 - route / 60, *[0.0] * 22] for route in range(60)]
    monkeypatch.setattr(demand, "_first_centres", lambda *_: profiles[:3])
    profiles_df = spark.createDataFrame(
        list(enumerate(profiles)), "route_id bigint, profile array<double>"
    )
    routes = demand.cluster_profiles(profiles_df).collect()
    clusters = [
        [route.profile for route in routes if route.cluster_no == cluster_no]
        for cluster_no in range(4)
    ]
    centroids = [list(map(fmean, zip(*cluster, strict=True))) for cluster in clusters]
    for route in routes:
        distances = [math.dist(route.profile, centroid) for centroid in centroids]
        assert (
            route.distance
            == pytest.approx(distances[route.cluster_no])
            == min(distances)
        )
