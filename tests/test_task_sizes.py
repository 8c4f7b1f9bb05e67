"""Task sizes must stay bounded as tables grow. Limits are lowered here so that small synthetic datasets exceed them."""

import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from stopflow.analytics.punctuality import stop_headways
from stopflow.operators import gate, landed, skew
from stopflow.operators import trips as trip_operators
from stopflow.plans import maintenance
from stopflow.queries.trips import trip_load_during_compaction
from stopflow.schemas import LANDED_FILES_SCHEMA
from stopflow.sinks.table import FileTable, LoadId, open_trip_table
from stopflow.workspace import materialize
from tests.support.compare import assert_same_rows
from tests.support.made_up import create_df, record

ROWS, TASK_ROWS = 24_000, 2_000
DAY = date(2026, 3, 2)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS)


def spy_on_sort_sizes(monkeypatch, module) -> list[int]:
    """Record the row count of the largest input partition each time `module` calls `best_per_key`."""
    max_partition_sizes = []

    def best_per_key_spy(df: DataFrame, *args) -> DataFrame:
        max_partition_sizes.append(
            max(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
        )
        return skew.best_per_key(df, *args)

    monkeypatch.setattr(module, "best_per_key", best_per_key_spy)
    return max_partition_sizes


def create_synthetic_trips(spark, count: int) -> DataFrame:
    columns = [
        "10 * id + 1 AS trip_id",
        "7L AS route_id",
        "9L AS vehicle_id",
        "'Weekday' AS service_key",
    ]
    return spark.range(count).selectExpr(*columns, "'Out' AS direction")


@pytest.fixture
def stored(spark, tmp_path) -> FileTable:
    """Return a table of imported trips, which have no origin and therefore share one `section` partition."""
    table = open_trip_table(spark, str(tmp_path / "trips"))
    table.append(create_synthetic_trips(spark, ROWS), LoadId("import", 0))
    return table


def max_rows_per_file(root_dir: Path, partition_column: str) -> int:
    return max(
        pq.read_metadata(file).num_rows
        for file in root_dir.rglob(f"{partition_column}=*/*.parquet")
    )


def test_restore_trip_ids_bounds_rows_per_output_file(spark, stored, tmp_path):
    files_df = create_df(
        spark,
        [(DAY, "9.json", '[{"trip_id": "112", "vehicle_number": "9"}]')],
        LANDED_FILES_SCHEMA,
    )
    assert maintenance.restore_trip_ids(stored, files_df) == ROWS
    assert_same_rows(
        stored.read().filter("action = 'restored'").select("trip_id"), [(112,)]
    )
    assert max_rows_per_file(tmp_path, "section") < 2 * TASK_ROWS


def test_load_during_compaction_repartitions_large_input_split(
    spark, tmp_path, monkeypatch
):
    text = json.dumps([record() | {"trip_id": str(trip)} for trip in range(1, 41)])
    files = [(DAY, f"{vehicle}.json", text) for vehicle in range(ROWS // 40)]
    create_df(spark, files, LANDED_FILES_SCHEMA).coalesce(3).write.parquet(
        str(tmp_path / "landing_files.parquet")
    )
    create_synthetic_trips(spark, 1).write.parquet(
        str(tmp_path / "stored_trips.parquet")
    )
    monkeypatch.setattr(landed, "FILE_BYTES_PER_TASK", len(text) * TASK_ROWS // 40)
    max_partition_sizes = spy_on_sort_sizes(monkeypatch, gate)
    result_df = trip_load_during_compaction(spark, str(tmp_path))
    expected = [
        (None, 1),
        *[(name, trip) for _, name, _ in files for trip in range(1, 41)],
    ]
    assert_same_rows(result_df.select("file_name", "trip_id"), expected)
    assert max_partition_sizes[0] < 2 * TASK_ROWS


def test_compaction_does_not_broadcast_table(spark, stored, tmp_path, monkeypatch):
    plans, original_reserves = [], FileTable._reserves

    def reserves_spy(*args) -> DataFrame:
        df = original_reserves(*args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(FileTable, "_reserves", reserves_spy)
    assert (
        maintenance.compact_trips(
            stored, open_trip_table(spark, str(tmp_path / "placeholders"))
        )
        == ROWS
    )
    assert "Broadcast" not in plans[0]


def max_rows_per_partition(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect(), default=0)


def test_deduplicate_trips_bounds_partition_size(spark):
    trips_df = (
        create_synthetic_trips(spark, ROWS)
        .coalesce(1)
        .withColumn("file_name", F.lit("9.json"))
    )
    deduplicated_df = trip_operators.deduplicate_trips(trips_df)
    assert_same_rows(
        deduplicated_df.select("trip_id", "merged_rows"),
        [(10 * i + 1, 1) for i in range(ROWS)],
    )
    assert max_rows_per_partition(deduplicated_df) < 2 * TASK_ROWS


def test_aggregation_distributes_hot_key_across_partitions(spark):
    key = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END").alias("key")
    skewed_df = spark.range(ROWS, numPartitions=ROWS // TASK_ROWS).select(key)
    partitioned_df = skew.aggregate_in_bounded_partitions(
        skewed_df, "key", lambda df: df
    )
    assert_same_rows(partitioned_df, skewed_df)
    assert max_rows_per_partition(partitioned_df) < TASK_ROWS


def test_large_compaction_counts_merged_rows_for_hot_and_regular_keys(
    spark, stored, tmp_path
):
    duplicates_df = create_synthetic_trips(spark, ROWS).withColumn("route_id", F.lit(5))
    hot_key_df = duplicates_df.withColumns(
        {"trip_id": F.lit(1), "route_id": F.expr("if(trip_id % 3 = 0, 6, 8)")}
    )
    stored.append(duplicates_df.union(hot_key_df), LoadId("import", 1))
    assert (
        maintenance.compact_trips(
            stored, open_trip_table(spark, str(tmp_path / "placeholders"))
        )
        == ROWS
    )
    expected = [(1, 8, ROWS + 2), *[(10 * i + 1, 5, 2) for i in range(1, ROWS)]]
    assert_same_rows(
        stored.read().select("trip_id", "route_id", "merged_rows"), expected
    )


def test_compaction_skips_reserve_scan_for_table_without_origins(
    spark, stored, tmp_path, monkeypatch
):
    scanned_files = []
    original_write_sections = FileTable._write_sections

    def write_sections_spy(table: FileTable, df: DataFrame, *args) -> int:
        scanned_files.extend(df.inputFiles())
        return original_write_sections(table, df, *args)

    monkeypatch.setattr(FileTable, "_write_sections", write_sections_spy)
    assert (
        maintenance.compact_trips(
            stored, open_trip_table(spark, str(tmp_path / "placeholders"))
        )
        == ROWS
    )
    assert scanned_files and all("writer=import" in file for file in scanned_files)


def test_headway_partition_count_scales_with_event_count(spark):
    columns = [
        "7L AS route_id",
        "'Out' AS direction",
        "id % 100 AS stop_id",
        "id div 100 * 60 AS arrive_time",
    ]
    arrivals_df = spark.range(ROWS).selectExpr(
        *columns, "9L AS vehicle_id", "id div 100 AS trip_id"
    )
    headways_df = stop_headways(
        materialize(arrivals_df.withColumn("service_date", F.lit(DAY)))
    )
    plan = headways_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.findall(r"hashpartitioning\(.*service_date.*, (\d+)\)", plan)
        == [str(ROWS // TASK_ROWS)] * 2
    )
    headway_count = ROWS // 100 - 1
    assert_same_rows(
        headways_df,
        [
            (7, "Out", stop, headway_count, 60.0, 60, headway_count)
            for stop in range(100)
        ],
    )
