"""Skew-handling operators must match standard Spark results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopflow.operators.gate import ROW_BATCH_SPEC, Gate
from stopflow.operators.quantiles import build_histogram, percentile
from stopflow.operators.skew import (
    NUM_SALT_BUCKETS,
    _salt_hot_keys,
    join_skewed,
    with_running_sums,
)
from tests.support.compare import assert_same_rows
from tests.support.made_up import record

ROW_COUNT = 60_000

# Lower the size thresholds so Spark treats a few megabytes as it would terabytes under the default settings.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000 + 1)
    return spark.range(ROW_COUNT, numPartitions=12).withColumn("key", key)


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skew_join_distributes_hot_key_across_partitions(skewed, configure, adaptive):
    configure(LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": adaptive})
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("least"))
    joined_df = join_skewed(skewed, lookup_df, ["key"]).filter(
        F.col("id") >= F.col("least")
    )
    baseline_df = skewed.join(lookup_df, "key").select(joined_df.columns)
    assert_same_rows(joined_df, baseline_df)
    assert (
        max_partition_fraction(joined_df)
        < 0.15
        < 1 / 3
        < max_partition_fraction(baseline_df)
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_skew_join_preserves_join_type_semantics(spark, configure, adaptive, how):
    configure({"spark.sql.adaptive.enabled": adaptive})
    df = spark.range(9, numPartitions=3).select(
        F.nullif(F.col("id") % 3, F.lit(2)).alias("key")
    )
    lookup_df = df.distinct().filter(~F.col("key").eqNullSafe(1))
    expected_keys = {"left": [0, 1, None], "left_semi": [0, None], "left_anti": [1]}[
        how
    ]
    assert_same_rows(
        join_skewed(df, lookup_df, ["key"], how), [(key,) for key in expected_keys * 3]
    )


def test_salting_replicates_only_hot_keys_in_lookup(spark):
    df = spark.range(3000).select(F.greatest("id", F.lit(1000)).alias("key"))
    _, lookup_df = _salt_hot_keys(
        df, spark.range(3000).select(F.col("id").cast("int").alias("key")), ["key"]
    )
    assert lookup_df.count() == 3000 + NUM_SALT_BUCKETS - 1


def test_validation_distributes_large_batch_across_partitions(skewed, configure):
    configure(LARGE_DATA_CONF)
    fields = {name: F.lit(value) for name, value in record().items()}
    fields |= {
        "trip_id": F.col("id").cast("string"),
        "ons": F.when(F.col("key") % 10 != 1, "3"),
    }
    df = skewed.withColumns({"batch_id": F.col("key"), "seq": F.col("id"), **fields})
    validator = Gate.for_rows(df, ROW_BATCH_SPEC)
    assert validator.trips().count() == df.filter(F.isnotnull("ons")).count()
    assert max_partition_fraction(validator.accepted_rows().checkpoint()) < 0.15
    assert max_partition_fraction(validator.trips()) < 0.15


@pytest.mark.parametrize("keys", [["key"], ["key", "nothing"], []])
@pytest.mark.parametrize("slice_rows", [1, 300, 10**9])
def test_running_sums_match_window_function_for_any_slice_size(
    skewed, keys, slice_rows
):
    df = skewed.filter(F.col("id") < 12_000).withColumns(
        {
            "nothing": F.lit(None).cast("string"),
            "label": F.nullif((F.col("id") % 7).cast("string"), F.lit("3")),
        }
    )
    amount = F.col("id") % 11 - 5
    window = Window.partitionBy(*keys)
    expected_df = df.select(
        "*",
        F.sum(amount).over(window.orderBy("label", "id")),
        F.sum(amount).over(window),
    )
    assert_same_rows(
        with_running_sums(df, keys, ["label", "id"], {"sum": amount}, slice_rows),
        expected_df,
    )


def test_running_sums_distribute_hot_key_across_partitions(skewed, configure):
    configure(LARGE_DATA_CONF)
    assert (
        max_partition_fraction(
            with_running_sums(skewed, ["key"], ["id"], {"place": F.lit(1)}, 300)
        )
        < 0.15
    )


def test_percentiles_are_exact_for_large_group(spark):
    values_df = spark.range(1, 300_001).select(
        F.lit(1).alias("key"), (F.col("id") / 8).alias("value")
    )
    result = (
        build_histogram(values_df, ["key"], "value")
        .agg(*[percentile("value", p) for p in (1, 50, 99, 100)])
        .first()
    )
    assert tuple(result) == (3000 / 8, 150_000 / 8, 297_000 / 8, 300_000 / 8)
