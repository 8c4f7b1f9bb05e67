"""Reports on the topic's delivery reliability and latency."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.times import FLEET_TIME_ZONE, local_date, seconds_between
from stopflow.operators.quantiles import build_histogram, percentile
from stopflow.operators.skew import best_per_key


def build_delivery_report(
    messages_df: DataFrame, time_zone: str = FLEET_TIME_ZONE
) -> DataFrame:
    """Report message count, redelivery count and first-delivery latency per publish date."""
    deliveries_df = messages_df.select(
        "message_id", "seq", "received_at", "published_at"
    ).distinct()
    first_deliveries_df = best_per_key(
        deliveries_df,
        ["message_id", "seq"],
        ["received_at"],
        (F.count("*") - 1).alias("again"),
    )
    latencies_df = first_deliveries_df.select(
        local_date(F.col("published_at"), time_zone).alias("publish_date"),
        seconds_between(F.col("published_at"), F.col("received_at")).alias("lag"),
        "again",
    )
    return (
        build_histogram(
            latencies_df, ["publish_date"], "lag", F.sum("again").alias("again")
        )
        .groupBy("publish_date")
        .agg(
            F.sum("rows").alias("messages"),
            F.sum("again").alias("redeliveries"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def summarize_daily_outputs(
    trips_df: DataFrame,
    archive_df: DataFrame,
    quarantine_df: DataFrame,
    dead_letters_df: DataFrame,
    time_zone: str = FLEET_TIME_ZONE,
) -> DataFrame:
    """Count batches and rows in a subscriber's four outputs for each local date on which it received data."""

    def aggregate_by_day(
        df: DataFrame, timestamp_col: str, **aggregations: Column
    ) -> DataFrame:
        grouped = df.groupBy(
            local_date(F.col(timestamp_col), time_zone).alias("archive_date")
        )
        return grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])

    row_count = F.count("*")
    batch_count = F.count_distinct("batch_start")
    daily_count_dfs = [
        aggregate_by_day(
            trips_df.filter(F.isnotnull("batch_start")),
            "batch_start",
            loaded_batches=batch_count,
            trips=row_count,
        ),
        aggregate_by_day(quarantine_df, "batch_start", rejected_batches=batch_count),
        aggregate_by_day(archive_df, "batch_start", archive_rows=row_count),
        aggregate_by_day(dead_letters_df, "received_at", dead_letters=row_count),
    ]
    summary_df = reduce(
        lambda left, right: left.join(right, "archive_date", "full"), daily_count_dfs
    ).fillna(0)
    return summary_df.select(
        "archive_date",
        "loaded_batches",
        "rejected_batches",
        "trips",
        "archive_rows",
        "dead_letters",
    )
