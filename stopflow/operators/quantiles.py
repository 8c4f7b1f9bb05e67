"""Exact percentiles that, unlike Spark's `percentile`, avoid collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.operators.skew import with_running_sums


def build_histogram(
    rows: DataFrame, keys: Sequence[str], value_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its count (`rows`), running count and any `extra_aggs`."""
    counts = rows.groupBy(*keys, value_column).agg(
        F.count("*").alias("rows"), *extra_aggs
    )
    return with_running_sums(
        counts, keys, [value_column], {"rows_so_far": F.col("rows")}
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate `build_histogram` output to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        F.when(
            F.col("rows_so_far") * 100 >= F.col("rows_so_far_total") * percent,
            F.col(value_column),
        )
    )
