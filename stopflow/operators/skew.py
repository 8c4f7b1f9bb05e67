"""Joins and running sums that stay parallel under data skew, where one key holds a large fraction of the rows."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from stopflow.workspace import materialize

NUM_SALT_BUCKETS = 64
# Number of most frequent keys to salt when AQE is off. Any other key holds only a small fraction of the table.
MAX_SALTED_KEYS = 1000

# Target slice size when splitting groups. Slices grow larger once MAX_SLICE_BOUNDARIES is reached.
ROWS_PER_SLICE = 20_000
MAX_SLICE_BOUNDARIES = 8191

# Sorting this many stop rows takes about 125 MB.
ROWS_PER_TASK = 500_000
# A key is hot if it fills HOT_SHARE of a task. LEAST_SUPPORT is the minimum support that `freqItems` accepts.
HOT_SHARE, LEAST_SUPPORT = 0.25, 1e-4


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if it is small enough, and otherwise splits each skewed partition of `rows`
    across many tasks. Splitting requires that both sides are shuffled for this join alone and that no later
    step depends on the join's partitioning, which rules out a plain join between aggregates on the same keys.
    Null-safe equality partitions on derived keys, and so meets both conditions.

    If adaptive query execution (AQE) skew joins are disabled, the most frequent keys are salted instead.
    """
    keys = list(keys)
    if not _is_aqe_skew_join_enabled(rows.sparkSession):
        rows, lookup = _salt_hot_keys(rows, lookup, keys)
        keys.append("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        "_salt", *aliases.values()
    )


def best_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *extra_aggs: Column,
    latest: bool = False,
) -> DataFrame:
    """Return the first row per key by `order`, or the last if `latest`, along with any `extra_aggs`.

    This is an aggregate rather than a window, so every task reduces a hot key to one row before the shuffle.
    """
    agg_fn = F.max_by if latest else F.min_by
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order)).alias("_best"), *extra_aggs
    )
    return deduplicated.select(
        ["_best.*" if name == "_best" else name for name in deduplicated.columns]
    )


def fits_one_task(rows: int) -> bool:
    return rows <= ROWS_PER_TASK


def compute_num_partitions(
    spark: SparkSession, total: int, each: int | None = None
) -> int:
    """Return a partition count that splits `total` into at most `each` (default: ROWS_PER_TASK) per partition.

    The count is rounded up to a multiple of the core count, so all cores get the same number of tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(total / (each or ROWS_PER_TASK) / num_cores), 1)


def limit_partition_size(
    table: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Limit partitions to about ROWS_PER_TASK rows, ahead of a step that sorts each whole partition.

    Spark splits files by compressed size, so an input split of the feed can hold millions of rows. Rows are first
    counted per partition, which reads no columns of a stored table. If any partition is too large, the table is
    repartitioned by `keys` and ranges of `position`. Adjacent rows stay together for partial aggregation, and a
    hot key is still spread across partitions.
    """
    partition_counts = table.groupBy(F.spark_partition_id()).count()
    max_rows, total = partition_counts.agg(F.max("count"), F.sum("count")).first()
    if fits_one_task(max_rows or 0):
        return table
    position_bucket = (
        F.shiftright(position, 10)
        if isinstance(table.schema[position].dataType, IntegralType)
        else position
    )
    return table.repartition(
        compute_num_partitions(table.sparkSession, total), *keys, position_bucket
    )


def aggregate_in_bounded_partitions(
    rows: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `agg_fn`, a sort-based aggregation that never combines rows with different `key` values.

    Large inputs are repartitioned by key to at most about ROWS_PER_TASK rows per task, and need no further shuffle.
    Hot keys would overload their tasks, so their rows are partially aggregated in their existing partitions. The
    result is the same whichever keys are classified as hot.
    """
    total = rows.count()
    if fits_one_task(total):
        return agg_fn(rows)
    num_partitions = compute_num_partitions(rows.sparkSession, total)
    hot_keys = (
        rows.dropna(subset=key)
        .freqItems([key], max(HOT_SHARE / num_partitions, LEAST_SUPPORT))
        .first()[0]
    )
    is_hot = F.isnull(key) | F.col(key).isin(hot_keys)
    return agg_fn(rows.filter(~is_hot).repartition(num_partitions, key)).union(
        agg_fn(rows.filter(is_hot))
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """For each of `sums`, add an inclusive running sum `<name>` and a group total `<name>_total`.

    `order` must be unique within a group. A plain window would sort a whole group in one task. Instead, a
    large group is split into slices, and each slice is summed independently and offset by the totals of the
    preceding slices. Sampling only determines the slice boundaries, so the result is always exact.
    """
    rows = materialize(rows)
    boundaries = _Cuts.sampled(rows, keys, order, rows_per_slice)
    if boundaries is None:
        return _with_window_sums(rows, keys, order, sums)

    sliced = rows.withColumn("_slice", boundaries.slice_number())
    slice_keys = [*keys, "_slice"]
    slice_sums = _with_window_sums(sliced, slice_keys, order, sums)
    # Only split groups have offsets, so there are at most 2 * MAX_SLICE_BOUNDARIES rows to broadcast.
    offsets = _compute_slice_offsets(sliced.filter(boundaries.in_cut_group), keys, sums)
    joined = slice_sums.join(
        F.broadcast(offsets), F.struct(*slice_keys) == F.col("_of"), "left"
    )
    adjusted_sums = {}
    for name in sums:
        adjusted_sums[name] = F.coalesce(F.col(f"_before.{name}"), F.lit(0)) + F.col(
            name
        )
        adjusted_sums[f"{name}_total"] = F.coalesce(
            F.col(f"_overall.{name}"), F.col(f"{name}_total")
        )
    return joined.withColumns(adjusted_sums).drop(
        "_slice", "_of", "_before", "_overall"
    )


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(setting).lower() == "true" for setting in settings)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Spread hot-key rows across `_salt` buckets, and replicate only those keys' lookup rows to every bucket."""
    # Cast to string so that equal numbers hash the same even if the two sides use different integer widths.
    key_hash = F.xxhash64(*[F.col(name).cast("string") for name in keys])
    key_counts = (
        rows.groupBy(key_hash.alias("_hot"))
        .count()
        .filter(F.col("count") > NUM_SALT_BUCKETS)
    )
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("count"), "_hot")
        .limit(MAX_SALTED_KEYS)
        .select("_hot")
    )
    num_salts = F.when(F.isnull("_hot"), 1).otherwise(NUM_SALT_BUCKETS)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot")
        )

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return with_salt(rows, F.spark_partition_id() % num_salts), with_salt(
        lookup, all_salts
    )


def _with_window_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *[
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ],
        *[
            F.sum(value).over(full_window).alias(f"{name}_total")
            for name, value in sums.items()
        ],
    )


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries for large groups: a constant, sorted array of at most MAX_SLICE_BOUNDARIES sort keys."""

    position: Column
    points: Column
    count: int
    in_cut_group: Column

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int,
    ) -> "_Cuts | None":
        """Sample one row in `rows_per_slice` and return boundaries for groups sampled more than once, if any."""
        sort_key = F.struct(*keys, *order)
        row_hash = F.xxhash64(*keys, *order)
        group_hash = F.xxhash64(F.lit(0), *keys)
        sample = (
            rows.select(*keys, *order)
            .filter(row_hash % rows_per_slice == 0)
            .orderBy(row_hash)
            .limit(MAX_SLICE_BOUNDARIES)
        )
        sample_with_counts = sample.withColumn(
            "_draws", F.count("*").over(Window.partitionBy(*keys))
        )
        summary_aggs = [
            F.to_json(F.collect_list(sort_key)),
            F.count("*"),
            F.collect_set(group_hash),
        ]
        boundaries_json, count, split_group_hashes = (
            sample_with_counts.filter(F.col("_draws") > 1).agg(*summary_aggs).first()
        )
        if not count:
            return None
        boundaries = F.sort_array(
            F.from_json(F.lit(boundaries_json), ArrayType(sample.schema))
        )
        return cls(sort_key, boundaries, count, group_hash.isin(split_group_hashes))

    def slice_number(self) -> Column:
        """Count the boundaries at or before a row using binary search. Return 0 for groups that aren't split."""

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.points, index + step - 1) <= self.position, index + step
            ).otherwise(index)

        steps = F.lit([1 << bit for bit in reversed(range(self.count.bit_length()))])
        return F.when(
            self.in_cut_group, F.aggregate(steps, F.lit(0), advance)
        ).otherwise(0)


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """For each slice, compute the totals of the preceding slices (`_before`) and of its whole group (`_overall`)."""
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals.select(
        F.struct(*keys, "_slice").alias("_of"),
        F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in sums]
        ).alias("_before"),
        F.struct(*[F.sum(name).over(full_window).alias(name) for name in sums]).alias(
            "_overall"
        ),
    )
