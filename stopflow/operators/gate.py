"""Deduplication and validation that every loader applies to a batch (a landed file or an interval of messages).

1. Deduplicate on the raw `trip_id` string, keeping the first row.
2. Reject the whole batch if any remaining row is invalid.
3. Deduplicate on the numeric `trip_id`, keeping the first row, so that `007` and `7` become one trip.

The order matters: an invalid later duplicate is dropped, while an invalid first row rejects the batch. Each
step uses partial aggregation before its shuffle, so a batch of any size is distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.operators.skew import best_per_key, limit_partition_size, join_skewed
from stopflow.operators.validation import (
    VALIDATED_FIELDS,
    validate,
    with_record_fields,
    rename_trip_columns,
)
from stopflow.schemas import TRIP_SCHEMA, require_columns
from stopflow.workspace import materialize


@dataclass(frozen=True)
class BatchSpec:
    """The key columns that identify a batch and the columns that order its rows."""

    keys: Sequence[str]
    order: Sequence[str]


ROW_BATCH_SPEC = BatchSpec(keys=["batch_id"], order=["seq"])


def deduplicate_raw_rows(
    rows: DataFrame, batch_spec: BatchSpec, *extra_aggs: Column
) -> DataFrame:
    """Keep the first row per batch and raw `trip_id` (step 1). Null ids form one group."""
    return best_per_key(
        rows, [*batch_spec.keys, "trip_id"], batch_spec.order, *extra_aggs
    )


@dataclass(frozen=True)
class Gate:
    """Batch-level data quality gate. Fields are parsed once into `kept`, from which every output is derived."""

    batching: BatchSpec
    kept: DataFrame

    @classmethod
    def for_rows(cls, rows: DataFrame, batch_spec: BatchSpec) -> "Gate":
        """Build a gate from a table with one string column per validated field. Raise if a column is missing."""
        require_columns(rows, [*batch_spec.keys, *batch_spec.order, *VALIDATED_FIELDS])
        return cls._check(
            limit_partition_size(rows, batch_spec.keys, batch_spec.order[-1]),
            batch_spec,
            F.lit(True),
            (),
        )

    @classmethod
    def for_records(
        cls, records: DataFrame, batch_spec: BatchSpec, carry: Sequence[str] = ()
    ) -> "Gate":
        """Build a gate from rows with a `record` map, passing through the columns in `carry`.

        A missing field is null and fails its validation rule. A null service key is accepted as a weekday, but
        if the field is absent from every record, the batch is treated as missing a column and is rejected.
        """
        return cls._check(
            with_record_fields(records),
            batch_spec,
            F.map_contains_key("record", "service_key"),
            carry,
        )

    @classmethod
    def _check(
        cls,
        rows: DataFrame,
        batch_spec: BatchSpec,
        has_service_key: Column,
        carry: Sequence[str],
    ) -> "Gate":
        deduplicated = deduplicate_raw_rows(
            rows.select(
                *batch_spec.keys,
                *batch_spec.order,
                *VALIDATED_FIELDS,
                *carry,
                has_service_key.alias("complete"),
            ),
            batch_spec,
            F.count("*").alias("copies"),
            F.bool_or("complete").alias("names_service_key"),
        )
        return cls(
            batch_spec, materialize(validate(deduplicated).drop("complete", "failed"))
        )

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those that belong to rejected batches."""
        return join_skewed(
            rows, self._rejected_batches(), self.batching.keys, "left_semi"
        )

    def accepted_rows(self) -> DataFrame:
        """Return the deduplicated rows of accepted batches, with typed fields (steps 1 and 2)."""
        rows = self.kept.drop("copies", "names_service_key", "valid")
        return join_skewed(
            rows, self._rejected_batches(), self.batching.keys, "left_anti"
        )

    def trips(self) -> DataFrame:
        """Return one row per accepted batch and trip, with the batch keys and the trip table's columns."""
        keys = self.batching.keys
        order = self.batching.order
        rows = rename_trip_columns(self.accepted_rows()).select(
            *keys, *order, *TRIP_SCHEMA.names
        )
        return best_per_key(rows, [*keys, "trip_id"], order).select(
            *keys, *TRIP_SCHEMA.names
        )

    def accounts(self) -> DataFrame:
        """Summarize each batch: its `outcome` and four record counts that sum to `records_read`."""
        totals = self.kept.groupBy(*self.batching.keys).agg(
            _is_batch_accepted().alias("accepted"),
            F.sum("copies").alias("records_read"),
            F.count("*").alias("kept"),
            F.count_distinct("trip_id").alias("trips"),
        )
        is_accepted = F.col("accepted")
        deduplicated_count = F.col("kept")
        trip_count = F.col("trips")
        return totals.select(
            *self.batching.keys,
            F.when(is_accepted, "loaded").otherwise("rejected").alias("outcome"),
            "records_read",
            (F.col("records_read") - deduplicated_count).alias("raw_repeats"),
            F.when(is_accepted, 0)
            .otherwise(deduplicated_count)
            .alias("rejected_records"),
            F.when(is_accepted, deduplicated_count - trip_count)
            .otherwise(0)
            .alias("typed_repeats"),
            F.when(is_accepted, trip_count).otherwise(0).alias("trips_stored"),
        )

    def _rejected_batches(self) -> DataFrame:
        batch_statuses = self.kept.groupBy(*self.batching.keys).agg(
            _is_batch_accepted().alias("accepted")
        )
        return batch_statuses.filter(~F.col("accepted")).drop("accepted")


def _is_batch_accepted() -> Column:
    return F.bool_and("valid") & F.bool_or("names_service_key")
