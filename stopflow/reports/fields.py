"""Data quality reports for the validated fields in the tabular export."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.codes import (
    DAY_TYPES,
    calendar_day_type,
    normalize_service_code,
    to_day_type,
)
from stopflow.functions.once import with_materialized_columns
from stopflow.operators.gate import ROW_BATCH_SPEC, deduplicate_raw_rows
from stopflow.operators.skew import best_per_key, limit_partition_size
from stopflow.operators.validation import (
    VALIDATED_FIELDS,
    FIELD_RULES,
    ConversionRule,
    validate,
)


def summarize_rejection_causes(df: DataFrame) -> DataFrame:
    """Report the failure count, first invalid value and reason per rejected batch and failing field."""
    raw_values = F.create_map(
        *[expr for field in VALIDATED_FIELDS for expr in (F.lit(field), F.col(field))]
    )
    partitioned_df = limit_partition_size(
        df.select("batch_id", "seq", *VALIDATED_FIELDS), ["batch_id"], "seq"
    )
    deduplicated_df = deduplicate_raw_rows(partitioned_df, ROW_BATCH_SPEC)
    validated_df = validate(deduplicated_df.withColumn("raw", raw_values))
    failures_df = validated_df.select(
        "batch_id", "seq", "raw", F.explode("failed").alias("field")
    ).select(
        "batch_id",
        "field",
        F.col("seq").alias("first_seq"),
        F.col("raw")[F.col("field")].alias("bad_value"),
    )
    causes_df = best_per_key(
        failures_df,
        ["batch_id", "field"],
        ["first_seq"],
        F.count("*").alias("bad_rows"),
    )
    rule_position = F.array_position(F.lit(VALIDATED_FIELDS), F.col("field"))
    return causes_df.select(
        "batch_id",
        "field",
        "bad_rows",
        "first_seq",
        "bad_value",
        _dispatch_by_rule(lambda rule: rule.failure_reason(F.col("bad_value"))).alias(
            "reason"
        ),
        (
            rule_position == F.min(rule_position).over(Window.partitionBy("batch_id"))
        ).alias("first_cause"),
    )


def profile_fields(df: DataFrame) -> DataFrame:
    """Profile each validated field by day: null, failure and distinct raw value counts, and min/max valid values."""
    raw_value = F.col("raw")
    # Raw values have low cardinality, so convert each distinct value once instead of once per row.
    grouped_values = df.unpivot(
        "service_date", VALIDATED_FIELDS, "field", "raw"
    ).groupBy("service_date", "field", raw_value)
    converted_df = with_materialized_columns(
        grouped_values.agg(F.count("*").alias("rows")),
        passes=_dispatch_by_rule(lambda rule: rule.convert(raw_value).isNotNull()),
        value=_dispatch_by_rule(
            lambda rule: (
                rule.convert(raw_value).cast("double") if rule.numeric else F.lit(None)
            )
        ),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return converted_df.groupBy("service_date", "field").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(raw_value.isNull()).alias("null_count"),
        count_rows_where(~F.col("passes")).alias("failed_count"),
        F.count(raw_value).alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def audit_service_keys(df: DataFrame) -> DataFrame:
    """Report per day whether each service code silently defaulted to weekday and whether it matches the calendar."""
    raw_key_counts_df = df.groupBy("service_date", "service_key", "batch_id").agg(
        F.count("*").alias("rows")
    )
    code_counts_df = raw_key_counts_df.groupBy(
        "service_date", normalize_service_code(F.col("service_key")).alias("code")
    ).agg(
        F.sum("rows").alias("row_count"), F.count_distinct("batch_id").alias("batches")
    )
    day_type = to_day_type(F.col("code"))
    return code_counts_df.select(
        "service_date",
        "code",
        day_type.alias("day_type"),
        (~F.col("code").isin(*DAY_TYPES)).alias("defaulted"),
        (day_type == calendar_day_type(F.col("service_date"))).alias(
            "matches_calendar"
        ),
        "row_count",
        "batches",
    )


def _dispatch_by_rule(build_expr: Callable[[ConversionRule], Column]) -> Column:
    """Apply `build_expr` to the conversion rule for the field named in each row's `field` column."""
    fields_by_rule = {
        rule: [field for field in FIELD_RULES if FIELD_RULES[field] is rule]
        for rule in FIELD_RULES.values()
    }
    return F.coalesce(
        *[
            F.when(F.col("field").isin(fields), build_expr(rule))
            for rule, fields in fields_by_rule.items()
        ]
    )
