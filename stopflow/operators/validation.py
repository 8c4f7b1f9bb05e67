"""Row-level conversion and validation rules for the ten validated fields."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.codes import to_day_type, to_direction
from stopflow.functions.numbers import to_id, to_number
from stopflow.functions.once import built_once, with_materialized_columns
from stopflow.functions.records import names_where
from stopflow.schemas import require_columns


@dataclass(frozen=True)
class ConversionRule:
    """Conversion rule for a field. A value is invalid if and only if it converts to null."""

    convert: Callable[[Column], Column]
    numeric: bool = True
    unfit_number: str | None = None

    def failure_reason(self, raw: Column) -> Column:
        """Return the reason code for a value that fails this rule."""
        return (
            F.when(raw.isNull() | raw.rlike(r"\A\s*+\z"), "missing")
            .when(to_number(raw).isNull(), "not_a_number")
            .otherwise(self.unfit_number)
        )


ID_RULE = ConversionRule(to_id, unfit_number="not_an_id")
NUMBER_RULE = ConversionRule(to_number)
DIRECTION_RULE = ConversionRule(to_direction, numeric=False, unfit_number="not_0_or_1")
DAY_TYPE_RULE = ConversionRule(to_day_type, numeric=False)

# Validated fields, in the order their failures are reported.
FIELD_RULES = {
    "vehicle_number": ID_RULE,
    "route_number": ID_RULE,
    "trip_number": NUMBER_RULE,
    "direction": DIRECTION_RULE,
    "service_key": DAY_TYPE_RULE,
    "trip_id": ID_RULE,
    "ons": NUMBER_RULE,
    "offs": NUMBER_RULE,
    "train": NUMBER_RULE,
    "maximum_speed": NUMBER_RULE,
}
VALIDATED_FIELDS = list(FIELD_RULES)

# Maps source field names to trip table column names.
TRIP_COLUMN_MAPPING = {
    "trip_id": "trip_id",
    "route_number": "route_id",
    "vehicle_number": "vehicle_id",
    "service_key": "service_key",
    "direction": "direction",
}


def with_record_fields(records: DataFrame) -> DataFrame:
    """Flatten `record` into one string column per validated field (null if absent) and an `extras` map."""
    return records.withColumns(_record_field_columns())


def validate(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Apply the conversion rules, then add a `failed` list of invalid fields and a `valid` flag.

    `extra_columns` are computed from the raw values in the same pass.
    """
    require_columns(df, VALIDATED_FIELDS)
    return with_materialized_columns(
        df, **_conversion_columns(), **extra_columns
    ).withColumns(_validation_columns())


def rename_trip_columns(validated: DataFrame) -> DataFrame:
    """Rename source fields to match the trip table schema."""
    return validated.withColumnsRenamed(TRIP_COLUMN_MAPPING)


def select_valid_trips(validated: DataFrame) -> DataFrame:
    """Return valid, in-service rows with the trip table's column names."""
    return rename_trip_columns(
        validated.filter(F.col("valid") & (F.col("trip_id") > 0))
    )


@built_once
def _record_field_columns() -> dict[str, Column]:
    record = F.col("record")
    extras = F.map_filter(record, lambda name, _: ~name.isin(VALIDATED_FIELDS))
    return {field: record[field] for field in VALIDATED_FIELDS} | {"extras": extras}


@built_once
def _conversion_columns() -> dict[str, Column]:
    return {field: rule.convert(F.col(field)) for field, rule in FIELD_RULES.items()}


@built_once
def _validation_columns() -> dict[str, Column]:
    return {
        "failed": names_where(**{field: F.isnull(field) for field in VALIDATED_FIELDS}),
        "valid": reduce(and_, map(F.isnotnull, VALIDATED_FIELDS)),
    }
