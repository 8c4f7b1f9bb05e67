"""Explicit schemas for the feed. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BYTES = BinaryType()
UTC_TIME = TimestampNTZType()
TEXT_ARRAY = ArrayType(TEXT)
RECORD_TYPE = MapType(TEXT, TEXT)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required_columns: list[str]) -> None:
    """Fail fast with `MissingColumnsError` if `df` is missing any of `required_columns`."""
    existing_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in existing_columns]:
        raise MissingColumnsError(f"input lacks the columns: {', '.join(missing)}")


ROSTER_LINES_SCHEMA = schema(line_no=LONG, raw_line=TEXT)

PAGES_SCHEMA = schema(
    page_id=LONG,
    source_vehicle=TEXT,
    fetched_at=UTC_TIME,
    status_code=IntegerType(),
    html=TEXT,
)

FILE_KEY_SCHEMA = schema(service_date=DATE, file_name=TEXT)

LANDED_FILES_SCHEMA = schema(FILE_KEY_SCHEMA, file_text=TEXT)

# `seq` orders messages that share a `message_id`, such as the records of one published page.
# It is null when the broker assigns each message its own ID.
MESSAGES_SCHEMA = schema(
    message_id=LONG,
    seq=LONG,
    published_at=UTC_TIME,
    received_at=UTC_TIME,
    payload=BYTES,
)

TYPED_FIELDS_SCHEMA = schema(
    vehicle_number=LONG,
    route_number=LONG,
    trip_number=DOUBLE,
    direction=TEXT,
    service_key=TEXT,
    trip_id=LONG,
    ons=DOUBLE,
    offs=DOUBLE,
    train=DOUBLE,
    maximum_speed=DOUBLE,
)

RAW_FIELDS_SCHEMA = schema(**dict.fromkeys(TYPED_FIELDS_SCHEMA.names, TEXT))

STOP_ROWS_SCHEMA = schema(
    schema(batch_id=TEXT, seq=LONG, service_date=DATE),
    RAW_FIELDS_SCHEMA,
    stop_id=TEXT,
    sched_time=TEXT,
    arrive_time=TEXT,
    leave_time=TEXT,
    note=TEXT,
)

STOP_EVENTS_SCHEMA = schema(
    schema(service_date=DATE, vehicle_id=LONG, trip_id=LONG, stop_no=LONG),
    schema(route_id=LONG, trip_number=DOUBLE, direction=TEXT, service_key=TEXT),
    schema(ons=DOUBLE, offs=DOUBLE, train=DOUBLE, maximum_speed=DOUBLE),
    schema(stop_id=LONG, sched_time=LONG, arrive_time=LONG, leave_time=LONG),
    batch_id=TEXT,
    seq=LONG,
)

TRIP_SCHEMA = schema(
    trip_id=LONG, route_id=LONG, vehicle_id=LONG, service_key=TEXT, direction=TEXT
)

# The non-key columns of the trip table.
TRIP_DETAIL_COLUMNS = [name for name in TRIP_SCHEMA.names if name != "trip_id"]
