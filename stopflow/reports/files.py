"""Reports on invalid, duplicate and missing data in the landed files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.numbers import to_id
from stopflow.functions.once import with_materialized_columns
from stopflow.functions.records import names_where
from stopflow.operators.gate import Gate
from stopflow.operators.graph import find_connected_components
from stopflow.operators.landed import (
    FILE_BATCH_SPEC,
    extract_file_records,
    parse_files,
    with_record_ids,
    file_name_to_vehicle,
)
from stopflow.operators.screening import parse_roster_entries, get_roster_ids
from stopflow.operators.skew import best_per_key, join_skewed
from stopflow.operators.validation import VALIDATED_FIELDS, TRIP_COLUMN_MAPPING
from stopflow.schemas import FILE_KEY_SCHEMA
from stopflow.workspace import materialize

_FILE_KEY_COLUMNS = FILE_KEY_SCHEMA.names


def find_missing_columns(files_df: DataFrame) -> DataFrame:
    """Find validated fields missing from every record of a file. Such files are rejected regardless of their values."""

    def is_missing(field: str) -> Column:
        return ~F.exists("records", lambda record: F.map_contains_key(record, field))

    missing_fields = names_where(
        **{field: is_missing(field) for field in VALIDATED_FIELDS}
    )
    well_formed_df = parse_files(files_df).filter(F.isnull("defect"))
    file_summary_df = well_formed_df.select(
        *_FILE_KEY_COLUMNS,
        F.size("records").cast("bigint").alias("records"),
        missing_fields.alias("missing")
    )
    return file_summary_df.withColumn("field", F.explode("missing")).select(
        *_FILE_KEY_COLUMNS,
        "field",
        F.col("field").isin(*TRIP_COLUMN_MAPPING).alias("needed_for_trip"),
        "records"
    )


def find_duplicate_records(files_df: DataFrame) -> DataFrame:
    """Find records dropped by raw or typed deduplication, flagging those that differ from the retained record."""
    record = F.col("record")
    readings = F.array(
        *[record[field] for field in VALIDATED_FIELDS if field != "trip_id"]
    )
    records_df = materialize(
        extract_file_records(files_df).withColumn("readings", readings)
    )
    raw_df = records_df.withColumn("trip_id", record["trip_id"])
    typed_df = Gate.for_records(
        records_df, FILE_BATCH_SPEC, carry=["readings"]
    ).accepted_rows()
    return _find_dropped_duplicates(raw_df, "raw").union(
        _find_dropped_duplicates(typed_df, "typed")
    )


def find_vehicle_mismatches(files_df: DataFrame) -> DataFrame:
    """Summarize records whose vehicle ID differs from the requested vehicle. No loader checks this."""
    source_files_df = files_df.withColumn(
        "source_vehicle", file_name_to_vehicle(F.col("file_name"))
    )
    records_df = extract_file_records(
        source_files_df.withColumn("requested_id", to_id(F.col("source_vehicle")))
    )
    return (
        with_record_ids(records_df, vehicle_id="vehicle_number")
        .filter(F.col("vehicle_id") != F.col("requested_id"))
        .groupBy("source_vehicle", "vehicle_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("service_date").alias("days"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
    )


def compute_roster_coverage(roster_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Classify each vehicle as `active`, `silent` (on the roster but with no records) or `unlisted`."""
    roster_counts_df = (
        with_materialized_columns(
            parse_roster_entries(roster_df), vehicle_id=to_id(F.col("source_vehicle"))
        )
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("roster_lines"))
    )
    record_counts_df = (
        with_record_ids(extract_file_records(files_df), vehicle_id="vehicle_number")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("service_date").alias("days"),
            F.max("service_date").alias("last_date"),
        )
    )
    status = (
        F.when(F.isnull("records"), "silent")
        .when(F.isnull("roster_lines"), "unlisted")
        .otherwise("active")
    )
    vehicles_df = roster_counts_df.join(record_counts_df, "vehicle_id", "full").filter(
        F.isnotnull("vehicle_id")
    )
    return vehicles_df.withColumn("status", status).fillna(
        0, ["roster_lines", "records", "days"]
    )


def find_reporting_gaps(roster_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Find ranges of consecutive days without landed records for each roster vehicle."""
    date_range = files_df.agg(
        F.min("service_date").cast("string"), F.max("service_date").cast("string")
    ).first()
    start_date, end_date = (F.lit(day).cast("date") for day in date_range)
    roster_ids_df = get_roster_ids(roster_df)
    reported_days_df = (
        parse_files(files_df)
        .filter(F.isnull("defect"))
        .select(
            file_name_to_vehicle(F.col("file_name")).alias("source_vehicle"),
            "service_date",
        )
        .join(roster_ids_df, "source_vehicle", "left_semi")
    )
    # Each gap ends just before a day with data. Add a sentinel after the end date to capture trailing gaps.
    boundaries_df = reported_days_df.union(
        roster_ids_df.withColumn("service_date", F.date_add(end_date, 1))
    )
    previous_date = F.lag("service_date").over(
        Window.partitionBy("source_vehicle").orderBy("service_date")
    )
    gaps_df = boundaries_df.select(
        "source_vehicle",
        F.coalesce(F.date_add(previous_date, 1), start_date).alias("first_date"),
        F.date_sub("service_date", 1).alias("last_date"),
    )
    gap_days = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return gaps_df.withColumns(
        {"days": gap_days, "ongoing": F.col("last_date") == end_date}
    ).filter(gap_days > 0)


def find_linked_file_groups(files_df: DataFrame) -> DataFrame:
    """Group files that share trips, directly or transitively, and so must be reloaded together."""
    records_df = with_record_ids(extract_file_records(files_df), trip_id="trip_id")
    positive_trip_id = F.when(F.col("trip_id") > 0, F.col("trip_id"))
    edges_df = materialize(
        records_df.select(
            F.struct(*_FILE_KEY_COLUMNS).alias("node"), positive_trip_id.alias("link")
        )
    )
    components_df = find_connected_components(
        edges_df.select("node").distinct(), edges_df.filter(F.isnotnull("link"))
    )
    return components_df.select(
        "node.*",
        F.col("first.service_date").alias("group_date"),
        F.col("first.file_name").alias("group_file"),
        F.col("size").alias("group_size"),
    )


def _find_dropped_duplicates(records_df: DataFrame, stage: str) -> DataFrame:
    dedup_keys = [*_FILE_KEY_COLUMNS, "trip_id"]
    records_df = records_df.select(*dedup_keys, "seq", "readings")
    first_records_df = best_per_key(
        records_df, dedup_keys, ["seq"], F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    retained_df = first_records_df.select(
        *dedup_keys,
        F.col("seq").alias("kept_seq"),
        F.col("readings").alias("kept_readings")
    )
    dropped_df = join_skewed(records_df, retained_df, dedup_keys).filter(
        F.col("seq") != F.col("kept_seq")
    )
    readings_differ = F.col("readings") != F.col("kept_readings")
    return dropped_df.select(
        *_FILE_KEY_COLUMNS,
        "seq",
        F.lit(stage).alias("stage"),
        "kept_seq",
        readings_differ.alias("differs")
    )
