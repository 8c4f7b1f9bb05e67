"""Salvage job that recovers valid trips from files rejected because of an invalid value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators.gate import Gate
from stopflow.operators.landed import FILE_BATCH_SPEC, extract_file_records
from stopflow.operators.skew import best_per_key
from stopflow.operators.validation import (
    validate,
    with_record_fields,
    rename_trip_columns,
)
from stopflow.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA
from stopflow.state import JobState
from stopflow.workspace import materialize, run_concurrently


def salvage_rejected_files(files: DataFrame, state: JobState) -> DataFrame:
    """Apply row-level validation to the rejected files in `files`, and return the recovered trips.

    The trips are saved as `recovered_trips` for review before being appended to the trip table. Records that
    still fail are saved as `invalid_records`. If a trip's first record is invalid, its first valid duplicate is used.
    """
    gate = Gate.for_records(extract_file_records(files), FILE_BATCH_SPEC)
    validated = materialize(
        validate(with_record_fields(extract_file_records(gate.rejected(files)))).drop(
            "extras"
        )
    )
    valid = rename_trip_columns(validated.filter("valid")).select(
        *FILE_KEY_SCHEMA.names, "seq", *TRIP_SCHEMA.names
    )
    trips = best_per_key(valid, [*FILE_KEY_SCHEMA.names, "trip_id"], ["seq"]).select(
        valid.columns
    )
    invalid = validated.filter(~F.col("valid")).select(
        *FILE_KEY_SCHEMA.names, "seq", "record", "failed"
    )
    recovered, _ = run_concurrently(
        state.spark,
        lambda: state.report("recovered_trips", trips),
        lambda: state.report("invalid_records", invalid),
    )
    return recovered
