"""Jobs that count or scan raw records in the landing folder without loading them."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stopflow.functions.strict_json import parse_strictly
from stopflow.operators.landed import explode_records, is_record_file, parse_files
from stopflow.schemas import FILE_KEY_SCHEMA, TEXT
from stopflow.sources.landing import LandingFolder
from stopflow.state import JobState
from stopflow.workspace import materialize


@dataclass(frozen=True)
class RecordCountResult:
    per_day: DataFrame
    undecodable_files: DataFrame


def count_landed_records(
    landing: LandingFolder, state: JobState, days: Iterable[date] | None = None
) -> RecordCountResult:
    """Count the records in a landing folder for `days` (default: all)."""
    return count_records(landing.read(days), state)


def count_records(files: DataFrame, state: JobState) -> RecordCountResult:
    """Count the array elements in each day's record files, and report files that aren't a single JSON array."""
    record_count = F.array_size(
        parse_strictly(F.when(is_record_file(), F.col("file_text")), ArrayType(TEXT))
    )
    per_file = materialize(
        files.select(*FILE_KEY_SCHEMA.names, record_count.alias("records"))
    )
    is_undecodable = is_record_file() & F.isnull("records")
    per_day = per_file.groupBy("service_date").agg(
        F.count_if(is_record_file()).alias("files"),
        F.count_if(is_undecodable).alias("bad_files"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
    )
    return RecordCountResult(
        per_day,
        state.report(
            "undecodable_files", per_file.filter(is_undecodable).drop("records")
        ),
    )


def scan_records(files: DataFrame, state: JobState) -> DataFrame:
    """Return the raw records from landed files, and list bad or empty files in the `defective_files` report."""
    parsed = materialize(parse_files(files))
    state.report(
        "defective_files", parsed.filter(F.isnotnull("defect")).drop("records")
    )
    return explode_records(parsed).drop("defect")
