"""Parse landed files, each a JSON array of raw records, into records, trips and per-file summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stopflow.functions.numbers import to_id
from stopflow.functions.once import bind_once, with_materialized_columns
from stopflow.functions.records import without_repeated_names
from stopflow.functions.strict_json import parse_strictly
from stopflow.operators.gate import BatchSpec, Gate
from stopflow.operators.skew import compute_num_partitions
from stopflow.schemas import (
    FILE_KEY_SCHEMA,
    LONG,
    RECORD_TYPE,
    TEXT,
    TRIP_SCHEMA,
    schema,
)

RECORD_FILE_SUFFIX = ".json"

FILE_BYTES_PER_TASK = 128 << 20

FILE_BATCH_SPEC = BatchSpec(keys=FILE_KEY_SCHEMA.names, order=["seq"])

FILE_COUNT_COLUMNS = [
    "records_read",
    "raw_repeats",
    "rejected_records",
    "typed_repeats",
    "trips_stored",
]
FILE_SUMMARY_SCHEMA = schema(
    FILE_KEY_SCHEMA, outcome=TEXT, **dict.fromkeys(FILE_COUNT_COLUMNS, LONG)
)


def is_record_file() -> Column:
    """Check whether the file name has the record suffix. Loaders ignore all other files."""
    return F.col("file_name").endswith(RECORD_FILE_SUFFIX)


def vehicle_to_file_name(vehicle_id: Column) -> Column:
    return F.concat(vehicle_id, F.lit(RECORD_FILE_SUFFIX))


def file_name_to_vehicle(file_name: Column) -> Column:
    """Extract the requested vehicle id from a record file's name."""
    return F.left(file_name, F.length(file_name) - len(RECORD_FILE_SUFFIX))


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each record file's text with its parsed `records` and a nullable `defect` column.

    A file is `bad` unless it is exactly one JSON array of objects, and `empty` if that array has no elements.
    """
    records = bind_once(
        parse_strictly(F.col("file_text"), ArrayType(RECORD_TYPE)),
        lambda elements: F.when(
            ~F.exists(elements, lambda element: element.isNull()), elements
        ),
    )
    parsed = with_materialized_columns(
        files.filter(is_record_file()), records=records
    ).drop("file_text")
    return parsed.withColumn(
        "defect",
        F.when(F.isnull("records"), "bad").when(F.size("records") == 0, "empty"),
    )


def explode_records(parsed: DataFrame, keep_defective: bool = False) -> DataFrame:
    """Return one row per record, with its position as `seq`.

    A defective file yields no rows, or one row with a null record if `keep_defective` is set.
    """
    file_columns = [name for name in parsed.columns if name != "records"]
    explode = F.posexplode_outer if keep_defective else F.posexplode
    records = parsed.select(*file_columns, explode("records").alias("seq", "record"))
    return records.select(
        *file_columns,
        F.col("seq").cast("bigint"),
        without_repeated_names(F.col("record")).alias("record")
    )


def extract_file_records(files: DataFrame) -> DataFrame:
    """Return the raw records of all parseable files, in order and including duplicates."""
    return explode_records(parse_files(files)).drop("defect")


def with_record_ids(records: DataFrame, **fields: str) -> DataFrame:
    """Parse the given `record` fields into id columns, null if invalid. Other fields are not validated."""
    return with_materialized_columns(
        records,
        **{name: to_id(F.col("record")[field]) for name, field in fields.items()}
    )


class GatedFiles:
    """Quality gate results for record files, one batch per file. File metadata passes through to the summary."""

    def __init__(self, files: DataFrame):
        # Keep each defective file as one invalid row, so that it appears in the summary without a second parse.
        records = explode_records(parse_files(files), keep_defective=True)
        file_columns = [
            name for name in records.columns if name not in ("seq", "record")
        ]
        self._gate = Gate.for_records(
            records, BatchSpec(file_columns, FILE_BATCH_SPEC.order)
        )

    @classmethod
    def of_table(cls, files: DataFrame) -> "GatedFiles":
        """Build from a stored table of files, which is cheap to scan twice but may have multi-gigabyte partitions.

        Each task sorts all the records it parses. If any partition is too large, the files are therefore
        repartitioned based on their total text size, at the cost of one shuffle.
        """
        partition_sizes = files.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("file_text")).alias("size")
        )
        max_bytes, total_bytes = partition_sizes.agg(
            F.max("size"), F.sum("size")
        ).first()
        if (max_bytes or 0) <= FILE_BYTES_PER_TASK:
            return cls(files)
        return cls(
            files.repartition(
                compute_num_partitions(
                    files.sparkSession, total_bytes, FILE_BYTES_PER_TASK
                ),
                *FILE_KEY_SCHEMA.names
            )
        )

    def is_empty(self) -> bool:
        return self._gate.kept.isEmpty()

    def trips(self) -> DataFrame:
        """Return the trips of accepted files, without deduplicating across files."""
        return self._gate.trips().select(*FILE_KEY_SCHEMA.names, *TRIP_SCHEMA.names)

    def accounts(self) -> DataFrame:
        """Summarize each file's outcome (bad, empty, rejected or loaded) and record counts."""
        counts = {
            name: F.when(F.isnull("defect"), F.col(name)).otherwise(0)
            for name in FILE_COUNT_COLUMNS
        }
        outcome = F.coalesce("defect", "outcome")
        return (
            self._gate.accounts()
            .withColumns({"outcome": outcome, **counts})
            .drop("defect")
        )
