"""TSV export of the trip table for bulk loading into a database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.schemas import TRIP_SCHEMA, require_columns

# Limits each file to tens of megabytes, so that files load in parallel and each can be read whole.
TRIPS_PER_FILE = 1_000_000


def export_trips(trips: DataFrame, export_dir: str) -> None:
    """Write all trips as headerless TSV to `export_dir`, which must not already exist."""
    require_columns(trips, TRIP_SCHEMA.names)
    line = F.concat_ws(
        "\t", *[_format_field(F.col(name).cast("string")) for name in TRIP_SCHEMA.names]
    )
    trips.select(line).write.option("maxRecordsPerFile", TRIPS_PER_FILE).text(
        export_dir
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as one `line` per trip. Newlines inside quoted fields do not end a record."""
    lines = F.regexp_extract_all("value", F.lit(r'((?:[^"\n]++|"[^"]*+")*+)\n'), 1)
    return spark.read.text(export_dir, wholetext=True).select(
        F.explode(lines).alias("line")
    )


def _format_field(value: Column) -> Column:
    """Format a TSV field, quoting it only if it has a tab, line break or quote. Null and empty values are blank."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[\t\n\r"]'), quoted).otherwise(
        F.coalesce(value, F.lit(""))
    )
