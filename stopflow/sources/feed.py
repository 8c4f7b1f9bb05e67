"""Readers for the feed's snapshot tables and the roster text file."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopflow.schemas import (
    LANDED_FILES_SCHEMA,
    PAGES_SCHEMA,
    RAW_FIELDS_SCHEMA,
    ROSTER_LINES_SCHEMA,
    STOP_ROWS_SCHEMA,
    TRIP_SCHEMA,
    require_columns,
)
from stopflow.sources.topic import FolderTopic


def read_roster_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one vehicle ID per line. `line_no` is increasing but not consecutive."""
    lines_df = spark.read.text(path)
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("raw_line"),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per vehicle report request."""
    return _repartition_if_small(_read_parquet(spark, path, PAGES_SCHEMA), "page_id")


def read_stop_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export with one row per stop. Raises if a column required for validation is missing.

    Without this check, the explicit schema would read a missing column as nulls and every batch would be rejected.
    """
    require_columns(spark.read.parquet(path), RAW_FIELDS_SCHEMA.names)
    return _read_parquet(spark, path, STOP_ROWS_SCHEMA)


@dataclass(frozen=True)
class Feed:
    """Reads the feed's tables from a folder, where each is stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def roster(self) -> DataFrame:
        return _read_parquet(self.spark, self._path("roster"), ROSTER_LINES_SCHEMA)

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self._path("stop_pages"))

    def landed_files(self) -> DataFrame:
        files_df = _read_parquet(
            self.spark, self._path("landing_files"), LANDED_FILES_SCHEMA
        )
        return _repartition_if_small(files_df, "service_date", "file_name")

    def landed_updates(self) -> DataFrame:
        """Read the files that were added or overwritten after the `landed_files` snapshot."""
        files_df = _read_parquet(
            self.spark, self._path("landing_updates"), LANDED_FILES_SCHEMA
        )
        return _repartition_if_small(files_df, "service_date", "file_name")

    def topic(self) -> FolderTopic:
        topic = FolderTopic(self.spark, self._path("stop_messages"))
        return replace(topic, tasks_per_read=_target_num_partitions(topic.read()))

    def stop_rows(self, spread: bool = False) -> DataFrame:
        """Read the stop rows, repartitioning a small table if `spread` is set.

        The shuffle is worthwhile for jobs that transform every row, but not for jobs that aggregate first.
        """
        df = read_stop_rows(self.spark, self._path("stop_rows"))
        return (
            _repartition_if_small(df, "batch_id", F.shiftright("seq", 10))
            if spread
            else df
        )

    def stored_trips(self) -> DataFrame:
        return _read_parquet(self.spark, self._path("stored_trips"), TRIP_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _target_num_partitions(df: DataFrame) -> int | None:
    """Return the number of cores if `df` has at most half that many partitions, otherwise None.

    The feed's text compresses so well that a table that takes seconds to parse may fit in a single input split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores if 2 * df.rdd.getNumPartitions() <= num_cores else None


def _repartition_if_small(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition a small DataFrame across all cores. Return a large one unchanged to avoid a shuffle."""
    num_partitions = _target_num_partitions(df)
    return df.repartition(num_partitions, *partition_cols) if num_partitions else df
