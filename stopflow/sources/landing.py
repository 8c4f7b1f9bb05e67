"""Access to the landing folder and its archives, laid out as `<yyyy-mm-dd>/<file name>`.

Operations start from a file listing, which is an ordinary DataFrame. Tasks list, read and write files by name, so
the listing is never collected on one node and a job opens only the files it needs.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.functions.once import built_once
from stopflow.paths import SharedPath
from stopflow.schemas import BYTES, FILE_KEY_SCHEMA, LANDED_FILES_SCHEMA, LONG, schema
from stopflow.sources import day_files

_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

# File names come from the data, so percent-encode characters that could allow path traversal, be invalid on a
# file system or hide the file. Maps each regex to the character it matches.
_ESCAPE_PATTERNS = {
    "%": "%",
    "/": "/",
    r"\\": "\\",
    ":": ":",
    r"\x00": "\0",
    r"\A_": "_",
    r"\A\.|\.(?=_COPYING_\z)": ".",
}
_EMPTY_NAME_PLACEHOLDER = "%"


@dataclass(frozen=True)
class LandingFolder:
    """Reads and writes rows of `service_date`, `file_name` and `file_text`, one per file."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> SharedPath:
        return SharedPath(self.spark, self.folder)

    def listing(self, days: Iterable[date] | None = None) -> DataFrame:
        """List the files for `days` (default: all days) without opening them.

        Includes each file's relative path (`place`), size (`length`) and mtime in nanoseconds (`modified`).
        """
        available_days = self.path.matches(_DAY_FOLDER_GLOB)
        selected_days = (
            available_days
            if days is None
            else sorted(set(map(str, days)).intersection(available_days))
        )
        num_partitions = (
            min(len(selected_days), self.spark.sparkContext.defaultParallelism) or 1
        )
        day = F.split(F.lit(" ".join(selected_days)), " ")[F.col("id")].alias("day")
        folders_df = self.spark.range(
            len(selected_days), numPartitions=num_partitions
        ).select(day)
        files_df = folders_df.mapInArrow(
            partial(day_files.list_files, self.path.uri()), day_files.LISTING_SCHEMA
        )
        day = F.split("place", "/")[0]
        name = _unescape(F.split("place", "/")[1])
        return files_df.select(
            day.cast("date").alias("service_date"), name.alias("file_name"), "*"
        )

    def names(self, days: Iterable[date] | None = None) -> DataFrame:
        return self.listing(days).select(FILE_KEY_SCHEMA.names)

    def open(self, listing_df: DataFrame) -> DataFrame:
        """Read each listed file, adding `file_text` and `checksum`. Files deleted since the listing are skipped."""
        reader = partial(day_files.read_files, self.path.uri())
        contents_df = self._dealt(listing_df).mapInArrow(
            reader, schema(listing_df.schema, file_text=BYTES, checksum=LONG)
        )
        # The cast preserves the raw bytes, so even a file that isn't valid UTF-8 can be copied losslessly.
        return contents_df.withColumn("file_text", F.col("file_text").cast("string"))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read every file for `days` (default: all days)."""
        return self.open(self.listing(days)).select(LANDED_FILES_SCHEMA.names)

    def write(self, files_df: DataFrame) -> int:
        """Atomically create or overwrite each file, leaving other files untouched. Return the number written."""
        relative_path = F.concat_ws("/", "service_date", _escape(F.col("file_name")))
        output_df = files_df.select(
            relative_path.alias("place"), F.col("file_text").cast("binary")
        )
        return _sum_file_counts(
            output_df.mapInArrow(
                partial(day_files.write_files, self.path.uri()),
                day_files.FILE_COUNT_SCHEMA,
            )
        )

    def copy(
        self, files_df: DataFrame, destinations: Mapping["LandingFolder", Column]
    ) -> int:
        """Copy each file whose `checksum` still matches to the first destination whose condition it meets, if any."""
        target = F.coalesce(
            *[
                F.when(condition, folder.path.uri())
                for folder, condition in destinations.items()
            ]
        )
        manifest_df = self._dealt(
            files_df.select("place", "checksum", target.alias("target")).dropna()
        )
        return _sum_file_counts(
            manifest_df.mapInArrow(
                partial(day_files.copy_files, self.path.uri()),
                day_files.FILE_COUNT_SCHEMA,
            )
        )

    def withdraw(self, files_df: DataFrame) -> int:
        """Soft-delete each file: keep it in storage, but exclude it from listings until it is rewritten."""
        return _sum_file_counts(
            files_df.select("place").mapInArrow(
                partial(day_files.withdraw, self.path.uri()),
                day_files.FILE_COUNT_SCHEMA,
            )
        )

    def _dealt(self, listing_df: DataFrame) -> DataFrame:
        """Repartition a listing across all cores.

        A listing is tiny compared with its files, so Spark's size-based partitioning would use a single task.
        """
        return listing_df.repartition(
            self.spark.sparkContext.defaultParallelism, "place"
        )


def _sum_file_counts(counts_df: DataFrame) -> int:
    return counts_df.agg(F.sum("files")).first()[0] or 0


def _percent_encode(character: str) -> str:
    return f"%{ord(character):02X}"


@built_once
def _escape(name: Column) -> Column:
    for pattern, character in _ESCAPE_PATTERNS.items():
        name = F.regexp_replace(name, pattern, _percent_encode(character))
    return F.regexp_replace(name, r"\A\z", _EMPTY_NAME_PLACEHOLDER)


@built_once
def _unescape(name: Column) -> Column:
    name = F.regexp_replace(name, rf"\A{_EMPTY_NAME_PLACEHOLDER}\z", "")
    for character in reversed(_ESCAPE_PATTERNS.values()):
        name = F.replace(name, F.lit(_percent_encode(character)), F.lit(character))
    return name
