"""File-based tables with atomic, idempotent loads.

Spark writes each load to a hidden staging directory, which is then renamed. Readers never see a partial load, and a
job that retries a load after a crash finds it already committed. Like Spark's streaming checkpoints, this requires a
file system with atomic renames.

Committed files are never modified or deleted. A load that corrects earlier ones lists the keys that it replaces.
Compactions and rewrites create a new generation (see `layout`) and can run concurrently with loads.
"""

from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, StructType

from stopflow.functions.times import FLEET_TIME_ZONE
from stopflow.operators.skew import (
    best_per_key,
    fits_one_task,
    join_skewed,
    compute_num_partitions,
)
from stopflow.paths import SharedPath
from stopflow.schemas import (
    FILE_KEY_SCHEMA,
    LONG,
    TEXT,
    TRIP_SCHEMA,
    UTC_TIME,
    require_columns,
    schema,
)
from stopflow.sinks.layout import MERGED_DIR, Generation, LoadId
from stopflow.sinks.sections import UNPARTITIONED, partition_by_day, local_date_sql
from stopflow.workspace import observe_row_count, create_empty_df

# Identifies a stored trip's source batch: a landed file or an interval of messages.
TRIP_ORIGIN_SCHEMA = schema(FILE_KEY_SCHEMA, batch_start=UTC_TIME)

COMPACT_EVERY = 100

_REPLACED_KEYS = "_replaces"
# `owner` is the writer allowed to replace the row, or null for any writer.
# `reserve` is false for a row that a rewrite retained, and true for one it saved as a hidden fallback.
_METADATA_SCHEMA = schema(owner=TEXT, reserve=BooleanType())
_NO_PARTITION = -(2**31)
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


class Sink(Protocol):
    """Interface for a load target, implemented by both file tables and database tables."""

    def has(self, load: LoadId) -> bool: ...

    def append(
        self, rows: DataFrame, load: LoadId, replaces: DataFrame | None = None
    ) -> int: ...

    def merge_loads(self, min_loads: int | None = None) -> None: ...

    def read(self) -> DataFrame: ...


class ConcurrentRewriteError(RuntimeError):
    """Raised when a rewrite is aborted because a concurrent rewrite committed first."""


@dataclass(frozen=True)
class FileTable:
    """A Parquet or JSON Lines table. Rows are replaced by `key`; loads may omit `optional` columns.

    `section` is the partition expression (see `sections`) and may reference only key columns if there is a key. When
    a rewrite deduplicates rows with the same `identity`, the dropped rows are saved as hidden fallbacks. One of them
    is promoted if the retained row is later replaced.
    """

    path: SharedPath
    schema: StructType
    key: Sequence[str] = ()
    optional: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    section: str = UNPARTITIONED
    identity: Sequence[str] = ()

    def has(self, load: LoadId) -> bool:
        return (self.path / load.folder).exists() or load in Generation.latest(
            self.path
        ).absorbed.items()

    def next_load(self, writer: str) -> LoadId:
        """Return the load ID that follows the last one `writer` committed to this table."""
        return LoadId(
            writer, Generation.latest(self.path).last_number(self.path, writer) + 1
        )

    def is_unused(self) -> bool:
        """Return True if nothing has been committed yet."""
        generation = Generation.latest(self.path)
        return not generation.number and not generation.later_loads(self.path)

    def append(
        self, rows: DataFrame, load: LoadId, replaces: DataFrame | None = None
    ) -> int:
        """Commit `rows` unless `load` is already committed, and return the number of rows written.

        The same commit logically deletes this writer's earlier rows for the keys in `replaces`.
        """
        with self.appending(rows, load, replaces) as row_count:
            return row_count

    @contextmanager
    def appending(
        self, rows: DataFrame, load: LoadId, replaces: DataFrame | None = None
    ) -> Iterator[int]:
        """Run `append` in two phases: stage the rows on entry and commit them on exit."""
        rows = conform_to_schema(rows, self.schema, self.optional)
        if self.has(load):
            yield 0
            return
        if load.number < Generation.latest(self.path).absorbed.get(load.writer, -1):
            raise ValueError(f"{self.path} has merged loads that are later than {load}")
        with self.path.drafting(load.folder) as staging_dir:
            row_count = self._write(rows, staging_dir, self.partition_by)
            if replaces is not None:
                self._mark_replaced(replaces, staging_dir)
            yield row_count

    def refresh(self, rows: DataFrame, load: LoadId, arranged: bool = False) -> None:
        """Commit `rows`, replacing this writer's earlier rows with the same keys.

        Set `arranged` to skip the shuffle when each task already holds rows for only a few output partitions.
        """
        is_first_load = self.is_unused()
        with self.path.drafting(load.folder) as staging_dir:
            self._write(rows, staging_dir, self.partition_by, arranged)
            if not is_first_load:
                self._mark_replaced(
                    self._scan(staging_dir, [staging_dir]).select(*self.key).distinct(),
                    staging_dir,
                )

    def upsert(
        self, rows: DataFrame, load: LoadId, replaces: DataFrame | None = None
    ) -> None:
        """Append `rows`, replacing any keys in `replaces`, and compact periodically. Intended for recurring writers."""
        self.append(
            rows, load, None if replaces is None or self.is_unused() else replaces
        )
        self.merge_loads()

    def merge_loads(self, min_loads: int | None = None) -> None:
        """Compact pending loads into their partitions if there are at least `min_loads` (default: COMPACT_EVERY).

        The result of `read` is unchanged, and unaffected partitions are neither read nor written.
        """
        generation = Generation.latest(self.path)
        loads = generation.later_loads(self.path)
        if len(loads) < (min_loads or COMPACT_EVERY):
            return
        replaced_keys = self._replacements(loads)
        affected_partitions = self.sections_of(
            self.read_loads(loads), *([] if replaced_keys is None else [replaced_keys])
        )
        next_generation = replace(
            generation,
            absorbed=generation.absorbed | dict(loads),
            sections={
                partition: number
                for partition, number in generation.sections.items()
                if int(partition) not in affected_partitions
            },
            corrected=generation.corrected or replaced_keys is not None,
        )
        # If another job creates the next generation first, these loads stay pending until the next compaction.
        with suppress(FileExistsError), (self.path / MERGED_DIR).drafting(
            generation.next_name
        ) as staging_dir:
            self._write_sections(
                self._live_rows(generation, loads, replaced_keys, affected_partitions),
                staging_dir,
            )
            next_generation.save(staging_dir)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame], load: LoadId) -> int:
        """Atomically replace the table's rows with `transform(rows)`. Readers see the old rows until the commit.

        The input includes an `owner` column. Rows that retain both it and their key can still be replaced by their
        original writer; rows with only a key can be replaced by any writer. Concurrent loads apply after the rewrite.
        """
        with self.rewriting(transform, load) as row_count:
            return row_count

    @contextmanager
    def rewriting(
        self, transform: Callable[[DataFrame], DataFrame], load: LoadId
    ) -> Iterator[int]:
        """Run `rewrite` in two phases: stage the new rows on entry and commit them on exit."""
        generation = Generation.latest(self.path)
        loads = generation.later_loads(self.path)
        replaced_keys = self._replacements(loads)
        old_rows = self._live_rows(generation, loads, replaced_keys)
        transformed_rows = transform(self._visible(old_rows, generation, replaced_keys))
        new_rows = conform_to_schema(
            transformed_rows, schema(self.schema, owner=TEXT), [*self.optional, "owner"]
        )

        def resolve_generation_name() -> str:
            # A concurrent compaction is not a conflict: it changes no rows, and the loads it compacted still exist.
            if (latest := Generation.latest(self.path)).rewrites != generation.rewrites:
                raise ConcurrentRewriteError(
                    f"{self.path} was rewritten by another job"
                )
            return latest.next_name

        with (self.path / MERGED_DIR).drafting(resolve_generation_name) as staging_dir:
            row_count = self._write_sections(
                new_rows.withColumn("reserve", F.lit(False)),
                staging_dir,
                old_rows.count(),
            )
            if self.identity:
                self._write_reserves(old_rows, staging_dir)
            high_water_marks = generation.absorbed | dict([*loads, load])
            Generation(
                absorbed=high_water_marks, rewrites=generation.rewrites + 1
            ).save(staging_dir)
            yield row_count

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the committed rows that no later load has replaced. Compacted data is pruned to any `partitions`."""
        generation = Generation.latest(self.path)
        loads = generation.later_loads(self.path)
        replaced_keys = self._replacements(loads)
        return self._visible(
            self._live_rows(generation, loads, replaced_keys, partitions),
            generation,
            replaced_keys,
        ).drop("owner")

    def read_loads(self, loads: Iterable[LoadId]) -> DataFrame:
        """Read the given committed loads as originally written, without listing the rest of the table."""
        return self._scan(
            self.path, [self.path / load.folder for load in loads]
        ).select(*self.schema.names)

    def sections_of(self, *dfs: DataFrame) -> set[int]:
        """Return the partition numbers of the rows or keys in `dfs`."""
        partition_numbers = reduce(
            DataFrame.union, [df.select(self._section()) for df in dfs]
        )
        return {number for (number,) in partition_numbers.distinct().collect()}

    def _live_rows(
        self,
        generation: Generation,
        loads: list[LoadId],
        replaced_keys: DataFrame | None,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        rows = self._scan(
            self.path, [self.path / load.folder for load in loads]
        ).withColumn("owner", F.col("writer"))
        if partition_dirs := generation.section_folders(self.path, partitions):
            rows = rows.union(
                self._scan(self.path / MERGED_DIR, partition_dirs).withColumn(
                    "load", F.lit(-1)
                )
            )
        if replaced_keys is not None:
            joined_rows = join_skewed(rows, replaced_keys, ["owner", *self.key], "left")
            rows = joined_rows.filter(
                F.isnull("replaced_by") | (F.col("load") >= F.col("replaced_by"))
            )
        return rows.select(*self.schema.names, *_METADATA_SCHEMA.names)

    def _visible(
        self, rows: DataFrame, generation: Generation, replaced_keys: DataFrame | None
    ) -> DataFrame:
        if not (self.identity and generation.rewrites):
            return rows.drop("reserve")
        visible_rows = rows.filter("reserve IS NULL OR NOT reserve")
        if generation.corrected or replaced_keys is not None:
            eligible_fallbacks = join_skewed(
                rows.filter("reserve"),
                rows.filter("NOT reserve"),
                self.identity,
                "left_anti",
            )
            visible_rows = visible_rows.unionByName(
                best_per_key(eligible_fallbacks, self.identity, self.schema.names)
            )
        return visible_rows.drop("reserve")

    def _write_reserves(self, old_rows: DataFrame, staging_dir: SharedPath) -> None:
        fallback_rows = self._reserves(old_rows, self._scan(staging_dir, [staging_dir]))
        # There are no fallbacks if no row has an origin key. Spark would also detect the empty result, but would
        # keep scanning the staging directory while it is being renamed.
        if not old_rows.dropna("all", subset=self.key).isEmpty():
            self._write_sections(fallback_rows, staging_dir)

    def _reserves(self, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """For each identity in `new_rows`, return one old row as a fallback per origin that the rewrite dropped."""
        origin_keys = [*self.identity, "owner", *self.key]
        # Force a sort-merge join: based on file size, even a table of millions of rows looks small enough to broadcast.
        new_rows = new_rows.hint("merge")
        matched_rows = join_skewed(
            old_rows.dropna("all", subset=self.key),
            new_rows.select(*self.identity),
            self.identity,
            "left_semi",
        )
        dropped_rows = join_skewed(
            matched_rows,
            new_rows.dropna("all", subset=self.key).select(origin_keys),
            origin_keys,
            "left_anti",
        )
        return best_per_key(dropped_rows, origin_keys, self.schema.names).withColumn(
            "reserve", F.lit(True)
        )

    def _section(self) -> Column:
        return (
            F.coalesce(F.expr(self.section), F.lit(_NO_PARTITION))
            .cast("bigint")
            .alias("section")
        )

    def _key_schema(self) -> StructType:
        return StructType([self.schema[name] for name in self.key])

    def _write_sections(
        self, rows: DataFrame, output_dir: SharedPath, expected_row_count: int = 0
    ) -> int:
        """Write `rows` partitioned by `section`, and return the number of rows written.

        Each task sorts its entire output, so large inputs are repartitioned by row count rather than compressed size.
        """
        rows_with_partition = rows.select("*", self._section())
        partition_by = ["section", *self.partition_by]
        if fits_one_task(expected_row_count):
            return self._write(rows_with_partition, output_dir, partition_by)
        salt = F.xxhash64(
            "section",
            *[
                field.name
                for field in self.schema
                if isinstance(field.dataType, AtomicType)
            ],
        )
        repartitioned_rows = rows_with_partition.repartitionByRange(
            compute_num_partitions(self.path.spark, expected_row_count),
            *partition_by,
            salt,
        )
        return self._write(repartitioned_rows, output_dir, partition_by, arranged=True)

    def _write(
        self,
        rows: DataFrame,
        output_dir: SharedPath,
        partition_by: Sequence[str],
        arranged: bool = False,
    ) -> int:
        if partition_by and not arranged:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        observed_rows, get_row_count = observe_row_count(rows)
        writer = observed_rows.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_by).save(str(output_dir), mode="append")
        return get_row_count()

    def _mark_replaced(self, replaced_keys: DataFrame, output_dir: SharedPath) -> None:
        conform_to_schema(
            replaced_keys, self._key_schema(), self.optional
        ).write.parquet(str(output_dir / _REPLACED_KEYS))

    def _scan(self, base_path: SharedPath, paths: list[SharedPath]) -> DataFrame:
        read_schema = schema(self.schema, _METADATA_SCHEMA, writer=TEXT, load=LONG)
        if not paths:
            return create_empty_df(self.path.spark, read_schema)
        reader = self.path.spark.read.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        reader = reader.schema(read_schema).option("basePath", str(base_path))
        return reader.load([str(path) for path in paths]).select(read_schema.names)

    def _replacements(self, loads: list[LoadId]) -> DataFrame | None:
        """Return the latest replacing load for each key and affected `owner`, or None if `loads` replace nothing."""
        paths = [
            path
            for load in loads
            if (path := self.path / load.folder / _REPLACED_KEYS).exists()
        ]
        if not paths:
            return None
        replaced_keys = self.path.spark.read.schema(self._key_schema()).parquet(
            *[f"{path}/*.parquet" for path in paths]
        )
        path_pattern = rf"/writer=([^/]+)/shelf=\d+/load=(\d+)/{_REPLACED_KEYS}/"
        writer, load = (
            F.regexp_extract("_metadata.file_path", path_pattern, group)
            for group in (1, 2)
        )
        owner = F.explode(F.array(writer, F.lit(None))).alias("owner")
        keys_with_owner = replaced_keys.select(
            *self.key, owner, load.cast("bigint").alias("load")
        )
        return keys_with_owner.groupBy("owner", *self.key).agg(
            F.max("load").alias("replaced_by")
        )


def conform_to_schema(
    rows: DataFrame, target_schema: StructType, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match `target_schema`. Raise `MissingColumnsError` if a required one is missing."""
    require_columns(
        rows, [name for name in target_schema.names if name not in optional_columns]
    )
    existing_columns = set(rows.columns)
    return rows.select(
        [
            (F.col(f.name) if f.name in existing_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target_schema
        ]
    )


def open_trip_table(spark: SparkSession, path: str) -> FileTable:
    """Open the file-based trip table: the five trip columns, followed by origin and maintenance audit columns."""
    audit_schema = schema(TRIP_ORIGIN_SCHEMA, action=TEXT, merged_rows=LONG)
    return FileTable(
        SharedPath(spark, path),
        schema(TRIP_SCHEMA, audit_schema),
        TRIP_ORIGIN_SCHEMA.names,
        optional=audit_schema.names,
        section=partition_by_day(
            f"coalesce(service_date, {local_date_sql('batch_start', FLEET_TIME_ZONE)})"
        ),
        identity=["trip_id"],
    )
