"""Base classes and helpers for starting streaming jobs and processing their backlog."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stopflow.operators.skew import join_skewed
from stopflow.sinks.sections import partition_by_id_range
from stopflow.sinks.table import FileTable
from stopflow.state import JobState
from stopflow.workspace import scratch, stage

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_MAX_ID_RANGES = 32


class StreamJob(ABC):
    """Base class for streaming jobs that checkpoint to their state folder."""

    def __init__(self, state: JobState):
        self.state = state

    def start(self, interval_seconds: float | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger, or with `availableNow` if no interval is given."""
        trigger_options = (
            {"processingTime": f"{interval_seconds} seconds"}
            if interval_seconds
            else {"availableNow": True}
        )
        return (
            self._writer()
            .trigger(**trigger_options)
            .start(checkpointLocation=str(self.state.path / "stream"))
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def follow(
        self, interval_seconds: float, should_stop: Callable[[StreamingQuery], bool]
    ) -> None:
        """Run at a fixed interval until `should_stop` is true or the user interrupts. Raises if a micro-batch fails."""
        query = self.start(interval_seconds)
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not should_stop(query):
                if (last_progress := query.lastProgress) and not query.status[
                    "isTriggerActive"
                ]:
                    self._caught_up(
                        datetime.fromisoformat(last_progress["timestamp"]).replace(
                            tzinfo=None
                        )
                    )
        except KeyboardInterrupt:
            log.info("interrupted")
        finally:
            query.stop()

    def _caught_up(self, last_trigger_time: datetime) -> None:
        """Hook called between micro-batches with the UTC start time of the last trigger."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class StreamTable(StreamJob):
    """Appends a stream's rows to a Parquet table. Spark's file sink guarantees exactly-once writes."""

    def __init__(self, rows: DataFrame, folder: str, state: JobState):
        super().__init__(state)
        self._rows = rows
        self._folder = folder

    def read(self) -> DataFrame:
        return self.state.spark.read.schema(self._rows.schema).parquet(self._folder)

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self._folder)


def foreach_micro_batch(
    rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and its ID, then clean up the batch's intermediate results."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return rows.writeStream.foreachBatch(process_and_clean_up)


def read_matching_rows(
    table: FileTable, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the rows of `table` that match `batch_df` on `join_keys`, pruning partitions that can't match.

    The keys are staged so Spark knows their actual size and can avoid shuffling the table for a small batch.
    """
    keys_df, _ = stage(batch_df.select(*join_keys).distinct())
    return join_skewed(
        table.read(table.sections_of(keys_df)), keys_df, join_keys, "left_semi"
    )


def filter_by_matching_ids(
    stored_df: DataFrame, batch_df: DataFrame, id_col: str
) -> DataFrame:
    """Like `read_matching_rows`, but for any table whose IDs increase over time.

    The batch's IDs are split into a few ranges at their largest gaps, so a late or outlier ID gets its own narrow
    range. The bounds are literals, which lets the scan skip other files using their min/max statistics.
    """
    ids_df, _ = stage(batch_df.select(id_col).distinct())
    id_ranges = (
        ids_df.groupBy(F.expr(partition_by_id_range(id_col)))
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    if not id_ranges:
        return stored_df.limit(0)
    min_ids, max_ids = zip(*sorted(id_range[1:] for id_range in id_ranges), strict=True)
    running_max = list(accumulate(max_ids, max))
    gap_indices = sorted(
        range(1, len(min_ids)), key=lambda i: running_max[i - 1] - min_ids[i]
    )[: _MAX_ID_RANGES - 1]
    split_points = [0, *sorted(gap_indices), len(min_ids)]
    range_filter = reduce(
        or_,
        [
            F.col(id_col).between(min_ids[start], running_max[stop - 1])
            for start, stop in pairwise(split_points)
        ],
    )
    return join_skewed(stored_df.filter(range_filter), ids_df, [id_col], "left_semi")
