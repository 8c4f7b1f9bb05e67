"""Jobs that rewrite the trip table. On failure, the previous version stays readable and intact.

Loaders can run concurrently, and their corrections still apply to the rewritten rows.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators import trips
from stopflow.operators.skew import join_skewed
from stopflow.reports.trips import find_truncated_trip_ids
from stopflow.sinks.table import FileTable


def upsert_trips(table: FileTable, file_trips: DataFrame) -> int:
    """Upsert backfilled trips by trip ID, so that a reload updates rows instead of duplicating them."""
    return table.rewrite(
        lambda stored: trips.merge_trips(stored, file_trips), table.next_load("upsert")
    )


def restore_trip_ids(table: FileTable, files: DataFrame) -> int:
    """Restore trip IDs truncated by a legacy parser, where `files` contain an unambiguous match."""

    def restore_ids(stored: DataFrame) -> DataFrame:
        join_keys = ["trip_id", "vehicle_id"]
        full_ids = find_truncated_trip_ids(stored, files).select(
            *join_keys, "full_trip_id"
        )
        action = F.when(F.isnull("full_trip_id"), "untouched").otherwise("restored")
        joined = join_skewed(stored, full_ids, join_keys, "left")
        return joined.withColumns(
            {"trip_id": F.coalesce("full_trip_id", "trip_id"), "action": action}
        )

    return table.rewrite(restore_ids, table.next_load("restoration"))


def compact_trips(table: FileTable, placeholders: FileTable) -> int:
    """Deduplicate the table by trip ID, and move rows with placeholder IDs to the `placeholders` table."""
    with staged_compaction(table, placeholders) as row_count:
        return row_count


def staged_compaction(
    table: FileTable, placeholders: FileTable
) -> AbstractContextManager[int]:
    """Run `compact_trips` in two phases: stage the compacted rows on entering the context, and commit on exit."""
    load_id = table.next_load("compaction")

    def compact(stored: DataFrame) -> DataFrame:
        placeholder_rows = trips.filter_placeholder_trips(stored).select(
            placeholders.schema.names
        )
        # A previous attempt at this compaction may have written placeholder rows before failing.
        attempt_id = placeholders.next_load(f"compaction-{load_id.number}")
        if attempt_id.number:
            previous_attempt_ids = [
                attempt_id._replace(number=number)
                for number in range(attempt_id.number)
            ]
            placeholder_rows = placeholder_rows.exceptAll(
                placeholders.read_loads(previous_attempt_ids)
            )
        placeholders.append(placeholder_rows, attempt_id)
        return trips.deduplicate_trips(stored)

    return table.rewriting(compact, load_id)
