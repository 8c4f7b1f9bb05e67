"""Backfill job that loads landed files into the trip table, accepting or rejecting each file as a whole."""

import logging
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stopflow.operators.landed import (
    FILE_SUMMARY_SCHEMA,
    FILE_COUNT_COLUMNS,
    GatedFiles,
    is_record_file,
)
from stopflow.operators.skew import with_running_sums
from stopflow.schemas import FILE_KEY_SCHEMA, LANDED_FILES_SCHEMA, LONG, TEXT, schema
from stopflow.sinks.sections import partition_by_day, day_section
from stopflow.sinks.table import LoadId, Sink
from stopflow.sources.landing import LandingFolder
from stopflow.state import JobState
from stopflow.workspace import run_concurrently, scratch, stage, materialize_if_nonempty

log = logging.getLogger(__name__)

# Commit long backfills in batches to limit the work lost on failure.
FILES_PER_LOAD = 500_000

# `supersedes` is true if trips were loaded from an earlier version of the file with different content.
_LEDGER_ENTRY_SCHEMA = schema(
    FILE_SUMMARY_SCHEMA,
    place=TEXT,
    length=LONG,
    modified=LONG,
    checksum=LONG,
    supersedes=BooleanType(),
)


class FileLoader:
    """Loads each version of each file exactly once, even across reruns and interruptions.

    The folder listing is compared with the ledger, and only files that are new or differ in size or modification
    time are opened. Each load has four steps, each of which is atomic or idempotent:

    1. Record each file's outcome in `decisions`.
    2. Commit the trips from accepted files, replacing those from earlier versions of the files.
    3. Copy accepted files to the archive, and rejected or bad files to `quarantine`. Earlier versions are
       withdrawn from the archive.
    4. Upsert the decisions into `ledger`, the durable record of completed loads.

    A load interrupted before step 2 has no effect, and its files are picked up again. A load interrupted
    after step 2 is completed by the next run.
    """

    def __init__(
        self,
        landing: LandingFolder,
        trips: Sink,
        archive: LandingFolder,
        state: JobState,
    ):
        self.landing = landing
        self.trips = trips
        self.archive = archive
        self.state = state
        self.quarantine = LandingFolder(state.spark, str(state.path / "quarantine"))
        self._decisions = state.table("decisions", _LEDGER_ENTRY_SCHEMA)
        self._ledger = state.table(
            "ledger",
            _LEDGER_ENTRY_SCHEMA,
            key=FILE_KEY_SCHEMA.names,
            section=partition_by_day("service_date"),
        )

    def accounts(self) -> DataFrame:
        """Return the outcome and record counts of each file's latest completed load."""
        return self._ledger.read().select(*FILE_SUMMARY_SCHEMA.names)

    def checksums(self) -> DataFrame:
        """Return each file's content `checksum` as of its latest completed load."""
        return self._ledger.read().select(*FILE_KEY_SCHEMA.names, "checksum")

    def rejected_files(self) -> DataFrame:
        """Return the rejected files in quarantine for which no corrected version has been loaded."""
        entries = (
            self._ledger.read()
            .filter(F.col("outcome") == "rejected")
            .withColumnRenamed("checksum", "judged")
        )
        return (
            self.quarantine.open(entries)
            .filter("checksum = judged")
            .select(LANDED_FILES_SCHEMA.names)
        )

    def load(
        self, days: Iterable[date] | None = None, files_per_load: int = FILES_PER_LOAD
    ) -> None:
        """Complete any interrupted load, then load new or changed files, oldest day first."""
        last_load_id = self.state.load(
            self._decisions.next_load(self.state.writer).number - 1
        )
        if (
            last_load_id.number >= 0
            and not self._ledger.has(last_load_id)
            and self.trips.has(last_load_id)
        ):
            self._finish(last_load_id)
        with scratch(self.state.spark):
            changed_files, file_count = stage(
                self._changed_files(None if days is None else list(days))
            )
            log.info(
                "found %d new or changed files in %s", file_count, self.landing.folder
            )
            for files in _chunk_files(changed_files, file_count, files_per_load):
                with scratch(self.state.spark):
                    self._load(files)

    def _changed_files(self, days: list[date] | None) -> DataFrame:
        """Return new or modified record files, with any previous ledger entry in `earlier`."""
        listing = self.landing.listing(days).filter(is_record_file())
        entries = self._ledger.read(
            None if days is None else set(map(day_section, days))
        )
        joined = listing.join(
            entries.select(*FILE_KEY_SCHEMA.names, F.struct("*").alias("earlier")),
            FILE_KEY_SCHEMA.names,
            "left",
        )
        return joined.filter(
            "NOT (length <=> earlier.length AND modified <=> earlier.modified)"
        )

    def _load(self, files: DataFrame) -> None:
        # A file rewritten with identical content is validated as empty and keeps its existing trips and load summary.
        is_unchanged = F.col("checksum").eqNullSafe(F.col("earlier.checksum"))
        file_text = (
            F.when(is_unchanged, "[]").otherwise(F.col("file_text")).alias("file_text")
        )
        validated = GatedFiles(
            self.landing.open(files).select(
                *FILE_KEY_SCHEMA.names, "checksum", file_text
            )
        )
        summary_columns = {
            name: F.when(is_unchanged, files.earlier[name]).otherwise(F.col(name))
            for name in ("outcome", *FILE_COUNT_COLUMNS)
        }
        supersedes = ~is_unchanged & F.col("earlier.outcome").eqNullSafe("loaded")
        decisions = (
            validated.accounts()
            .join(files, FILE_KEY_SCHEMA.names)
            .withColumns({**summary_columns, "supersedes": supersedes})
        )

        load_id = self._decisions.next_load(self.state.writer)
        self._decisions.append(decisions, load_id)
        superseded = self._decisions.read_loads([load_id]).filter("supersedes")
        self.trips.append(
            validated.trips(),
            load_id,
            None if self._ledger.is_unused() else materialize_if_nonempty(superseded),
        )
        self._finish(load_id)
        self.trips.merge_loads()

    def _finish(self, load_id: LoadId) -> None:
        decisions = self._decisions.read_loads([load_id])
        outcome = F.col("outcome")
        if not self._ledger.is_unused():
            self.archive.withdraw(
                decisions.filter(F.col("supersedes") & (outcome != "loaded"))
            )
        totals = decisions.groupBy(outcome).agg(
            F.count("*"), F.sum("records_read"), F.sum("trips_stored")
        )
        destinations = {
            self.archive: outcome == "loaded",
            self.quarantine: outcome.isin("rejected", "bad"),
        }
        _, per_outcome = run_concurrently(
            self.state.spark,
            lambda: self.landing.copy(decisions, destinations),
            totals.collect,
        )
        self._ledger.upsert(decisions, load_id, replaces=decisions)
        for counts in per_outcome:
            log.info("%s: %d files, %d records read, %d trips stored", *counts)


def backfill(
    landing: LandingFolder,
    trips: Sink,
    archive: LandingFolder,
    state: JobState,
    days: Iterable[date] | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> FileLoader:
    """Load the landed files for `days` (default: all) and return the loader, which exposes per-file load summaries.

    Rerunning with the same state completes any interrupted load and loads only new or changed files.
    """
    loader = FileLoader(landing, trips, archive, state)
    loader.load(days, files_per_load)
    return loader


def _chunk_files(
    files: DataFrame, file_count: int, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield chunks of up to `chunk_size` files in day and name order. A single day may span several chunks."""
    if file_count > chunk_size:
        numbered, _ = stage(
            with_running_sums(files, [], FILE_KEY_SCHEMA.names, {"number": F.lit(1)})
        )
        for start in range(1, file_count + 1, chunk_size):
            yield numbered.filter(
                F.col("number").between(start, start + chunk_size - 1)
            ).select(files.columns)
    elif file_count:
        yield files
