"""Runs the backfill continuously, loading each landed file on arrival and reloading it if it changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stopflow.plans.backfill import FileLoader
from stopflow.sinks.table import Sink
from stopflow.sources.landing import LandingFolder
from stopflow.state import JobState
from stopflow.streaming.job import StreamJob, foreach_micro_batch


class LandingWatcher(StreamJob):
    """Polls the landing folder on every trigger and compares it with the loader's ledger.

    Spark's file source would miss empty, rewritten or replaced files, and would track every file name indefinitely.
    If `arrivals_df`, a stream of complete files, is given, its micro-batches are written to the landing folder and
    trigger the loads instead. Each file is an independent batch, so files may arrive out of order or arbitrarily late.
    """

    def __init__(
        self,
        landing: LandingFolder,
        trips: Sink,
        archive: LandingFolder,
        state: JobState,
        arrivals_df: DataFrame | None = None,
    ):
        super().__init__(state)
        self.loader = FileLoader(landing, trips, archive, state)
        self._arrivals = arrivals_df

    def catch_up(self) -> None:
        if self._arrivals is None:
            self.loader.load()
        else:
            super().catch_up()

    def _writer(self) -> DataStreamWriter:
        if self._arrivals is None:
            return foreach_micro_batch(
                self.state.spark.readStream.format("rate").load(),
                lambda *_: self.loader.load(),
            )
        return foreach_micro_batch(self._arrivals, self._land_and_load)

    def _land_and_load(self, files_df: DataFrame, batch_id: int) -> None:
        self.loader.landing.write(files_df)
        self.loader.load()
