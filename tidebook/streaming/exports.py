"""Watch a folder of plain export files with a file stream and ingest them as they arrive.

Each micro-batch takes a bounded number of files, oldest first, so a backlog of any size is processed in independently
committed steps. The stream carries only file names; each micro-batch then reads just those files, in splits.
The file audit makes reprocessing a batch idempotent. Nothing is run or written while no files arrive.
"""

import threading
import time
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidebook.ingest.export_folder import ExportFolder
from tidebook.plans.drop_zone import load_drop_zone
from tidebook.sources import files
from tidebook.sources.exports import watch_exports
from tidebook.sources.store import Store
from tidebook.streaming.runtime import start

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class ExportWatcher:
    """Loads each file in a folder into a store once it has been unmodified for `settled_for`."""

    store: Store
    folder: ExportFolder
    data_dir: str | None = None
    settled_for: timedelta = timedelta(minutes=1)
    stop: threading.Event = field(default_factory=threading.Event)
    _loading: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        """Start the stream, processing the available files once or polling at `trigger_interval` until stopped."""
        file_names_df = watch_exports(
            self.store.spark, self.folder.path, self.folder.files_per_batch
        )
        return start(
            file_names_df, self.store, "exports", self._load_batch, trigger_interval
        )

    def sweep(self) -> None:
        """Process stable files that the file stream misses: empty, hidden, or redelivered under the same name."""
        unwatched_exports = self.folder.pending(self.store, unwatched_only=True)
        self._load([export for export in unwatched_exports if self._is_old(export)])

    def follow(
        self,
        trigger_interval: timedelta,
        sweep_interval: timedelta = timedelta(hours=1),
    ) -> None:
        """Run the stream and periodically sweep for missed files until `stop` is set. Stream failures propagate."""
        query = self.start(trigger_interval)
        next_sweep_at = time.monotonic()
        try:
            while not self.stop.is_set() and query.isActive:
                if time.monotonic() >= next_sweep_at:
                    self.sweep()
                    next_sweep_at = time.monotonic() + sweep_interval.total_seconds()
                self.stop.wait(_POLL_SECONDS)
            if not self.stop.is_set():
                query.awaitTermination()
        finally:
            self.stop.set()
            query.stop()

    def _load_batch(self, file_names_df: DataFrame, _: int) -> None:
        # Safe to collect: a micro-batch holds at most `files_per_batch` file names.
        self._load(self._settled([name for (name,) in file_names_df.collect()]))

    def _load(self, exports: list[files.FileEntry]) -> None:
        with self._loading:
            for lines_df in self.folder.batches(self.store.spark, exports):
                load_drop_zone(
                    self.store, lines_df, self.data_dir, self.folder.drop_empty_columns
                )

    def _is_old(self, export: files.FileEntry) -> bool:
        return time.time() - export.modified / 1000 >= self.settled_for.total_seconds()

    def _settled(self, file_names: list[str]) -> list[files.FileEntry]:
        """Wait until the files that still exist are stable, by modification time or locally observed inactivity."""
        exports, unchanged_since = None, 0.0
        while True:
            if (
                latest_exports := files.entries(
                    self.store.spark, self.folder.path, file_names
                )
            ) != exports:
                exports = latest_exports
                unchanged_since = time.monotonic()
            quiet_period_elapsed = (
                time.monotonic() - unchanged_since >= self.settled_for.total_seconds()
            )
            if quiet_period_elapsed or all(map(self._is_old, exports)):
                return exports
            if self.stop.wait(_POLL_SECONDS):
                raise InterruptedError(
                    "The watch was stopped. This batch is loaded when it is started again."
                )
