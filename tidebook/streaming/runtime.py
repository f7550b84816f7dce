"""Shared streaming utilities: resuming from a checkpoint, replaying a table, and the upsert sink."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidebook.sources import files
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

REPLAY_WAVES = 3


def start(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query from its checkpoint in the store, triggered at `trigger_interval` or else with `availableNow`."""
    trigger = (
        {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/_progress/{stream_name}"
    ).start()


def run_available_now(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(stream_df, store, stream_name, process_batch).awaitTermination()


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write `rows` to `folder` as Parquet. This is the default writer for replaying landed rows."""
    rows.write.parquet(folder)


def replay_in_waves(
    store: Store,
    stream_name: str,
    rows: DataFrame,
    arrival_col: str,
    waves: int = REPLAY_WAVES,
    write: Callable[[DataFrame, str], None] = write_parquet,
) -> Iterator[str]:
    """Replay a table into an input folder in `waves` time ranges of `arrival_col`, yielding the folder after each.

    Rows with the same timestamp stay in the same wave. The boundaries are persisted on the first call, and each wave
    is staged and then renamed into place, so every row is delivered exactly once even if the replay is restarted.
    """
    epoch_seconds = (F.col(arrival_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18,6)"
    )
    boundaries_key = f"{stream_name}.replay_cuts"
    input_dir = f"{store.root}/inbox/{stream_name}"
    if store.note(boundaries_key) is None:
        quantiles = F.percentile_approx(
            epoch_seconds, [wave / waves for wave in range(1, waves + 1)]
        )
        boundaries = rows.select(arrival_col).distinct().agg(quantiles).first()[0] or []
        with store.publishing() as draft:
            draft.note(boundaries_key, [str(boundary) for boundary in boundaries[:-1]])
    wave_index = sum(
        (
            (epoch_seconds > Decimal(boundary)).cast("int")
            for boundary in store.note(boundaries_key)
        ),
        F.lit(0),
    )
    for wave in range(waves):
        if f"wave={wave}" not in files.list_names(store.spark, input_dir):
            staging_dir = f"{store.root}/inbox/{uuid.uuid4().hex}"
            write(rows.where(wave_index == wave), staging_dir)
            files.move(store.spark, staging_dir, f"{input_dir}/wave={wave}")
        yield input_dir


@dataclass(frozen=True)
class UpsertSink:
    """Upserts each micro-batch of changed rows into a stored table, rewriting only the affected partitions.

    `partition` is a SQL expression whose value must be the same for all versions of a row. The batch ID is committed
    with the rows, so a batch that Spark retries after a failure is skipped.
    """

    store: Store
    table: str
    key: tuple[str, ...]
    partition: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_key = f"{self.table}.last_batch"
        # Materializing the batch also commits the stream's state, so a retried batch must be materialized too.
        df, affected_partitions = checkpoint(batch), []
        if batch_id <= self.store.note(last_batch_key, -1):
            return
        if self.table in self.store:
            affected_partitions = [
                str(value)
                for (value,) in df.selectExpr(self.partition).distinct().collect()
            ]
            df = df.unionByName(
                self.store.read(self.table, affected_partitions).join(
                    df, list(self.key), "left_anti"
                )
            )
        with self.store.publishing() as draft:
            draft.append(
                self.table, df, F.expr(self.partition), replacing=affected_partitions
            )
            draft.note(last_batch_key, batch_id)
