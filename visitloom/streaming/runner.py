"""Run streaming queries that write to stored tables.

Spark checkpoints offsets and state alongside the table, and replays the uncommitted batch after a
restart. Every batch handler is idempotent: it writes full current values by key, never increments,
so a replayed batch neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitloom.storage import KeyedTable
from visitloom.storage.files import SharedPath
from visitloom.storage.workspace import is_local_mode

# State grows with patients or encounters, so keep it on disk and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch, which bounds each task's input.
        interval: Processing-time trigger interval, such as ``'5 minutes'``. If set, the job runs
            until stopped. Otherwise it processes the available data and returns.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


CATCH_UP = StreamOptions()


def run_foreach_batch(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame], None],
    pace: StreamOptions,
) -> None:
    """Call ``process_batch`` on each batch of new or updated rows, resuming from the checkpoint."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
    )
    with _apply_state_defaults(df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not SharedPath(df.sparkSession, folder).matches("_checkpoint/commits/*"):
        # No files have arrived yet. Process an empty batch to initialize the table schemas.
        process_batch(df.sparkSession.createDataFrame([], df.schema))


def upsert_stream(
    df: DataFrame, folder: str, keys: Sequence[str], pace: StreamOptions
) -> DataFrame:
    """Upsert a streaming aggregation into a table by ``keys`` and return the table's rows."""
    table = KeyedTable(df.sparkSession, folder, keys)
    run_foreach_batch(df, folder, table.upsert, pace)
    return table.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them at startup."""
    settings = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each partition has its own state store, and streaming never coalesces small partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
