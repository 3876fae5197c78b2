"""Helpers for starting streaming queries and writing their micro-batches to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.plans.settings import session_settings
from footfall.storage.versioned import VersionedTable

# Keep state in RocksDB so it is not limited by heap size. Merge sessions before the shuffle to avoid skew
# from sending all of a bot's views to one task.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes
    all available data and terminates. ``partitions`` is the number of state partitions and defaults to the
    session's shuffle partition count. It cannot be changed after the query first starts.
    """

    interval: str | None = None
    partitions: int | None = None


def start_stream(
    df: DataFrame,
    checkpoint_path: str,
    options: StreamOptions,
    sink: Callable[[DataStreamWriter], DataStreamWriter],
    waits_for_watermark: bool = False,
) -> StreamingQuery:
    """Start a streaming query with the writer configured by ``sink``, resuming from the checkpoint if it exists.

    No-data micro-batches are enabled only with ``waits_for_watermark``, because only queries that emit rows
    when the watermark advances can produce output without new input.
    """
    settings = _STATE_SETTINGS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": waits_for_watermark
    }
    if options.partitions:
        settings["spark.sql.shuffle.partitions"] = options.partitions
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with session_settings(df.sparkSession, settings):
        return (
            sink(df.writeStream)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def append_to_files(
    df: DataFrame, path: str, checkpoint_path: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a Parquet folder using Spark's file sink and its log of committed files."""

    def sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", path)

    return start_stream(df, checkpoint_path, options, sink)


def write_to_table(
    df: DataFrame,
    table: VersionedTable,
    output_mode: str,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch with ``write_batch`` (an upsert by default), using the batch id as table progress.

    The checkpoint is stored inside the table folder because neither is usable without the other.
    """
    write_batch = write_batch or table.upsert

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # A batch replayed after a restart must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)
            table.compact_if_due()

    def sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(output_mode).foreachBatch(process_batch)

    return start_stream(
        df,
        get_checkpoint_path(table),
        options,
        sink,
        waits_for_watermark=output_mode == "append",
    )


def get_checkpoint_path(table: VersionedTable) -> str:
    """Return the checkpoint location where ``write_to_table`` stores the offsets and state for ``table``."""
    return f"{table.path}/_checkpoint"


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
