"""Replay stored tables through a streaming job for backfills and reprocessing."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import wall_clock_seconds
from footfall.plans.sizing import MEBIBYTE, estimate_size_bytes
from footfall.sinks.folders import write_table
from footfall.sources.tables import stream_folder
from footfall.storage.paths import HadoopPath
from footfall.streaming.runner import await_all

_MIN_BATCHES = 3
_BATCH_BYTES_PER_CORE = 1024 * MEBIBYTE


def estimate_batch_count(df: DataFrame) -> int:
    """Estimate how many batches are needed to replay ``df`` without overloading the cluster's state stores."""
    batch_bytes = (
        _BATCH_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return max(_MIN_BATCHES, math.ceil((estimate_size_bytes(df) or 0) / batch_bytes))


def replay(
    df: DataFrame,
    time_col: str,
    folder: str,
    num_batches: int,
    start_job: Callable[[DataFrame], list[StreamingQuery]],
) -> None:
    """Replay ``df`` through a job in about ``num_batches`` batches covering consecutive ranges of ``time_col``.

    The batches are staged in a new ``folder`` without a sort or a shuffle. After each batch is moved to the
    input folder, ``start_job`` is called with a stream over that folder and must process all available data.
    """
    spark = df.sparkSession
    pending_path = HadoopPath(spark, f"{folder}/pending")
    input_path = HadoopPath(spark, f"{folder}/inbox")
    batched_df = df.withColumn(
        "batch", _batch_index(df, wall_clock_seconds(F.col(time_col)), num_batches)
    )
    write_table(batched_df, str(pending_path), ["batch"], regroup=False)

    input_path.make_folder()
    stream_df = stream_folder(
        spark, str(input_path), batched_df.schema, folders="batch"
    ).drop("batch")
    for name in sorted(
        pending_path.names("batch=*"), key=lambda name: int(name.removeprefix("batch="))
    ):
        (pending_path / name).move_to(input_path / name)
        await_all(start_job(stream_df))


def create_unordered_stream(df: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Return ``df`` as a stream of about ``num_batches`` batches, for jobs that accept rows in any order.

    Rows are assigned to batches by hash and written to a new ``folder`` without a shuffle.
    """
    batched_df = df.withColumn("batch", F.pmod(F.hash(*df.columns), F.lit(num_batches)))
    write_table(batched_df, folder, ["batch"], regroup=False)
    num_files = len(HadoopPath(df.sparkSession, folder).find("batch=*/part-*"))
    files_per_batch = math.ceil(num_files / num_batches)
    return stream_folder(
        df.sparkSession, folder, batched_df.schema, files_per_batch, "batch"
    ).drop("batch")


def _batch_index(df: DataFrame, time_seconds: Column, num_batches: int) -> Column:
    """Return each row's batch index, using approximate time quantiles as boundaries. Null times go to batch 0."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (boundaries,) = df.agg(
        F.percentile_approx(time_seconds, quantiles, 20 * num_batches)
    ).first()
    return sum(
        (
            F.when(time_seconds > boundary, 1).otherwise(0)
            for boundary in boundaries or ()
        ),
        F.lit(0),
    )
