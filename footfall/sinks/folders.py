"""Helpers for overwriting output directories and table partitions on reruns."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from footfall.plans.settings import session_settings
from footfall.storage.paths import HadoopPath

# Files and directories that Spark leaves in an output path after a complete or partial write.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising ``FileExistsError`` if ``path`` holds anything but Spark output.

    This prevents a mistyped path from deleting unrelated files.
    """
    target = HadoopPath(df.sparkSession, path)
    unexpected_names = set(target.names()) - set(target.names(_SPARK_OUTPUT_GLOB))
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output folder: it holds {min(unexpected_names)!r}"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    df: DataFrame, path: str, folders: Sequence[str] = (), regroup: bool = True
) -> None:
    """Overwrite a Parquet table, partitioned by the ``folders`` columns.

    With ``regroup=False`` the shuffle is skipped, so every task may write a file to every partition. This
    is suitable when there are only a few partitions.
    """
    with spread_by(df, folders if regroup else ()) as output_df:
        safe_overwrite_writer(output_df, path).partitionBy(list(folders)).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, folders: Sequence[str]) -> None:
    """Overwrite only the Parquet table partitions that have rows in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*folders).parquet(path)


@contextmanager
def spread_by(df: DataFrame, folders: Sequence[str]) -> Iterator[DataFrame]:
    """Rebalance by the partition columns to limit small files and skew. Write inside the ``with`` block.

    Adaptive query execution splits a skewed partition across tasks. The minimum partition size is lowered so
    that small partitions are not all coalesced into one task, because opening each file has a fixed cost.
    """
    if not folders:
        yield df
        return
    with session_settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        yield df.hint("rebalance", *folders)
