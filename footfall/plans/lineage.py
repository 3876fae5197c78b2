"""Materialization and caching of intermediate results, tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from footfall.storage.workspace import working_folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to the shared checkpoint directory as Parquet and reading it back.

    Unlike an RDD checkpoint, the result is columnar and has size statistics, which improves later join plans.
    """
    path = working_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
