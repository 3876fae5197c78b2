"""Run vectorized code on the executors in size-limited batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.common.arrays import lengths_to_bounds, run_bounds
from footfall.plans.sizing import MEBIBYTE
from footfall.plans.workers import add_package_to_worker_path

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB instead of 64 MiB, unless the session already sets a size.

    Each task holds several off-heap copies of its batch. Evaluation is lazy, so the setting is not restored.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 * MEBIBYTE)


def slice_by_bytes(values: pa.Array, size: int) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``size`` bytes, without splitting any value."""
    offsets = lengths_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_bounds(offsets // size).tolist())
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = MEBIBYTE,
) -> DataFrame:
    """Map each batch of about ``size`` bytes of ``text`` to any number of rows, returned as a dict of columns."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], size):
                yield pa.record_batch(func(batch[chunk]))

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[..., pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a text array, and any further arrays, to one value per row."""

    def run(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(columns[0], MEBIBYTE)
        return pa.concat_arrays(
            [pa.array(func(*(column[chunk] for column in columns))) for chunk in chunks]
        )

    add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(run, return_type)
