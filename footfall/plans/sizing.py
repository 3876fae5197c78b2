"""Size estimates for choosing broadcast joins and task counts."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEBIBYTE = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's size estimate for ``df``, based on file sizes, or ``None`` if unknown."""
    return _get_plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total input size of ``df``, if known. Unlike the output estimate, joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        _get_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    ]
    return None if None in sizes else sum(sizes)


def _get_plan_size_bytes(plan: JavaObject) -> int | None:
    size_bytes = int(plan.stats().sizeInBytes())
    # Unknown sizes start at 2^63 bytes and only shrink by small factors along the plan.
    return size_bytes if size_bytes < 1 << 55 else None


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is known and within the session's broadcast threshold."""
    size_bytes = estimate_size_bytes(df)
    return (
        size_bytes is not None
        and size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold.

    A larger DataFrame gets no hint. Its join then shuffles, and adaptive query execution splits skewed
    partitions or switches to a broadcast join if the DataFrame turns out to be small at runtime.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def estimate_task_count(df: DataFrame, fraction: float = 1.0) -> int:
    """Estimate the task count for a fraction of ``df``: one per core, subject to 0.2 to 64 MiB of input each."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes is None:
        return num_cores
    size_mib = size_bytes * fraction / MEBIBYTE
    return math.ceil(max(1, min(num_cores, size_mib / 0.2), size_mib / 64))
