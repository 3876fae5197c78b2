"""Utilities for partitioning by user and for sizing tasks to a fixed target.

A single bot can account for a third of the log, so raw views are never shuffled by user, to avoid skew.
They are pre-aggregated map-side, and only the aggregates are shuffled.
"""

import logging
import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.lineage import materialize
from footfall.plans.settings import get_conf_bytes, session_settings
from footfall.plans.sizing import MEBIBYTE, estimate_size_bytes, estimate_input_bytes

log = logging.getLogger(__name__)

ADVISED_INPUT_PER_PARTITION = 1024 * MEBIBYTE

# Compressed rows expand 15-30x in memory when stored as hash table keys.
TASK_BYTES = 8 * MEBIBYTE
# Ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_GROWTH = 3
# Above this many tasks per stage, tracking shuffle blocks costs more than spilling.
_MOST_TASKS = 1 << 15


def use_user_partitions(
    views: DataFrame, partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily pin the partition count for per-user aggregations without adding a shuffle.

    The count is used as given, but a warning is logged if it implies over 1 GiB of ``views`` per partition.
    Pass ``None`` to let adaptive query execution (AQE) choose the count.
    """
    if partitions is None:
        return nullcontext()
    recommended = math.ceil(
        (estimate_size_bytes(views) or 0) / ADVISED_INPUT_PER_PARTITION
    )
    if partitions < recommended:
        log.warning(
            "%d partitions are few for this log; consider %d, or --adaptive",
            partitions,
            recommended,
        )
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return session_settings(views.sparkSession, settings)


def use_small_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily target about ``TASK_BYTES`` of file or shuffle input per task for jobs over ``df``.

    Intended for aggregations with nearly as many groups as rows. Spark sizes tasks by compressed bytes, so
    default-sized tasks would each build a multi-gigabyte hash table. Finer-grained settings are preserved.
    """
    conf = df.sparkSession._jconf
    input_bytes = estimate_input_bytes(df) or 0
    task_bytes = max(TASK_BYTES, input_bytes // _MOST_TASKS)
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), task_bytes
        ),
        "spark.sql.files.openCostInBytes": min(
            conf.filesOpenCostInBytes(), task_bytes // 32
        ),
        advisory_key: min(get_conf_bytes(df.sparkSession, advisory_key), task_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            conf.numShufflePartitions(), _estimate_shuffle_partitions(input_bytes)
        ),
    }
    return session_settings(df.sparkSession, settings)


def use_small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the advisory shuffle partition size at a third of ``TASK_BYTES``.

    Intended for counts by ID, whose rows compress so well that a default-sized task would get too many groups.
    """
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return session_settings(
        spark, {advisory_key: min(get_conf_bytes(spark, advisory_key), TASK_BYTES // 3)}
    )


def materialize_in_small_tasks(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize ``df`` in small tasks, since lazy evaluation would use the consumer's settings."""
    with use_small_tasks(df):
        return materialize(df, purpose)


def repartition_for_fan_out(
    aggregated_df: DataFrame, *keys: str, fan_out: float = 1
) -> DataFrame:
    """Repartition aggregated views by ``keys`` before a step that expands them ``fan_out`` times in memory.

    The partition count scales with the input to keep partition size stable. AQE cannot choose the count, as
    it only sees the size before expansion. A count pinned by ``use_user_partitions`` is preserved.
    """
    spark = aggregated_df.sparkSession
    input_bytes = estimate_input_bytes(aggregated_df)
    if input_bytes is None or not spark._jconf.coalesceShufflePartitionsEnabled():
        return aggregated_df.repartition(*keys)
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes * fan_out / (0.2 * MEBIBYTE)),
    )
    return aggregated_df.repartition(
        max(min_partitions, _estimate_shuffle_partitions(input_bytes * fan_out)), *keys
    )


def _estimate_shuffle_partitions(size: float) -> int:
    return min(max(1, math.ceil(size * _SHUFFLE_GROWTH / TASK_BYTES)), _MOST_TASKS)


def compute_partition_balance(views: DataFrame, partitions: int) -> DataFrame:
    """Count users and views per partition when hash partitioning by user, including empty partitions.

    Uses the same hash function as Spark's shuffles, so the result matches ``views.repartition(partitions,
    "user_id")`` without shuffling the raw views.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    user_counts_df = (
        views.groupBy("user_id")
        .agg(F.count("*").alias("views"))
        .select(
            F.pmod(F.hash("user_id"), F.lit(partitions)).alias("partition_no"),
            F.lit(1).alias("users"),
            "views",
        )
    )
    all_partitions_df = views.sparkSession.range(partitions, numPartitions=1).select(
        F.col("id").cast("int").alias("partition_no"),
        F.lit(0).alias("users"),
        F.lit(0).alias("views"),
    )
    return (
        user_counts_df.unionByName(all_partitions_df)
        .groupBy("partition_no")
        .agg(F.sum("users").alias("users"), F.sum("views").alias("views"))
    )
