"""The daily rollup bucketed by user, so that requests run without a shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.history import daily_counts
from footfall.plans.partitioning import ADVISED_INPUT_PER_PARTITION
from footfall.plans.sizing import estimate_size_bytes
from footfall.sinks.folders import safe_overwrite_writer

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


def bucket_count(views: DataFrame) -> int:
    """Choose a bucket count for an event log: one per core, and at least one per GiB."""
    buckets_for_size = math.ceil(
        (estimate_size_bytes(views) or 0) / ADVISED_INPUT_PER_PARTITION
    )
    return min(
        max(views.sparkSession.sparkContext.defaultParallelism, buckets_for_size),
        _MAX_BUCKETS,
    )


class UserStore:
    """A catalog table of daily counts, bucketed by ``user_id``.

    The shuffle by user happens once at write time instead of on every request. Views are aggregated per day
    before bucketing, so a high-volume bot takes no more space in its bucket than a daily visitor.
    """

    def __init__(self, spark: SparkSession, table_name: str, path: str) -> None:
        self._spark = spark
        self._table_name = table_name
        self._path = path

    def rebuild(self, enriched: DataFrame, num_buckets: int) -> None:
        """Overwrite the table with the rollup of the given views, writing one file per bucket."""
        rollup = daily_counts(enriched).repartition(num_buckets, "user_id")
        writer = (
            safe_overwrite_writer(rollup, self._path)
            .bucketBy(num_buckets, "user_id")
            .sortBy("user_id")
        )
        writer.saveAsTable(self._table_name, "parquet", path=self._path)

    def read(self) -> DataFrame:
        """Read the rollup with its bucketing metadata, so aggregations and windows by user avoid a shuffle."""
        return self._spark.table(self._table_name)
