"""Health monitoring for the live feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import to_wall_clock
from footfall.plans.sizing import broadcast_if_small
from footfall.storage.versioned import VersionedTable
from footfall.streaming.messages import (
    FAULTS,
    deduplicate_messages,
    with_watermark,
    with_fault,
)
from footfall.streaming.runner import StreamOptions, write_to_table

_SCHEMA = (
    "hour_start timestamp_ntz, deliveries bigint, messages bigint, "
    "unreadable bigint, early bigint, late bigint, unknown_pages bigint"
)


class FeedHealth:
    """Counts deliveries, distinct messages, faults and page lookup misses per hour of ``received_at``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, ["hour_start"])

    def start(
        self, feed_df: DataFrame, lookup_df: DataFrame, options: StreamOptions
    ) -> list[StreamingQuery]:
        """Start a query that upserts the current hour's counts in every micro-batch."""
        received_at = F.col("received_at")
        no_delay = dt.timedelta()
        deliveries_df = with_watermark(feed_df, received_at, no_delay)
        known_pages_df = (
            lookup_df.select("web_pageid")
            .distinct()
            .withColumn("is_listed", F.lit(True))
        )
        messages_df = (
            deduplicate_messages(with_fault(feed_df), received_at, no_delay)
            .join(broadcast_if_small(known_pages_df), "web_pageid", "left")
            .select("clock", F.lit(True).alias("is_message"), "fault", "is_listed")
        )
        # Streaming does not support distinct counts, so union the deduplicated messages with the raw deliveries
        # and count each separately.
        counts_df = (
            messages_df.unionByName(
                deliveries_df.select("clock"), allowMissingColumns=True
            )
            .groupBy(F.window("clock", "1 hour"))
            .agg(
                F.count_if(F.isnull("is_message")).alias("deliveries"),
                F.count("is_message").alias("messages"),
                *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
                (F.count("is_message") - F.count("is_listed")).alias("unknown_pages"),
            )
            .withColumn("hour_start", to_wall_clock(F.col("window.start")))
            .drop("window")
        )
        return [write_to_table(counts_df, self.table, "update", options)]

    def read(self) -> DataFrame:
        return self.table.read()
