"""Streaming metrics: per user, per day, and over a sliding week."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import to_wall_clock
from footfall.operators.enrich import typed_views
from footfall.operators.history import ROLLUP_KEYS
from footfall.operators.metrics import metrics_from_log, metrics_schema
from footfall.request import RECENCY, MetricRequest, measure_name
from footfall.storage.versioned import VersionedTable
from footfall.streaming.messages import (
    deduplicate_messages,
    get_on_time_views,
    with_fault,
)
from footfall.streaming.runner import StreamOptions, append_to_files, write_to_table


class StreamingMetrics:
    """Maintains a request's metrics over an unordered log. Late views are always accepted, so state never expires."""

    def __init__(self, spark: SparkSession, path: str, request: MetricRequest) -> None:
        self._request = request
        self.table = VersionedTable(spark, path, metrics_schema(request), ["user_id"])

    def start(
        self, views_df: DataFrame, lookup_df: DataFrame, options: StreamOptions
    ) -> list[StreamingQuery]:
        """Start a query that upserts the metrics of the users affected by each micro-batch."""
        return [
            write_to_table(
                metrics_from_log(views_df, lookup_df, self._request),
                self.table,
                "update",
                options,
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read()


class StreamingRollup:
    """Maintains the daily rollup of on-time views. Other messages go to a quarantine table with their fault."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._set_aside_path = f"{path}/set_aside"
        schema = "user_id bigint, webpage_type string, event_date date, views bigint"
        self.table = VersionedTable(spark, f"{path}/rollup", schema, ROLLUP_KEYS)

    def start(
        self, feed_df: DataFrame, lookup_df: DataFrame, options: StreamOptions
    ) -> list[StreamingQuery]:
        """Start the queries that upsert daily counts and quarantine invalid messages.

        A day's state is evicted once no more on-time views can arrive for it.
        """
        counts_df = (
            typed_views(get_on_time_views(feed_df), lookup_df, keep=["clock"])
            .groupBy(
                "user_id", "webpage_type", "event_date", F.window("clock", "1 day")
            )
            .agg(F.sum("views").alias("views"))
            .drop("window")
        )
        invalid_df = with_fault(feed_df).filter(F.isnotnull("fault"))
        quarantine_df = deduplicate_messages(
            invalid_df, F.col("received_at"), dt.timedelta()
        ).drop("clock")
        return [
            write_to_table(counts_df, self.table, "update", options),
            append_to_files(
                quarantine_df,
                self._set_aside_path,
                f"{self._set_aside_path}_checkpoint",
                options,
            ),
        ]

    def read(self) -> DataFrame:
        return self.table.read()

    def read_set_aside(self) -> DataFrame:
        return self.table.spark.read.parquet(self._set_aside_path)


class SlidingMetrics:
    """Maintains recency and frequency of on-time views over a sliding window, with each day as a reference date."""

    def __init__(
        self, spark: SparkSession, path: str, page_types: Sequence[str], window: int
    ) -> None:
        if window < 2:
            raise ValueError("a window of under two days holds no views")
        self._page_types = page_types
        self._window = window
        key_schema = "reference_date date, user_id bigint, webpage_type string"
        schema = f"{key_schema}, {RECENCY} bigint, {measure_name(window)} bigint"
        self.table = VersionedTable(
            spark, path, schema, ["reference_date", "user_id", "webpage_type"]
        )

    def start(
        self, feed_df: DataFrame, lookup_df: DataFrame, options: StreamOptions
    ) -> list[StreamingQuery]:
        """Start a query that upserts changed rows.

        A reference date's state is evicted once no more on-time views can arrive for its window.
        """
        # Views less than `window` days old fall within the `window - 1` days ending on the reference date.
        sliding_window = F.window("clock", f"{self._window - 1} days", "1 day")
        reference_date = to_wall_clock(F.col("window.end")).cast("date")
        metrics_df = (
            typed_views(
                get_on_time_views(feed_df), lookup_df, self._page_types, keep=["clock"]
            )
            .groupBy("user_id", "webpage_type", sliding_window)
            .agg(F.max("event_date").alias("last_date"), F.sum("views").alias("views"))
            .select(
                reference_date.alias("reference_date"),
                "user_id",
                "webpage_type",
                F.datediff(reference_date, "last_date").cast("bigint").alias(RECENCY),
                F.col("views").alias(measure_name(self._window)),
            )
        )
        return [write_to_table(metrics_df, self.table, "update", options)]

    def read(self) -> DataFrame:
        return self.table.read()
