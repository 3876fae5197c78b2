"""Alerts for users who have become inactive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import event_day
from footfall.operators.enrich import filter_identified
from footfall.storage.versioned import VersionedTable
from footfall.streaming.messages import get_on_time_views
from footfall.streaming.runner import StreamOptions, write_to_table

_SCHEMA = "user_id bigint, last_date date, alert_date date, views bigint"


class LapseAlerts:
    """Emits an alert with a user's cumulative view count whenever their frequency in the window drops to zero.

    A user's active days form a session that ends after a full window without a view. The watermark closes
    the session, so the alert fires even if the user sends no further events. It is emitted as soon as the
    feed contains a view dated after the alert date, when delayed views can no longer invalidate it.

    Each alert stores only its own session's view count, and the running total is computed on read. Batches
    therefore never read earlier alerts, and no state is kept for lapsed users.
    """

    def __init__(self, spark: SparkSession, path: str, window: int) -> None:
        if window < 2:
            raise ValueError("a window of under two days holds no views")
        self._window = window
        self.table = VersionedTable(spark, path, _SCHEMA)

    def start(self, feed_df: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        # Event time is truncated to midnight, so any gap slightly below the window sessionizes days correctly.
        session_gap = f"{24 * self._window - 12} hours"
        alerts_df = (
            get_on_time_views(filter_identified(feed_df), event_day())
            .groupBy("user_id", F.session_window("clock", session_gap))
            .agg(F.max(event_day()).alias("last_date"), F.count("*").alias("views"))
            .select(
                "user_id",
                "last_date",
                F.date_add("last_date", self._window).alias("alert_date"),
                "views",
            )
        )
        return [write_to_table(alerts_df, self.table, "append", options)]

    def read(self) -> DataFrame:
        """Read the alerts, at most one per user per window. Filters on ``user_id`` are pushed down to the scan."""
        cumulative_views = F.sum("views").over(
            Window.partitionBy("user_id").orderBy("last_date")
        )
        return (
            self.table.read().withColumn("views_so_far", cumulative_views).drop("views")
        )
