"""Sessionization of the live feed into visits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.enrich import filter_identified
from footfall.operators.visits import VISIT_GAP, time_bucket
from footfall.storage.paths import HadoopPath
from footfall.storage.versioned import VersionedTable
from footfall.streaming.messages import get_on_time_views, with_fault
from footfall.streaming.runner import StreamOptions, get_checkpoint_path, write_to_table

_MEASURES_SCHEMA = "visit_start timestamp_ntz, visit_end timestamp_ntz, views bigint"


class StreamingVisits:
    """Sessionizes the views of identified users into visits, with view and distinct page counts.

    Spark's session window state holds the start, end and view count of open visits, and each micro-batch
    only updates the visits of the users it contains. Once no on-time view can extend a visit, it is evicted
    from state and appended to ``finished``.

    A crawler's visit never ends, so tracking pages in state would grow it without bound. Instead, a second
    query appends each user's pages per time bucket to ``seen``, and distinct pages are counted on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, session_gap: dt.timedelta = VISIT_GAP
    ) -> None:
        self._spark = spark
        self._gap = session_gap
        self.finished = VersionedTable(
            spark, path, f"user_id bigint, {_MEASURES_SCHEMA}"
        )
        self.seen = VersionedTable(
            spark, f"{path}/seen", "user_id bigint, slot bigint, web_pageid bigint"
        )

    def start(self, feed_df: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        visits_df = (
            get_on_time_views(filter_identified(feed_df))
            .groupBy(
                "user_id",
                F.session_window("clock", f"{int(self._gap.total_seconds())} seconds"),
            )
            .agg(
                F.min("event_date").alias("visit_start"),
                F.max("event_date").alias("visit_end"),
                F.count("*").alias("views"),
            )
            .drop("session_window")
        )
        on_time_df = with_fault(filter_identified(feed_df)).filter(F.isnull("fault"))
        pages_df = on_time_df.select(
            "user_id",
            time_bucket(F.col("event_date"), self._gap).alias("slot"),
            "web_pageid",
        )
        return [
            write_to_table(visits_df, self.finished, "append", options),
            write_to_table(pages_df, self.seen, "append", options, self._append_pages),
        ]

    def read(self) -> DataFrame:
        """Read all finished and open visits. While the queries are running, ``pages`` may lag by one batch."""
        batch_id = self._last_batch()
        visits_df = self.finished.read(as_of=batch_id).unionByName(
            self.open_visits(batch_id)
        )
        # All of a user's views in one time bucket belong to the same visit.
        buckets = F.sequence(
            *(
                time_bucket(F.col(bound), self._gap)
                for bound in ("visit_start", "visit_end")
            )
        )
        return (
            visits_df.withColumn("slot", F.explode(buckets))
            .join(self.seen.read(), ["user_id", "slot"], "left")
            .groupBy(*visits_df.columns)
            .agg(F.count_distinct("web_pageid").alias("pages"))
        )

    def open_visits(self, batch_id: int | None = None) -> DataFrame:
        """Read each open visit's start, end and view count from state as of ``batch_id`` (the latest by default)."""
        batch_id = self._last_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return self.finished.read().limit(0)
        state_df = self._spark.read.format("statestore").load(
            get_checkpoint_path(self.finished), batchId=batch_id
        )
        return (
            state_df.select("value.*")
            .drop("session_window")
            .toDF(*self.finished.schema.names)
        )

    def _append_pages(self, pages_df: DataFrame, batch_id: int) -> None:
        self.seen.upsert(pages_df.dropna().distinct(), batch_id)

    def _last_batch(self) -> int:
        commits_path = HadoopPath(
            self._spark, f"{get_checkpoint_path(self.finished)}/commits"
        )
        return max(
            (int(name) for name in commits_path.names() if name.isdigit()), default=-1
        )
