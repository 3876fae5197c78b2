"""Retention policy that expires raw views older than every metric window."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import date_literal, days_before
from footfall.functions.measures import sum_views_where
from footfall.jobs.event_store import as_log_rows, log_table
from footfall.operators.enrich import typed_views
from footfall.operators.metrics import rf_aggregates
from footfall.storage.partitioned import NULL_PARTITION, PartitionedTable

_SUMMARY_SCHEMA = (
    "user_id bigint, web_pageid bigint, event_date date, expired bigint, through date"
)


class RetainedLog:
    """A date-partitioned event log with a summary of its expired views.

    The summary holds the count and latest date of expired views per user and page, so users and recency are
    preserved under any lookup. It also records an expiry watermark. Log partitions up to the watermark are
    ignored once it is committed, so an interruption before they are dropped cannot cause double counting.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = log_table(spark, f"{path}/log")
        self.summary = PartitionedTable(
            spark, f"{path}/summary", _SUMMARY_SCHEMA, "through"
        )

    def is_built(self) -> bool:
        return self.log.progress() is not None

    def build(self, views: DataFrame) -> None:
        """Initialize a new store from a full event log."""
        if self.is_built():
            raise FileExistsError("the store already holds a log")
        self.log.append(as_log_rows(views), progress=0)

    def expired_through(self) -> dt.date | None:
        """Return the expiry watermark: the last date covered by the summary."""
        progress = self.summary.progress()
        return dt.date.fromordinal(progress) if progress else None

    def expire(self, today: dt.date, keep_days: int) -> list[str]:
        """Move views at least ``keep_days`` days old into the summary, leaving other partitions untouched.

        Returns the superseded directories from earlier runs, which are left for their owner to delete.
        """
        cutoff = days_before(today, keep_days)
        watermark = self.expired_through()
        if watermark is None or watermark < cutoff:
            expiring_views = self.log.read(
                self._days_through(cutoff) - self._days_through(watermark)
            )
            summary = (
                expiring_views.withColumn("expired", F.lit(1))
                .unionByName(self.summary.read(), allowMissingColumns=True)
                .groupBy("user_id", "web_pageid")
                .agg(
                    F.max("event_date").alias("event_date"),
                    F.sum("expired").alias("expired"),
                )
                .withColumn("through", date_literal(cutoff))
            )
            self.summary.replace(self.summary.partitions(), summary, cutoff.toordinal())
        if expired_partitions := self._days_through(self.expired_through()):
            self.log.replace(expired_partitions, None, self.summary.progress())
        return self.log.purge() + self.summary.purge()

    def metrics(
        self, lookup: DataFrame, reference_date: dt.date, windows: Sequence[int]
    ) -> DataFrame:
        """Return the same long-format metrics as the full log would, plus an ``expired_views`` count per row."""
        watermark = self.expired_through()
        if (
            watermark is not None
            and days_before(reference_date, max([1, *windows])) < watermark
        ):
            raise ValueError(
                f"the request needs single views that have expired, up to {watermark}"
            )
        retained_views = self.log.read(
            set(self.log.partitions()) - self._days_through(watermark)
        )
        combined = retained_views.unionByName(
            self.summary.read(), allowMissingColumns=True
        )
        return (
            typed_views(combined, lookup, before=reference_date, keep=["expired"])
            .withColumn("views", F.col("views") * F.coalesce("expired", F.lit(1)))
            .groupBy("user_id", "webpage_type")
            .agg(
                *rf_aggregates(reference_date, windows),
                sum_views_where(F.isnotnull("expired")).alias("expired_views"),
            )
        )

    def _days_through(self, cutoff: dt.date | None) -> set[str]:
        date_partitions = set(self.log.partitions()) - {NULL_PARTITION}
        # Spark prefixes five-digit years with a plus sign.
        return {
            day
            for day in date_partitions
            if cutoff and day <= cutoff.isoformat() and not day.startswith("+")
        }
