"""The stored daily rollup table, updated incrementally from the feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import dated_before
from footfall.operators.enrich import typed_views
from footfall.operators.history import daily_counts
from footfall.plans.lineage import materialize
from footfall.plans.partitioning import use_small_tasks
from footfall.sources.feed import get_parseable_messages, filter_by_received_date
from footfall.storage.partitioned import PartitionedTable

_SCHEMA = "user_id bigint, webpage_type string, event_date date, views bigint"
_PERIOD_STARTS = {"day": "event_date", "month": "trunc(event_date, 'month')"}
_INITIAL_MERGE_PROGRESS = 0


class RollupStore:
    """View counts per user, page type and day, from which any request can be computed.

    The table is partitioned by ``period``, and a merge reads and rewrites only the affected partitions.
    Late-arriving views are spread across years, so use ``"month"`` only if merges are infrequent.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day") -> None:
        self._period = period
        self._period_start = F.expr(_PERIOD_STARTS[period])
        self.table = PartitionedTable(
            spark, f"{path}/by_{period}", f"{_SCHEMA}, {period} date", period
        )

    def rebuild(self, enriched: DataFrame, through: dt.date | None = None) -> None:
        """Rebuild the rollup from the given views. ``through`` is the last received date they cover."""
        progress = through.toordinal() if through else _INITIAL_MERGE_PROGRESS
        with use_small_tasks(enriched):
            self.table.replace(
                self.table.partitions(), self._counts(enriched), progress
            )

    def covered_through(self) -> dt.date | None:
        """Return the watermark: the last received date included in the rollup."""
        progress = self.table.progress()
        return dt.date.fromordinal(progress) if progress else None

    def read(self, before: dt.date | None = None) -> DataFrame:
        """Read the rollup, optionally limited to dates earlier than ``before``."""
        if before is None:
            return self.table.read().drop(self._period)
        partitions = [
            start for start in self.table.partitions() if start < before.isoformat()
        ]
        return (
            self.table.read(partitions).filter(dated_before(before)).drop(self._period)
        )

    def read_days(self, days: set[dt.date]) -> DataFrame:
        """Read the rollup for the given days, scanning only the partitions that contain them."""
        if self._period == "day":
            return self.table.read([day.isoformat() for day in days]).drop("day")
        rollup = self.table.read([day.replace(day=1).isoformat() for day in days]).drop(
            "month"
        )
        return rollup.filter(
            F.col("event_date").cast("string").isin(*(day.isoformat() for day in days))
        )

    def add(self, enriched: DataFrame, through: dt.date) -> None:
        """Merge views received up to ``through``. No-op if that date is already covered.

        The counts and the watermark are committed atomically, so an interruption or retry cannot lose or
        double-count views.
        """
        if (self.table.progress() or _INITIAL_MERGE_PROGRESS) >= through.toordinal():
            return
        new_counts = materialize(self._counts(enriched), "rollup-arrivals")
        affected_partitions = self.table.partitions_of(new_counts)
        merged_counts = self._counts(
            self.table.read(affected_partitions).unionByName(new_counts)
        )
        self.table.replace(affected_partitions, merged_counts, through.toordinal())

    def merge_feed(self, feed: DataFrame, lookup: DataFrame, through: dt.date) -> None:
        """Merge messages received since the last merge, up to ``through``, which must be a fully delivered day.

        Messages are counted under their event date, however late they arrive.
        """
        batch = filter_by_received_date(feed, self.covered_through(), through)
        self.add(typed_views(get_parseable_messages(batch), lookup), through)

    def _counts(self, enriched: DataFrame) -> DataFrame:
        return daily_counts(enriched).withColumn(self._period, self._period_start)
