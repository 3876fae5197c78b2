"""Nightly incremental refresh of a stored metrics table, without rescanning the full event log."""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import age_in_days, dated_before, days_before
from footfall.functions.measures import column_named, frequency, recency
from footfall.jobs.rollup_store import RollupStore
from footfall.operators.enrich import typed_views
from footfall.operators.metrics import metrics_schema, rf_metrics
from footfall.plans.joins import join_null_safe
from footfall.request import MetricRequest
from footfall.storage.versioned import VersionedTable

_ONE_DAY = dt.timedelta(days=1)


class DailyMetrics:
    """A request's result, stored together with the daily counts that still fall within a window.

    The ``change`` column records how the last refresh affected each user's row: ``new``, ``recounted`` if
    any frequency changed, or ``same_counts``.
    """

    def __init__(self, spark: SparkSession, path: str, request: MetricRequest) -> None:
        self._request = request
        schema = metrics_schema(request).add("change", "string")
        self._metrics = VersionedTable(spark, f"{path}/metrics", schema)
        self._counts = RollupStore(spark, f"{path}/daily_counts")

    def is_initialized(self) -> bool:
        return self._metrics.progress() is not None

    def reference_date(self) -> dt.date:
        """Return the as-of date of the stored metrics."""
        progress = self._metrics.progress()
        if progress is None:
            raise RuntimeError(f"{self._metrics.path} has not been initialized")
        return dt.date.fromordinal(progress)

    def read(self) -> DataFrame:
        return self._metrics.read()

    def initialize(self, views: DataFrame, lookup: DataFrame) -> None:
        """Compute the table from the full event log, as of the request's reference date."""
        request = self._request
        as_of = self._request.reference_date
        enriched = typed_views(views, lookup, request.page_types, as_of)
        lookback_start = days_before(as_of, max((0, *request.frequency_windows)))
        self._counts.rebuild(
            enriched.filter(~dated_before(lookback_start)), as_of - _ONE_DAY
        )
        self._metrics.replace(
            rf_metrics(enriched, request).withColumn("change", F.lit("new")),
            as_of.toordinal(),
        )

    def refresh(self, views: DataFrame, lookup: DataFrame, new_date: dt.date) -> None:
        """Advance the table by one or more days to ``new_date``. No-op if that date was already reached.

        Reads only the events since the last refresh and the daily counts that enter or leave a window.
        The whole table is overwritten, since every recency changes.
        """
        old_date = self.reference_date()
        if new_date <= old_date:
            return

        # After an interrupted run, the counts may be ahead of the metrics.
        first_unprocessed_date = self._counts.covered_through() + _ONE_DAY
        new_views = views.filter(~dated_before(first_unprocessed_date))
        enriched = typed_views(new_views, lookup, self._request.page_types, new_date)
        self._counts.add(enriched, new_date - _ONE_DAY)

        entering_days = _date_range(old_date, new_date)
        windows = self._request.frequency_windows
        leaving_days = {
            days_before(day, max(window - 1, 0))
            for day in entering_days
            for window in windows
        }
        refreshed = self._moved_on(
            self._counts.read_days(entering_days | leaving_days), old_date, new_date
        )
        self._metrics.replace(refreshed, new_date.toordinal())

    def _moved_on(
        self, counts: DataFrame, old_date: dt.date, new_date: dt.date
    ) -> DataFrame:
        """Return the stored metrics merged with the deltas from days that enter or leave a window."""
        was_counted = dated_before(old_date)
        delta_aggs = []
        metric_columns = []
        change_conditions = []
        for position, column in enumerate(self._request.columns):
            matches_type = F.col("webpage_type") == column.page_type
            new_age = F.when(matches_type, age_in_days(new_date))
            old_age = F.when(matches_type & was_counted, age_in_days(old_date))
            stored = column_named(column.name)
            delta_name = f"effect_{position}"
            if column.is_recency:
                delta_aggs.append(recency(new_age).alias(delta_name))
                metric_columns.append(
                    F.least(stored + (new_date - old_date).days, delta_name).alias(
                        column.name
                    )
                )
            else:
                frequency_delta = frequency(new_age, column.window) - frequency(
                    old_age, column.window
                )
                delta_aggs.append(frequency_delta.alias(delta_name))
                metric_columns.append(
                    (F.zeroifnull(stored) + F.zeroifnull(delta_name)).alias(column.name)
                )
                change_conditions.append(F.col(delta_name) != 0)

        change_type = (
            F.when(F.isnull("change"), "new")
            .when(reduce(operator.or_, change_conditions, F.lit(False)), "recounted")
            .otherwise("same_counts")
        )
        joined = join_null_safe(
            self.read(), counts.groupBy("user_id").agg(*delta_aggs), ["user_id"], "full"
        )
        return joined.select("user_id", *metric_columns, change_type.alias("change"))


def _date_range(start: dt.date, stop: dt.date) -> set[dt.date]:
    return {start + offset * _ONE_DAY for offset in range((stop - start).days)}
