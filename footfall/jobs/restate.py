"""Restatement of published metrics for late-arriving views and page type changes."""

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from footfall.functions.dates import dated_before
from footfall.operators.enrich import has_type, typed_views
from footfall.operators.lookup_edits import apply_edits, listing_changes
from footfall.operators.metrics import rf_aggregates, user_type_metrics
from footfall.plans.joins import join_null_safe
from footfall.plans.lineage import materialize
from footfall.plans.sizing import broadcast_if_small
from footfall.request import RECENCY, measure_name
from footfall.sources.feed import get_parseable_messages, filter_by_received_date
from footfall.sources.tables import SCHEMAS
from footfall.storage.versioned import VersionedTable

_KEYS = ("user_id", "webpage_type")
_INITIAL_PROGRESS = -(2**63) - 1


class _PublishedMetrics:
    """Stored long-format metrics. Corrected rows keep their previous values, which provides an audit trail."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        page_types: Sequence[str],
        reference_date: dt.date,
        windows: Sequence[int],
    ) -> None:
        self._path = path
        self._page_types = page_types
        self._reference_date = reference_date
        self._windows = windows
        self._frequencies = [measure_name(window) for window in windows]
        self._old_names = {
            name: f"old_{name}" for name in (RECENCY, *self._frequencies)
        }
        fields = [
            StructField("user_id", LongType()),
            StructField("webpage_type", StringType()),
        ]
        fields += [
            StructField(name, LongType())
            for pair in self._old_names.items()
            for name in pair[::-1]
        ]
        self.table = VersionedTable(spark, f"{path}/metrics", StructType(fields), _KEYS)

    def is_published(self) -> bool:
        return self.table.progress() is not None

    def read(self) -> DataFrame:
        """Return the current metrics with all corrections applied."""
        return self.table.read().drop(*self._old_names.values())

    def corrections(self) -> DataFrame:
        """Return the correction history, with the ``old_`` and ``new_`` value of each metric."""
        changes = self.table.changes_since(_INITIAL_PROGRESS)
        return changes.withColumnsRenamed(
            {name: f"new_{name}" for name in self._old_names}
        )

    def _progress(self) -> int:
        progress = self.table.progress()
        if progress is None:
            raise RuntimeError(f"nothing has been published to {self.table.path}")
        return progress

    def _compute(self, views: DataFrame, lookup: DataFrame) -> DataFrame:
        enriched = typed_views(views, lookup, self._page_types, self._reference_date)
        return user_type_metrics(enriched, self._reference_date, self._windows)

    def _with_old_values(self, metrics: DataFrame) -> DataFrame:
        joined = join_null_safe(
            metrics, self.read().withColumnsRenamed(self._old_names), _KEYS, "left"
        )
        return joined.fillna(0, [self._old_names[name] for name in self._frequencies])

    def _correct(self, updates: DataFrame, progress: int) -> None:
        """Upsert the rows whose metrics changed, deleting those with no remaining views."""
        is_unchanged = F.array(*self._old_names).eqNullSafe(
            F.array(*self._old_names.values())
        )
        self.table.upsert(
            updates.filter(~is_unchanged), progress, delete_if=F.isnull(RECENCY)
        )


class LateViewRestatement(_PublishedMetrics):
    """Metrics computed from an event log and the feed, restated as late messages arrive."""

    def publish(
        self, views: DataFrame, feed: DataFrame, lookup: DataFrame, through: dt.date
    ) -> None:
        """Publish metrics for the log and the messages received up to and including ``through``."""
        messages = get_parseable_messages(
            filter_by_received_date(feed, None, through)
        ).select(*views.columns)
        self.table.replace(
            self._compute(views.unionByName(messages), lookup), through.toordinal()
        )

    def restate(self, feed: DataFrame, lookup: DataFrame, through: dt.date) -> None:
        """Merge the messages received since the last run. They only add views, so the log is not rescanned."""
        messages = get_parseable_messages(
            filter_by_received_date(
                feed, dt.date.fromordinal(self._progress()), through
            )
        )
        merged_columns = {
            name: F.col(name) + F.col(self._old_names[name])
            for name in self._frequencies
        }
        merged_columns[RECENCY] = F.least(RECENCY, self._old_names[RECENCY])
        updates = self._with_old_values(self._compute(messages, lookup)).withColumns(
            merged_columns
        )
        self._correct(updates, through.toordinal())


class LookupEditRestatement(_PublishedMetrics):
    """Event log metrics, stored with a copy of their lookup table and restated as that copy is edited."""

    @cached_property
    def lookup(self) -> VersionedTable:
        """The stored lookup table. Its progress, like that of the metrics, is the last ``edit_id`` applied."""
        return VersionedTable(
            self.table.spark, f"{self._path}/lookup", SCHEMAS["page_lookup"]
        )

    def publish(self, views: DataFrame, lookup: DataFrame) -> None:
        """Store the lookup table and the metrics computed with it."""
        self.lookup.replace(lookup, _INITIAL_PROGRESS)
        self.table.replace(self._compute(views, lookup), _INITIAL_PROGRESS)

    def restate(self, views: DataFrame, edits: DataFrame) -> None:
        """Update the lookup table, and then the metrics, from the full edit history.

        Recency cannot be updated incrementally when a page is removed from a type, so the log is scanned twice:
        to find users who viewed a changed page, and to recompute their rows. Only these are compared and written.
        """
        applied_edit_id = self._progress()
        (latest_edit_id,) = edits.agg(F.max("edit_id")).first()
        if latest_edit_id is None or latest_edit_id <= applied_edit_id:
            return
        if not self.lookup.has_reached(latest_edit_id):
            self.lookup.replace(apply_edits(self.lookup.read(), edits), latest_edit_id)

        pages = listing_changes(
            self.lookup.read(as_of=applied_edit_id),
            self.lookup.read(as_of=latest_edit_id),
        )
        self._correct(
            self._with_old_values(self.affected_metrics(views, pages)), latest_edit_id
        )

    def affected_metrics(self, views: DataFrame, pages: DataFrame) -> DataFrame:
        """Recompute metrics for each user and page type with a view of a page flagged by ``listing_changes``."""
        requested_pages = broadcast_if_small(pages.filter(has_type(self._page_types)))
        enriched = views.filter(dated_before(self._reference_date)).join(
            requested_pages, "web_pageid"
        )
        affected_keys = materialize(
            enriched.filter("is_changed").select(*_KEYS).distinct(), "affected-users"
        )
        metrics = (
            enriched.withColumnRenamed("listings", "views")
            .withColumn("event_date", F.when(F.col("views") > 0, F.col("event_date")))
            .groupBy(*_KEYS)
            .agg(*rf_aggregates(self._reference_date, self._windows))
        )
        # The optimizer pushes this join below the aggregation only if broadcast, so raw views are never shuffled.
        return join_null_safe(
            metrics, broadcast_if_small(affected_keys), _KEYS, "left_semi"
        )
