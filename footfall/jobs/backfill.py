"""Historical metric snapshots, partitioned by reference date."""

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from footfall.operators.enrich import typed_views
from footfall.operators.history import daily_counts, metrics_at_dates
from footfall.operators.metrics import metrics_from_log, metrics_schema
from footfall.plans.partitioning import materialize_in_small_tasks
from footfall.request import MetricRequest
from footfall.sinks.folders import overwrite_partitions, write_table
from footfall.sources.tables import read_partitions
from footfall.storage.paths import HadoopPath

_MAX_CONCURRENT_SNAPSHOTS = 4


def month_starts(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return all first-of-month dates between ``start_date`` and ``end_date``, inclusive."""
    days = (
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.day == 1]


class SnapshotHistory:
    """Snapshots of a request's metrics by date. A snapshot is complete once it has a ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, path: str, request: MetricRequest) -> None:
        self._spark = spark
        self._path = path
        self._request = request

    def complete_dates(self) -> list[dt.date]:
        root = HadoopPath(self._spark, self._path)
        partition_dirs = (
            name
            for name in root.names("reference_date=*")
            if (root / name / "_SUCCESS").exists()
        )
        return [
            dt.date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
        ]

    def backfill(
        self, views_df: DataFrame, lookup_df: DataFrame, dates: Sequence[dt.date]
    ) -> list[dt.date]:
        """Compute missing or incomplete snapshots and return their dates.

        The log is scanned once. Snapshots are committed in small batches, so an interruption loses only the
        current batch.
        """
        missing_dates = sorted(set(dates) - set(self.complete_dates()))
        if not missing_dates:
            return []
        typed_views_df = typed_views(
            views_df, lookup_df, self._request.page_types, missing_dates[-1]
        )
        rollup_df = materialize_in_small_tasks(
            daily_counts(typed_views_df), "backfill-rollup"
        )
        for start in range(0, len(missing_dates), _MAX_CONCURRENT_SNAPSHOTS):
            batch = missing_dates[start : start + _MAX_CONCURRENT_SNAPSHOTS]
            overwrite_partitions(
                metrics_at_dates(rollup_df, self._request, batch),
                self._path,
                ["reference_date"],
            )
            for day in batch:
                HadoopPath(self._spark, f"{self._path}/{_folder(day)}/_SUCCESS").touch()
        return missing_dates

    def recompute(
        self, views_df: DataFrame, lookup_df: DataFrame, day: dt.date
    ) -> None:
        """Recompute and overwrite only the snapshot for ``day``."""
        request = dataclasses.replace(self._request, reference_date=day)
        write_table(
            metrics_from_log(views_df, lookup_df, request),
            f"{self._path}/{_folder(day)}",
        )
        HadoopPath(self._spark, f"{self._path}/{_folder(day)}/_SUCCESS").touch()

    def read(self) -> DataFrame:
        """Read all complete snapshots."""
        schema = StructType(
            [StructField("reference_date", DateType()), *metrics_schema(self._request)]
        )
        partition_dirs = [_folder(day) for day in self.complete_dates()]
        return read_partitions(self._spark, self._path, schema, partition_dirs).to(
            schema
        )


def _folder(day: dt.date) -> str:
    return f"reference_date={day.isoformat()}"
