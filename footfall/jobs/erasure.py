"""Apply user erasure requests to all stored user data."""

import datetime as dt
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import date_literal
from footfall.functions.measures import column_named
from footfall.jobs.event_store import as_log_rows, log_table
from footfall.jobs.rollup_store import RollupStore
from footfall.operators.enrich import filter_identified, typed_views
from footfall.operators.metrics import metrics_from_log, metrics_schema
from footfall.plans.lineage import materialize
from footfall.plans.partitioning import use_small_tasks
from footfall.plans.sizing import (
    broadcast_if_small,
    is_broadcastable,
    estimate_task_count,
)
from footfall.request import MetricRequest
from footfall.storage.partitioned import PartitionedTable

_MAX_ROWS_PER_FILE = 10_000_000


class UserData:
    """User data stores: a date-partitioned event log and daily rollup, plus metrics bucketed by user ID."""

    def __init__(self, spark: SparkSession, path: str, request: MetricRequest) -> None:
        self._request = request
        self.log = log_table(spark, f"{path}/log")
        self.rollup = RollupStore(spark, f"{path}/rollup")
        schema = metrics_schema(request).add("bucket", "long")
        self.metrics = PartitionedTable(spark, f"{path}/metrics", schema, "bucket")

    def is_built(self) -> bool:
        return self.metrics.progress() is not None

    def build(self, views_df: DataFrame, lookup_df: DataFrame) -> None:
        """Rebuild all three stores from an event log."""
        self.log.replace(self.log.partitions(), as_log_rows(views_df), progress=0)
        self.rollup.rebuild(typed_views(views_df, lookup_df))
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(estimate_task_count(views_df)))
        metrics_df = metrics_from_log(views_df, lookup_df, self._request).withColumn(
            "bucket", bucket
        )
        self.metrics.replace(self.metrics.partitions(), metrics_df, progress=0)

    def erase(
        self, requests_df: DataFrame, cutoff_dates: dt.date | Collection[dt.date]
    ) -> list[str]:
        """Delete all rows for users who requested erasure on or before a cutoff date.

        Each cutoff date is processed as a separate run, oldest first, and the stores are scanned once for all
        runs. Only the user ID column is scanned, and each run rewrites only the partitions containing its
        users. As a result, repeating a run is a no-op, retrying an interrupted run finishes the remaining
        work, and late-arriving requests are still applied.

        Returns the superseded directories written by earlier runs. They may contain erased rows, so erasure
        is complete only after their owner deletes them. Those written by this instance are deleted here.
        """
        run_dfs = _users_by_run(
            requests_df,
            [cutoff_dates] if isinstance(cutoff_dates, dt.date) else cutoff_dates,
        )
        if not run_dfs:
            return []
        tables = (self.log, self.rollup.table, self.metrics)
        affected_df = _find_affected_partitions(tables, run_dfs)
        superseded_by_store = {}
        for run, users_df in enumerate(run_dfs):
            for store, table in enumerate(tables):
                if partitions := table.partitions_of(
                    affected_df.filter(
                        (F.col("run") == run) & (F.col("store") == store)
                    )
                ):
                    _rewrite_without_users(table, partitions, users_df)
                superseded_by_store[store] = table.purge()
        return [path for paths in superseded_by_store.values() for path in paths]

    def holdings(self) -> DataFrame:
        """Return one row per user found in any store, with their log and rollup counts and their metrics."""
        log_df = self.log.read().select("user_id", F.lit(1).alias("log_views"))
        rollup_df = self.rollup.read().selectExpr(
            "user_id", "1 AS rollup_rows", "views AS rollup_views"
        )
        count_aggs = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("log_views", "rollup_rows", "rollup_views")
        )
        metric_aggs = (
            F.max(column_named(column.name)).alias(column.name)
            for column in self._request.columns
        )
        return (
            log_df.unionByName(rollup_df, allowMissingColumns=True)
            .unionByName(self.metrics.read(), allowMissingColumns=True)
            .groupBy("user_id")
            .agg(*count_aggs, *metric_aggs)
        )


def _users_by_run(
    requests_df: DataFrame, cutoff_dates: Collection[dt.date]
) -> list[DataFrame]:
    """Return the user IDs for each run, oldest first. Users are assigned to a run by their earliest request."""
    first_request_date = F.min(F.col("requested_at").cast("date")).alias("asked_on")
    pending_df = (
        filter_identified(requests_df).groupBy("user_id").agg(first_request_date)
    )
    run_dfs = []
    for cutoff_date in sorted(set(cutoff_dates)):
        is_due = F.col("asked_on") <= date_literal(cutoff_date)
        run_dfs.append(
            materialize(pending_df.filter(is_due).select("user_id"), "erased-users")
        )
        pending_df = pending_df.filter(~is_due)
    return run_dfs


def _find_affected_partitions(
    tables: Sequence[PartitionedTable], run_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per ``run``, ``store`` and partition that contains a user to erase in that run."""
    users_df = broadcast_if_small(_union_with_index(run_dfs, "run"))
    # Join each store separately so that no task sorts rows from all three if the join requires a shuffle.
    matched_df = _union_with_index(
        [table.read().join(users_df, "user_id") for table in tables], "store"
    )
    affected_df = matched_df.select("run", "store", "event_date", "day", "bucket")
    # Each run has at most one row per table partition, so coalesce to avoid a shuffle in later lookups.
    return materialize(affected_df.distinct(), "erased-partitions").coalesce(1)


def _union_with_index(dfs: Sequence[DataFrame], index_col: str) -> DataFrame:
    """Union DataFrames by name, recording each row's source DataFrame index in ``index_col``."""
    indexed_dfs = (
        df.withColumn(index_col, F.lit(index)) for index, df in enumerate(dfs)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indexed_dfs
    )


def _rewrite_without_users(
    table: PartitionedTable, partitions: Sequence[str], users_df: DataFrame
) -> None:
    """Rewrite the given partitions, excluding rows for the users in ``users_df``.

    A broadcast join preserves the input partitioning, so each task rewrites the files it read. If ``users_df``
    is too large to broadcast, the join shuffles the rows and the table must repartition them on write.
    """
    retained_df = table.read(partitions).join(
        broadcast_if_small(users_df), "user_id", "left_anti"
    )
    with use_small_tasks(retained_df):
        table.replace(
            partitions,
            retained_df,
            table.progress(),
            _MAX_ROWS_PER_FILE if is_broadcastable(users_df) else 0,
        )
