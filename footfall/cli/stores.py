"""Commands that maintain persisted tables. All are safe for a scheduler to rerun, even after an interruption.

Commands that accept ``--export`` return the job whose table should be exported.
"""

import datetime as dt
from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli.options import (
    EVENTS,
    LOOKUP,
    REQUEST,
    UsageError,
    events,
    lookup,
    store,
)
from footfall.jobs.backfill import SnapshotHistory, month_starts
from footfall.jobs.erasure import UserData
from footfall.jobs.event_store import FeedStore, write_date_store
from footfall.jobs.ingest import ValidatedEvents
from footfall.jobs.refresh import DailyMetrics
from footfall.jobs.restate import LateViewRestatement, LookupEditRestatement
from footfall.jobs.retention import RetainedLog
from footfall.jobs.rollup_store import RollupStore
from footfall.operators.enrich import typed_views
from footfall.operators.history import metrics_from_rollup
from footfall.sinks.csv import write_metrics_csv
from footfall.sources.tables import read_parquet
from footfall.storage.housekeeping import superseded_folders


def check_lines(spark: SparkSession, args: Namespace) -> None:
    """Split archived event lines into valid events and quarantined rows with a rejection reason."""
    ValidatedEvents(spark, args.store).replace(
        read_parquet(spark, args.lines, "fact_csv_lines")
    )


def store_events(spark: SparkSession, args: Namespace) -> None:
    """Write the event log partitioned by event date to enable partition pruning."""
    write_date_store(events(spark, args), args.store)


def load_feed(spark: SparkSession, args: Namespace) -> FeedStore:
    """Incrementally load feed deliveries into a date-partitioned log, deduplicating messages."""
    feed_store = FeedStore(spark, store(spark, args, "feed"))
    feed_store.add_loads(read_parquet(spark, args.feed, "view_feed"), args.through)
    return feed_store


def build_rollup(spark: SparkSession, args: Namespace) -> RollupStore:
    """Aggregate the event log into view counts per user, page type and day."""
    rollup = RollupStore(spark, store(spark, args, "rollup"))
    rollup.rebuild(typed_views(events(spark, args), lookup(spark, args)))
    return rollup


def merge_feed(spark: SparkSession, args: Namespace) -> RollupStore:
    """Incrementally merge feed deliveries into a rollup, with no cutoff for late-arriving views."""
    rollup = RollupStore(spark, store(spark, args, "rollup"))
    rollup.merge_feed(
        read_parquet(spark, args.feed, "view_feed"), lookup(spark, args), args.through
    )
    return rollup


def ask_rollup(spark: SparkSession, args: Namespace) -> None:
    """Compute the requested metrics from a rollup instead of the log and write them to a CSV directory."""
    rollup = RollupStore(spark, args.store)
    request = args.job.request
    if rollup.table.progress() is None:
        raise UsageError(f"{args.store} holds no rollup")
    store(spark, args, "rollup")
    write_metrics_csv(
        metrics_from_rollup(rollup.read(request.reference_date), request), args.output
    )


def refresh(spark: SparkSession, args: Namespace) -> DailyMetrics:
    """Incrementally refresh stored metrics to the reference date. Only the first run scans the full log."""
    request = args.job.request
    table = DailyMetrics(
        spark, store(spark, args, "daily-metrics", request.columns), request
    )
    if table.is_initialized():
        table.refresh(events(spark, args), lookup(spark, args), request.reference_date)
    else:
        table.initialize(events(spark, args), lookup(spark, args))
    return table


def backfill(spark: SparkSession, args: Namespace) -> SnapshotHistory:
    """Backfill missing snapshots for the first day of each month up to the reference date."""
    request = args.job.request
    history = SnapshotHistory(
        spark, store(spark, args, "snapshots", request.columns), request
    )
    dates = month_starts(args.since, request.reference_date)
    history.backfill(events(spark, args), lookup(spark, args), dates)
    return history


def restate_late_views(spark: SparkSession, args: Namespace) -> LateViewRestatement:
    """Publish metrics on the first run, then restate them for new feed deliveries on later runs."""
    settings = _parse_long_form_args(args)
    restatement = LateViewRestatement(
        spark, store(spark, args, "late-views", *settings), *settings
    )
    feed_df = read_parquet(spark, args.feed, "view_feed")
    if restatement.is_published():
        restatement.restate(feed_df, lookup(spark, args), args.through)
    else:
        restatement.publish(
            events(spark, args), feed_df, lookup(spark, args), args.through
        )
    return restatement


def restate_edits(spark: SparkSession, args: Namespace) -> LookupEditRestatement:
    """Restate published metrics after lookup table edits. The first run starts by publishing them."""
    settings = _parse_long_form_args(args)
    restatement = LookupEditRestatement(
        spark, store(spark, args, "lookup-edits", *settings), *settings
    )
    if not restatement.is_published():
        restatement.publish(events(spark, args), lookup(spark, args))
    restatement.restate(
        events(spark, args), read_parquet(spark, args.edits, "lookup_edits")
    )
    return restatement


def compact_feed(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written by load-feed and list the directories that can then be deleted."""
    feed_store = FeedStore(spark, store(spark, args, "feed"))
    feed_store.compact(args.rows_per_file)
    _print_lines(feed_store.table.superseded_folders())


def expire_views(spark: SparkSession, args: Namespace) -> None:
    """Replace expired raw views with a summary and list the directories that can then be deleted.

    The first run starts by loading the event log into the store.
    """
    retained_log = RetainedLog(spark, store(spark, args, "retained-log"))
    if not retained_log.is_built():
        retained_log.build(events(spark, args))
    _print_lines(retained_log.expire(args.today, args.keep_days))


def erase_users(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the stored log, rollup and metrics, and list the directories that must still be deleted.

    The first run starts by building all three stores.
    """
    request = args.job.request
    user_data = UserData(
        spark,
        store(spark, args, "user-data", request.columns, request.reference_date),
        request,
    )
    if not user_data.is_built():
        user_data.build(events(spark, args), lookup(spark, args))
    _print_lines(
        user_data.erase(
            read_parquet(spark, args.erasures, "erasure_requests"), args.through
        )
    )


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List directories that can be deleted from any job's store. Run regularly alongside a streaming job."""
    _print_lines(
        superseded_folders(spark, args.store, dt.timedelta(hours=args.keep_hours))
    )


def _print_lines(lines: list[str]) -> None:
    for line in lines:
        print(line)


def _parse_long_form_args(
    args: Namespace,
) -> tuple[tuple[str, ...], dt.date, tuple[int, ...]]:
    request = args.job.request
    return request.page_types, request.reference_date, request.frequency_windows


COMMANDS = {
    check_lines: ("lines", "store"),
    store_events: (*EVENTS, "store"),
    load_feed: ("feed", "through", "store", "export"),
    build_rollup: (*EVENTS, *LOOKUP, "store", "export"),
    merge_feed: ("feed", "through", *LOOKUP, "store", "export"),
    ask_rollup: (*REQUEST, "store", "output"),
    refresh: (*REQUEST, *EVENTS, *LOOKUP, "store", "export"),
    backfill: (*REQUEST, "since", *EVENTS, *LOOKUP, "store", "export"),
    restate_late_views: (
        *REQUEST,
        *EVENTS,
        *LOOKUP,
        "feed",
        "through",
        "store",
        "export",
    ),
    restate_edits: (*REQUEST, *EVENTS, *LOOKUP, "edits", "store", "export"),
    compact_feed: ("store", "rows_per_file"),
    expire_views: (*EVENTS, "today", "keep_days", "store"),
    erase_users: (*REQUEST, *EVENTS, *LOOKUP, "erasures", "through", "store"),
    list_superseded: ("store", "keep_hours"),
}
