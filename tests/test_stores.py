"""Test idempotency and failure recovery of the event, rollup and metric stores."""

import dataclasses
import datetime as dt
import re

import pytest

from footfall import MetricRequest, metrics_from_log, typed_views, user_type_metrics
from footfall.jobs.backfill import SnapshotHistory
from footfall.jobs.event_store import FeedStore, read_date_store, write_date_store
from footfall.jobs.refresh import DailyMetrics
from footfall.jobs.restate import LateViewRestatement, LookupEditRestatement
from footfall.jobs.rollup_store import RollupStore
from footfall.operators.lookup_edits import apply_edits, listing_changes
from footfall.plans.settings import session_settings
from footfall.queries import stores
from footfall.queries.sql_parts import DELIVERIES_SQL, MESSAGES_SQL
from footfall.sources.feed import get_parseable_messages
from footfall.sources.tables import read_log, read_table
from tests.support import (
    TODAY,
    Stopped,
    assert_matches_sql,
    to_multiset,
    days_ago,
    physical_plan,
    table,
)

TYPES = ["news", "movies"]
REQUEST = MetricRequest(TYPES, ["dur", "fre"], [-3, 1, 2, 30, 365], TODAY)
FEED_END = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return read_log(spark, awkward_dir)


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "view_feed")


def day(offset):
    return TODAY + dt.timedelta(days=offset)


def recompute_metrics(log, reference_date, request=REQUEST):
    return to_multiset(
        metrics_from_log(
            *log, dataclasses.replace(request, reference_date=reference_date)
        )
    )


def recompute_long_metrics(views, lookup):
    return to_multiset(
        user_type_metrics(typed_views(views, lookup, TYPES, TODAY), TODAY, [365])
    )


def test_date_store_partitions_by_date_and_prunes_later_partitions(spark, tmp_path):
    write_date_store(table(spark, "page_views", [(9, days_ago(9), 9)]), str(tmp_path))
    views = [
        (1, days_ago(1), 1),
        (1, days_ago(1), 1),
        (2, days_ago(0), 1),
        (3, None, 1),
    ]
    write_date_store(table(spark, "page_views", views), str(tmp_path))

    partition_values = {
        folder.name.partition("=")[2] for folder in tmp_path.glob("event_date=*")
    }
    assert partition_values == {
        "2019-10-11",
        "2019-10-12",
        "__HIVE_DEFAULT_PARTITION__",
    }
    assert read_date_store(spark, str(tmp_path)).count() == 4
    pruned_df = read_date_store(spark, str(tmp_path), before=TODAY)
    assert to_multiset(pruned_df) == to_multiset([(1, 1, day(-1))] * 2)
    assert all("2019-10-11" in file for file in pruned_df.inputFiles())


def test_feed_loads_are_exactly_once_across_failures_reruns_and_rebatching(
    spark, feed, awkward_dir, tmp_path, stop_before_marker
):
    store = FeedStore(spark, str(tmp_path))
    store.add_loads(feed, day(-35))
    initial_rows = to_multiset(store.read())

    stop_before_marker("_commits")
    with pytest.raises(Stopped):
        store.add_loads(feed, day(0))
    assert store.loaded_through() == day(-35)
    assert to_multiset(store.read()) == initial_rows

    for end_date in (day(-20), FEED_END, FEED_END, day(-35)):
        store.add_loads(feed, end_date)
    assert store.table.purge() == []
    deduplicated_sql = (
        f"SELECT message_id, event_date::DATE AS event_date FROM {MESSAGES_SQL}"
    )
    for stored_df in (store.read(), spark.read.parquet(str(tmp_path / "events"))):
        assert_matches_sql(
            stored_df.select("message_id", "event_date"), awkward_dir, deduplicated_sql
        )
    unparseable_sql = (
        f"SELECT DISTINCT message_id FROM {DELIVERIES_SQL} WHERE event_date IS NULL"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_matches_sql(quarantine_df.select("message_id"), awkward_dir, unparseable_sql)


def test_rollup_merge_counts_each_view_exactly_once(
    spark, log, feed, awkward_dir, tmp_path, stop_before_marker
):
    store = RollupStore(spark, str(tmp_path))
    store.rebuild(typed_views(*log))
    stop_before_marker("_commits")
    with pytest.raises(Stopped):
        store.merge_feed(feed, log[1], day(0))
    assert store.covered_through() is None

    for end_date in (day(-30), day(-30), day(1), FEED_END, day(1)):
        store.merge_feed(feed, log[1], end_date)
    assert_matches_sql(store.read(), awkward_dir, stores.DAILY_ROLLUP_MERGE_SQL)
    assert store.table.purge() == []
    assert_matches_sql(store.read(), awkward_dir, stores.DAILY_ROLLUP_MERGE_SQL)

    store.rebuild(typed_views(*log))
    assert_matches_sql(store.read(), awkward_dir, stores.DAILY_ROLLUP_SQL)
    assert all(
        file.split("day=")[1] < str(TODAY)
        for file in store.read(before=TODAY).inputFiles()
    )


def test_rollup_merge_skips_unaffected_partitions_and_reads_need_no_shuffle(
    spark, tmp_path
):
    lookup = table(spark, "page_lookup", [(1, "news")])
    store = RollupStore(spark, str(tmp_path))
    store.rebuild(
        typed_views(
            table(spark, "page_views", [(1, days_ago(age), 1) for age in (1, 2)]),
            lookup,
        )
    )
    (unaffected_file,) = tmp_path.glob(f"*/day={day(-1)}/*/part-*")
    original_bytes = unaffected_file.read_bytes()

    # Deliberately corrupt the file so the merge fails if it opens it.
    unaffected_file.write_bytes(b"?" * len(original_bytes))
    store.merge_feed(
        table(spark, "view_feed", [(1, days_ago(0), 1, f"{day(-2)} 10:00", 1)]),
        lookup,
        TODAY,
    )
    unaffected_file.write_bytes(original_bytes)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in physical_plan(store.read())
    assert to_multiset(store.read()) == to_multiset(
        [(1, "news", day(-1), 1), (1, "news", day(-2), 2)]
    )


@pytest.mark.parametrize("metrics", [["dur", "fre"], ["dur"], ["fre"]])
def test_incremental_refresh_matches_full_recompute(spark, log, tmp_path, metrics):
    views, lookup = log
    request = dataclasses.replace(REQUEST, metrics=metrics, reference_date=day(-366))
    store = DailyMetrics(spark, str(tmp_path), request)
    store.initialize(views, lookup)
    for new_date in (day(-365), day(0)):
        store.refresh(
            views.filter(f"event_date >= '{store.reference_date()}'"), lookup, new_date
        )
        assert to_multiset(store.read().drop("change")) == recompute_metrics(
            log, new_date, request
        )


def test_refresh_is_atomic_and_idempotent(spark, log, tmp_path, stop_before_marker):
    store = DailyMetrics(
        spark, str(tmp_path), dataclasses.replace(REQUEST, reference_date=day(-1))
    )
    store.initialize(*log)
    stop_before_marker("metrics/_commits")
    with pytest.raises(Stopped):
        store.refresh(*log, day(1))
    assert to_multiset(store.read().drop("change")) == recompute_metrics(log, day(-1))

    for new_date in (day(0), day(2)):
        store.refresh(*log, new_date)
        refreshed_rows = to_multiset(store.read())
        store.refresh(*log, new_date)
        assert to_multiset(store.read()) == refreshed_rows
        assert to_multiset(row[:-1] for row in refreshed_rows) == recompute_metrics(
            log, new_date
        )


def test_backfill_computes_only_missing_snapshots(
    spark, log, tmp_path, stop_before_marker
):
    dates = [dt.date(1960, 1, 1), day(-30), day(0)]
    history = SnapshotHistory(spark, str(tmp_path), REQUEST)
    stop_before_marker(str(day(0)))
    with pytest.raises(Stopped):
        history.backfill(*log, dates)
    assert history.complete_dates() == dates[:2]
    committed_files = set(history.read().inputFiles())

    assert history.backfill(*log, dates) == [day(0)]
    assert history.backfill(*log, dates) == []
    assert to_multiset(history.read()) == to_multiset(
        (date, *row) for date in dates for row in recompute_metrics(log, date)
    )

    history.recompute(log[0].filter("user_id = 7"), log[1], day(0))
    assert history.read().filter(f"reference_date = '{day(0)}'").count() == 1
    assert committed_files < set(history.read().inputFiles())


def test_late_view_restatement_corrects_metrics_exactly_once(
    spark, log, feed, tmp_path
):
    views, lookup = log
    job = LateViewRestatement(spark, str(tmp_path), TYPES, TODAY, [365])
    job.publish(views, feed, lookup, day(-20))
    for end_date in (day(0), FEED_END):
        job.restate(feed, lookup, end_date)
    corrections = to_multiset(job.corrections())
    job.restate(feed, lookup, FEED_END)

    assert corrections and to_multiset(job.corrections()) == corrections
    all_views = views.unionByName(get_parseable_messages(feed).select(*views.columns))
    assert to_multiset(job.read()) == recompute_long_metrics(all_views, lookup)


def test_lookup_edit_restatement_corrects_metrics_exactly_once(
    spark, log, awkward_dir, tmp_path, stop_before_marker
):
    views, lookup = log
    edits = read_table(spark, awkward_dir, "lookup_edits")
    job = LookupEditRestatement(spark, str(tmp_path), TYPES, TODAY, [365])
    job.publish(views, lookup)
    job.restate(views, edits.filter("edit_id < 5"))
    stop_before_marker("metrics/_commits")
    with pytest.raises(Stopped):
        job.restate(views, edits.filter("edit_id < 15"))
    job.restate(views, edits)
    corrections = to_multiset(job.corrections())
    job.restate(views, edits)

    assert to_multiset(job.corrections()) == corrections
    assert job.corrections().filter("new_dur IS NULL").count() > 0
    assert to_multiset(job.lookup.read()) == to_multiset(apply_edits(lookup, edits))
    assert to_multiset(job.read()) == recompute_long_metrics(
        views, apply_edits(lookup, edits)
    )


def test_lookup_edit_reaggregates_only_affected_users(spark, tmp_path):
    rows = [
        (1, days_ago(1), 1),
        (1, days_ago(9), 2),
        (2, days_ago(3), 2),
        (None, days_ago(4), 1),
    ]
    views = table(spark, "page_views", rows)
    old_lookup, new_lookup = (
        table(spark, "page_lookup", [(1, page_type), (2, "news")])
        for page_type in ("news", "sport")
    )
    job = LookupEditRestatement(spark, str(tmp_path), TYPES, TODAY, [365])
    expected = to_multiset([(1, "news", 9, 1), (None, "news", None, 0)])

    def get_top_plan_operators(df):
        return re.findall("LeftSemi|HashAggregate", physical_plan(df))[:3]

    broadcast_result = job.affected_metrics(
        views, listing_changes(old_lookup, new_lookup)
    )
    assert get_top_plan_operators(broadcast_result) == [
        "HashAggregate",
        "HashAggregate",
        "LeftSemi",
    ]
    assert to_multiset(broadcast_result) == expected
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_result = job.affected_metrics(
            views, listing_changes(old_lookup, new_lookup)
        )
        assert get_top_plan_operators(shuffle_result) == [
            "LeftSemi",
            "HashAggregate",
            "HashAggregate",
        ]
        assert to_multiset(shuffle_result) == expected
