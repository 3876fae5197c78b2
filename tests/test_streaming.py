"""Test the streaming jobs across restarts, failures and different micro-batch boundaries."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.queries import streams
from footfall.queries.presets import LONG_WINDOWS, MAIN_TYPES, build_rf_request
from footfall.queries.sql_parts import ON_TIME_MESSAGES_SQL
from footfall.sources.csv import stream_event_csv
from footfall.sources.tables import SCHEMAS, read_log, read_table, stream_folder
from footfall.storage import versioned
from footfall.streaming.alerts import LapseAlerts
from footfall.streaming.health import FeedHealth
from footfall.streaming.ingest import CsvIngestion
from footfall.streaming.messages import deduplicate_within_batches
from footfall.streaming.metrics import StreamingMetrics, StreamingRollup, SlidingMetrics
from footfall.streaming.replay import replay
from footfall.streaming.runner import StreamOptions, await_all
from footfall.streaming.visits import StreamingVisits
from tests.support import assert_matches_sql, parse_timestamp, to_multiset, table

OPTIONS = StreamOptions(partitions=2)


class Inbox:
    """A file stream source directory to which tests write one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, name="view_feed"):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.name = name
        self.folder.mkdir()
        self.stream = stream_folder(
            spark, str(self.folder), SCHEMAS[name], files_per_batch=1
        )
        self.delivered = 0

    def deliver(self, rows):
        self.delivered += 1
        path = self.folder / f"{self.delivered}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (1e9 + self.delivered,) * 2)

    def deliver_views(self, *views):
        """Deliver ``(user, time, page)``, with the time of receipt as a fourth value if it is later."""
        messages = [
            (
                100 * self.delivered + index,
                parse_timestamp(max([event_time, *received_at])),
                user_id,
                event_time,
                page_id,
            )
            for index, (user_id, event_time, page_id, *received_at) in enumerate(views)
        ]
        self.deliver(table(self.spark, self.name, messages).toArrow())


@pytest.mark.parametrize(
    ("make_job", "source", "needs_lookup", "sql"),
    [
        (
            lambda *args: StreamingMetrics(*args, build_rf_request(LONG_WINDOWS)),
            "page_views",
            True,
            streams.STREAM_RF_METRICS_SQL,
        ),
        (StreamingRollup, "view_feed", True, streams.STREAM_DAILY_ROLLUP_SQL),
        (
            lambda *args: SlidingMetrics(*args, MAIN_TYPES, 7),
            "view_feed",
            True,
            streams.STREAM_SLIDING_RF_SQL,
        ),
        (FeedHealth, "view_feed", True, streams.STREAM_FEED_HEALTH_SQL),
        (StreamingVisits, "view_feed", False, streams.STREAM_VISITS_SQL),
        (
            lambda *args: LapseAlerts(*args, 7),
            "view_feed",
            False,
            streams.STREAM_LAPSE_ALERTS_SQL,
        ),
    ],
    ids=["metrics", "rollup", "sliding", "health", "visits", "alerts"],
)
def test_processing_is_exactly_once_across_restarts(
    spark,
    awkward_dir,
    tmp_path,
    stop_before_marker,
    make_job,
    source,
    needs_lookup,
    sql,
):
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    if source == "view_feed":
        rows = rows.sort_by("received_at")
    inbox = Inbox(spark, tmp_path, source)
    lookup_args = (
        [read_table(spark, awkward_dir, "page_lookup")] if needs_lookup else []
    )

    def run_job():
        job = make_job(spark, str(tmp_path / "job"))
        await_all(job.start(inbox.stream, *lookup_args, OPTIONS))
        return job

    inbox.deliver(rows[:400])
    run_job()

    # Delete the last checkpoint commit to simulate a crash right after the sink committed the batch.
    for commits_dir in sorted(
        tmp_path.glob("job/**/_checkpoint/commits"), reverse=True
    ):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    inbox.deliver(rows[400:777])
    stop_before_marker(f"{commits_dir.parent.parent}/_commits")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()

    inbox.deliver(rows[777:])
    assert_matches_sql(run_job().read(), awkward_dir, sql)


def test_rollup_quarantines_rejected_messages_and_evicts_state_for_closed_days(
    spark, awkward_dir, tmp_path
):
    job = StreamingRollup(spark, str(tmp_path / "job"))
    runs = []

    def start_job(feed):
        runs.append(
            job.start(feed, read_table(spark, awkward_dir, "page_lookup"), OPTIONS)
        )
        return runs[-1]

    replay(
        read_table(spark, awkward_dir, "view_feed"),
        "received_at",
        str(tmp_path / "replay"),
        4,
        start_job,
    )

    rejected_sql = f"SELECT message_id FROM view_feed EXCEPT SELECT message_id FROM {ON_TIME_MESSAGES_SQL}"
    assert_matches_sql(
        job.read_set_aside().select("message_id"), awkward_dir, rejected_sql
    )
    batches = [
        progress for rollup_query, _ in runs for progress in rollup_query.recentProgress
    ]
    assert len(batches) == 4
    assert all(state.numRowsRemoved > 0 for state in batches[-1].stateOperators)


def test_stream_compacts_sink_table_automatically(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_CHANGES_PER_REVIEW", 2)
    views, lookup = read_log(spark, awkward_dir)
    job = StreamingMetrics(spark, str(tmp_path / "job"), build_rf_request(LONG_WINDOWS))
    replay(
        views,
        "event_date",
        str(tmp_path / "replay"),
        4,
        lambda stream: job.start(stream, lookup, OPTIONS),
    )
    assert len(job.table.superseded_folders()) == 3
    assert_matches_sql(job.read(), awkward_dir, streams.STREAM_RF_METRICS_SQL)


@pytest.mark.parametrize(
    "folders", [[], ["event_date"]], ids=["many files", "date folders"]
)
def test_streaming_metrics_match_batch_results_for_any_input_layout(
    spark, awkward_dir, tmp_path, folders
):
    views, lookup = read_log(spark, awkward_dir)
    views = views.withColumns(
        {name: views[name].cast("date") for name in folders}
    ).repartition(7, *folders)
    views.write.partitionBy(folders).parquet(f"{tmp_path}/page_views.parquet")
    lookup.write.parquet(f"{tmp_path}/page_lookup.parquet")
    result = streams.stream_rf_metrics(spark, str(tmp_path))
    assert_matches_sql(result, awkward_dir, streams.STREAM_RF_METRICS_SQL)


def backdate_one_month(path):
    os.utime(path, (path.stat().st_mtime - 30 * 86_400,) * 2)


def test_stream_discovers_new_date_partitions_and_backdated_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "page_views")
    lookup = table(spark, "page_lookup", [(1, "news")])
    job = StreamingMetrics(
        spark, str(tmp_path / "job"), build_rf_request([30], page_types=["news"])
    )
    for user_id, day in enumerate(["2019-10-11", "2019-10-02"]):
        path = inbox.folder / f"event_date={day}" / "views.parquet"
        path.parent.mkdir()
        pq.write_table(pa.table({"user_id": [user_id], "web_pageid": [1]}), path)
        if user_id:
            backdate_one_month(path)
        await_all(job.start(inbox.stream, lookup, OPTIONS))
    assert to_multiset(job.read()) == to_multiset([(0, 1, 1), (1, 10, 1)])


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    deliveries = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS message_id"
    )
    counts_by_id = dict(
        deduplicate_within_batches(deliveries).groupBy("message_id").count().collect()
    )
    assert 3 <= counts_by_id.pop(-1) <= 9
    assert counts_by_id == {
        message_id: 1 for message_id in range(90_000) if message_id % 3
    }


def test_late_view_merges_visits_and_finished_visit_is_evicted_from_state(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path)
    inbox.deliver_views(
        (1, "2019-09-01 10:00", 5),
        (1, "2019-09-01 11:00", 5),
        (2, "2019-09-02 10:30", 5),
    )
    inbox.deliver_views(
        (1, "2019-09-01 10:30", 6, "2019-09-02 10:30"), (2, "2019-09-02 11:31", None)
    )
    job = StreamingVisits(spark, str(tmp_path / "job"))
    await_all(job.start(inbox.stream, OPTIONS))

    assert to_multiset(job.finished.read()) == to_multiset(
        [
            (
                1,
                parse_timestamp("2019-09-01 10:00"),
                parse_timestamp("2019-09-01 11:00"),
                3,
            )
        ]
    )
    assert to_multiset(job.open_visits().select("user_id")) == to_multiset([(2,), (2,)])
    assert to_multiset(job.read().select("user_id", "views", "pages")) == to_multiset(
        [(1, 3, 2), (2, 1, 1), (2, 1, 0)]
    )


def test_single_view_after_large_batch_updates_only_one_visit(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    job = StreamingVisits(spark, str(tmp_path / "job"))
    inbox.deliver_views(*((user_id, "2019-09-01 10:00", 5) for user_id in range(99)))
    inbox.deliver_views((1, "2019-09-01 10:10", 6))
    visits_query, pages_query = job.start(inbox.stream, OPTIONS)
    await_all([visits_query, pages_query])

    session_state = visits_query.recentProgress[1].stateOperators[0]
    assert (session_state.numRowsTotal, session_state.numRowsUpdated) == (99, 1)
    assert job.seen.changes_since(0).count() == 1


def test_closing_activity_period_does_not_read_previous_alerts(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path)
    job = LapseAlerts(spark, str(tmp_path / "job"), 7)
    for day in ("01", "11", "21"):
        inbox.deliver_views(
            (1, f"2019-09-{day} 10:00", 1), (1, f"2019-09-{day} 11:00", 1)
        )
    with monkeypatch.context() as patch:
        patch.setattr(job.table, "read", None)
        await_all(job.start(inbox.stream, OPTIONS))
    assert to_multiset(
        job.read().selectExpr("day(alert_date)", "views_so_far")
    ) == to_multiset([(8, 2), (18, 4)])


def test_alert_is_deferred_until_late_views_cannot_invalidate_it(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    job = LapseAlerts(spark, str(tmp_path / "job"), 7)
    inbox.deliver_views(
        (1, "2019-09-01 00:00", 1),
        (2, "2019-09-01 00:00", 1),
        (3, "2019-09-08 23:59", 1),
    )
    await_all(job.start(inbox.stream, OPTIONS))
    assert job.read().count() == 0

    inbox.deliver_views(
        (2, "2019-09-07 23:59", 1, "2019-09-08 23:59"), (3, "2019-09-09 00:00", 1)
    )
    await_all(job.start(inbox.stream, OPTIONS))
    assert to_multiset(job.read()) == to_multiset(
        [(1, dt.date(2019, 9, 1), dt.date(2019, 9, 8), 1)]
    )


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    inbox.deliver_views((1, "2019-09-01 10:00", 1))
    job = FeedHealth(spark, str(tmp_path / "job"))
    (query,) = job.start(
        inbox.stream,
        table(spark, "page_lookup", []),
        StreamOptions("100 milliseconds", 1),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert to_multiset(job.read()) == to_multiset(
            [(parse_timestamp("2019-09-01 10:00"), 1, 1, 0, 0, 0, 1)]
        )
    finally:
        query.stop()


def test_each_file_is_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CsvIngestion(spark, str(tmp_path / "job"))
    for name in ("first.csv", "a b+c.csv"):
        (input_dir / name).write_text('header\n1,"02/01/2019 10:00",3\n')
        if name != "first.csv":
            backdate_one_month(input_dir / name)
        await_all(job.start(stream_event_csv(spark, str(input_dir)), OPTIONS))
    assert to_multiset(job.read()) == to_multiset(
        (name, 1, dt.date(2019, 1, 2), 3) for name in ("first.csv", "a b+c.csv")
    )
