"""Test that task count, not task size, grows with the log. The target task size is reduced to suit the small test log."""

import datetime as dt
import gzip
import random
import uuid
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.models.propagation import propagate_types
from footfall.plans import partitioning
from footfall.plans.settings import session_settings
from footfall.queries import audience, files, metrics, stores
from footfall.sources.csv import read_event_csv
from footfall.sources.tables import read_log
from tests.support import assert_matches_sql, parse_timestamp, to_multiset, run_sql

NUM_VIEWS = 12_000


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Generate a synthetic log with nearly as many users as views and return its directory."""
    data_dir = tmp_path_factory.mktemp("log")
    rng = random.Random(1)
    views = {
        "user_id": [
            rng.choice([None, 7]) if n % 10 == 0 else rng.randrange(NUM_VIEWS) ** 3
            for n in range(NUM_VIEWS)
        ],
        "event_date": [
            parse_timestamp("2017-01-01") + dt.timedelta(minutes=rng.randrange(10**6))
            for _ in range(NUM_VIEWS)
        ],
        "web_pageid": [rng.randrange(4) for _ in range(NUM_VIEWS)],
    }
    lookup = {"web_pageid": [0, 1, 2], "webpage_type": ["news", "movies", "news"]}
    pq.write_table(pa.table(views), data_dir / "page_views.parquet", row_group_size=500)
    pq.write_table(pa.table(lookup), data_dir / "page_lookup.parquet")
    return str(data_dir)


@pytest.fixture
def split_stages(spark, monkeypatch):
    """Yield a context manager asserting that at least ``min_stages`` stages run four or more tasks.

    Without size-based partitioning, Spark would run each of these stages as a single task.
    """
    monkeypatch.setattr(partitioning, "TASK_BYTES", 16 << 10, raising=False)
    context = spark.sparkContext
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"

    @contextmanager
    def assert_split_stages(min_stages):
        job_group = uuid.uuid4().hex
        tracker = context.statusTracker()
        original_conf = spark.conf.getAll
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            yield
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        task_counts = [
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, sorted(stage_ids))
            if info
        ]
        assert sum(count >= 4 for count in task_counts) >= min_stages, task_counts
        assert spark.conf.getAll == original_conf

    with session_settings(
        spark,
        {
            f"{coalesce_prefix}.parallelismFirst": False,
            f"{coalesce_prefix}.minPartitionSize": "1k",
        },
    ):
        yield assert_split_stages


def test_backfill_partitions_rollup_and_snapshots_by_size(spark, log_dir, split_stages):
    with split_stages(8):
        result = stores.rf_backfill_monthly(spark, log_dir)
    assert_matches_sql(result, log_dir, stores.RF_BACKFILL_MONTHLY_SQL)


def test_amplified_log_is_compressed_and_readable_as_event_csv(
    spark, log_dir, split_stages, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "working_folder", lambda *_: str(tmp_path))
    with split_stages(3):
        files.amplify_event_log(spark, log_dir)
    parts = [path.read_bytes() for path in tmp_path.glob("copy_no=*/part-*")]
    assert sum(map(len, parts)) < 0.5 * sum(
        len(gzip.decompress(part)) for part in parts
    )
    _, views = run_sql(log_dir, "SELECT event_date::DATE, web_pageid FROM page_views")
    assert to_multiset(
        read_event_csv(spark, str(tmp_path)).drop("user_id")
    ) == to_multiset(4 * views)


def test_wide_request_aggregation_and_pivot_use_small_tasks(
    spark, log_dir, split_stages
):
    with split_stages(3):
        assert_matches_sql(
            metrics.rf_metrics_many_types(spark, log_dir),
            log_dir,
            metrics.RF_METRICS_MANY_TYPES_SQL,
        )


def test_rollup_write_and_query_use_small_tasks(spark, log_dir, split_stages):
    with split_stages(5):
        assert_matches_sql(
            stores.rf_metrics_from_rollup(spark, log_dir),
            log_dir,
            stores.RF_METRICS_FROM_ROLLUP_SQL,
        )


def test_type_propagation_builds_edges_in_small_tasks(spark, log_dir, split_stages):
    with split_stages(4):
        propagate_types(*read_log(spark, log_dir), iterations=1)


def test_sessionization_uses_small_tasks(spark, log_dir, split_stages):
    with split_stages(3):
        assert_matches_sql(
            metrics.rf_metrics_by_visit(spark, log_dir),
            log_dir,
            metrics.RF_METRICS_BY_VISIT_SQL,
        )


def test_page_transitions_are_extracted_and_counted_in_small_tasks(
    spark, log_dir, split_stages
):
    with split_stages(6):
        assert_matches_sql(
            audience.page_flows(spark, log_dir), log_dir, audience.PAGE_FLOWS_SQL
        )
