"""Shared test data builders and assertion helpers."""

import datetime as dt
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from footfall.sources.tables import SCHEMAS, table_from_rows

TODAY = dt.date(2019, 10, 12)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def parse_timestamp(text):
    return dt.datetime.fromisoformat(text)


def days_ago(days, time_of_day="12:00"):
    return parse_timestamp(f"{TODAY - dt.timedelta(days=days)} {time_of_day}")


def table(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return table_from_rows(spark, rows, SCHEMAS[table_name])


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the query result, ignoring row order and floating-point rounding differences."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    float_mask = [dtype == "double" for _, dtype in df.dtypes]
    if not any(float_mask):
        assert to_multiset(df) == to_multiset(expected)
        return

    def index_floats_by_key(rows):
        return {
            (
                *(value for value, is_float in zip(row, float_mask) if not is_float),
                position,
            ): row[position]
            for row in rows
            for position, is_float in enumerate(float_mask)
            if is_float and row[position] is not None
        }

    actual = df.collect()
    assert len(actual) == len(expected)
    assert index_floats_by_key(actual) == pytest.approx(
        index_floats_by_key(expected), rel=1e-9, abs=0
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_work(spark):
    """Yield a Counter that is populated on exit with the input and shuffle metrics of the block's stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
