"""Load testing: generate a scaled-up event log and benchmark partition counts and storage layouts."""

import time
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.jobs.event_store import read_date_store, write_date_store
from footfall.jobs.metrics_job import read_result, run_job
from footfall.jobs.rollup_store import RollupStore
from footfall.jobs.user_store import UserStore, bucket_count
from footfall.operators.amplify import build_user_copier
from footfall.operators.enrich import typed_views
from footfall.operators.history import metrics_from_rollup
from footfall.operators.metrics import metrics_from_log
from footfall.plans.partitioning import use_small_tasks, repartition_for_fan_out
from footfall.plans.settings import session_settings
from footfall.request import JobOptions, MetricRequest
from footfall.sinks.csv import write_event_csv, write_metrics_csv
from footfall.sinks.folders import write_table
from footfall.sources.csv import read_event_fields
from footfall.sources.tables import table_from_rows
from footfall.storage.workspace import generate_temp_table_name

# With one open writer per copy, a task avoids sorting its rows by copy, which would spill to disk.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


def write_amplified_log(
    views: DataFrame, path: str, copies: int, gzip: bool = False
) -> DataFrame:
    """Write copies of a log as event files, assigning new user ids in every copy but the first.

    Returns each source user's id in each copy, with its line count in the written files.
    As plain text each copy takes five times the space of a Parquet log; ``gzip`` saves most of that.
    """
    copy_users = build_user_copier(views, copies)
    with use_small_tasks(views), session_settings(
        views.sparkSession, _CONCURRENT_WRITERS_CONF
    ):
        write_event_csv(copy_users(views), path, folders=["copy_no"], gzip=gzip)

    written_events = read_event_fields(views.sparkSession, path, "copy_no int")
    users = repartition_for_fan_out(
        views.select("user_id").distinct(),
        "user_id",
        fan_out=copies / len(views.columns),
    )
    return copy_users.count_views(written_events, users)


def compare_partitionings(
    spark: SparkSession,
    events_path: str,
    lookup_path: str,
    request: MetricRequest,
    output: str,
    partition_counts: Sequence[int | None] = (None, 8, 16, 32, 64),
    runs: int = 5,
) -> DataFrame:
    """Benchmark the full job with each user partition count; ``None`` lets Spark choose the count.

    Returns one row per partition count with timing statistics, the slowdown relative to the fastest, and
    the result row count as a sanity check.
    """
    options = {
        count: JobOptions(request, count, f"{output}/{count or 'adaptive'}")
        for count in partition_counts
    }
    jobs = {
        count: partial(run_job, spark, events_path, lookup_path, options[count])
        for count in partition_counts
    }
    rows = [
        (count, read_result(spark, options[count].output, request).count(), durations)
        for count, durations in _time_round_robin(jobs, runs).items()
    ]
    return _summarize_timings(spark, rows, "n_partitions int, result_rows bigint")


def compare_layouts(
    views: DataFrame,
    lookup: DataFrame,
    request: MetricRequest,
    output: str,
    runs: int = 3,
) -> DataFrame:
    """Write a log in each storage layout, then benchmark the request on each and on the input (``as_given``).

    Returns the same statistics as ``compare_partitionings``, plus each layout's upfront cost, ``build_seconds``.
    """
    spark = views.sparkSession
    enriched = typed_views(views, lookup)
    flat_path = f"{output}/parquet"
    by_date_path = f"{output}/by_date"
    rollup_store = RollupStore(spark, f"{output}/rollup", period="month")
    user_store = UserStore(
        spark, generate_temp_table_name("by_user"), f"{output}/by_user"
    )
    builders = {
        "parquet": lambda: write_table(views, flat_path),
        "by_date": lambda: write_date_store(views, by_date_path),
        "rollup": lambda: rollup_store.rebuild(enriched),
        "by_user": lambda: user_store.rebuild(enriched, bucket_count(views)),
    }
    build_seconds = {"as_given": 0.0} | {
        layout: _time_job(build) for layout, build in builders.items()
    }

    reference_date = request.reference_date
    queries = {
        "as_given": lambda: metrics_from_log(views, lookup, request),
        "parquet": lambda: metrics_from_log(
            spark.read.schema(views.schema).parquet(flat_path), lookup, request
        ),
        "by_date": lambda: metrics_from_log(
            read_date_store(spark, by_date_path, reference_date), lookup, request
        ),
        "rollup": lambda: metrics_from_rollup(
            rollup_store.read(reference_date), request
        ),
        "by_user": lambda: metrics_from_rollup(user_store.read(), request),
    }

    def run_query(layout: str) -> None:
        write_metrics_csv(queries[layout](), f"{output}/results/{layout}")

    timings = _time_round_robin(
        {layout: partial(run_query, layout) for layout in queries}, runs
    )
    rows = []
    for layout, durations in timings.items():
        result = read_result(spark, f"{output}/results/{layout}", request)
        rows.append((layout, result.count(), build_seconds[layout], durations))
    return _summarize_timings(
        spark, rows, "layout string, result_rows bigint, build_seconds double"
    )


def _time_job(job: Callable[[], None]) -> float:
    start_time = time.perf_counter()
    job()
    return time.perf_counter() - start_time


def _time_round_robin(
    jobs: Mapping[Hashable, Callable[[], None]], runs: int
) -> dict[Hashable, list[float]]:
    """Time the jobs in round-robin order, so that warm-up and background load affect them evenly."""
    timings = {name: [] for name in jobs}
    for _ in range(runs):
        for name, job in jobs.items():
            timings[name].append(_time_job(job))
    return timings


def _summarize_timings(
    spark: SparkSession, rows: list[tuple], label_schema: str
) -> DataFrame:
    """Compute timing statistics. Each row holds the ``label_schema`` columns, then a list of durations in seconds."""
    timings = table_from_rows(spark, rows, f"{label_schema}, seconds array<double>")
    fastest_median = F.min("median_seconds").over(Window.partitionBy())
    return (
        timings.withColumn("seconds", F.explode("seconds"))
        .groupBy(*timings.columns[:-1])
        .agg(
            F.count("*").alias("runs"),
            F.avg("seconds").alias("mean_seconds"),
            F.median("seconds").alias("median_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .withColumn("slowdown", F.col("median_seconds") / fastest_median)
    )
