"""Per-user recency and frequency metrics in wide and long format."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from footfall.functions.dates import age_in_days
from footfall.functions.measures import frequency, recency
from footfall.functions.parsing import Parser
from footfall.operators.enrich import typed_views
from footfall.plans.partitioning import (
    materialize_in_small_tasks,
    repartition_for_fan_out,
)
from footfall.request import RECENCY, MetricRequest, measure_name

# With more columns than this, updating all of them for every view costs more than a second shuffle.
MAX_SINGLE_STAGE_COLUMNS = 40


def metrics_from_log(
    views: DataFrame,
    lookup: DataFrame,
    request: MetricRequest,
    parse_time: Parser | None = None,
) -> DataFrame:
    """Compute metrics from a log: one row per user who viewed a requested type before the reference date.

    Pass ``parse_time`` if the log's timestamps are strings.
    """
    typed_df = typed_views(
        views, lookup, request.page_types, request.reference_date, parse_time=parse_time
    )
    return rf_metrics(typed_df, request)


def rf_metrics(events: DataFrame, request: MetricRequest) -> DataFrame:
    """Compute the requested metrics for each user in ``events``. Null user ids are grouped into one row.

    ``events`` has ``user_id``, ``event_date`` and ``webpage_type``, plus ``views`` if it is pre-aggregated.
    Recency is the age in days of the latest view of a type, or null if there is none. Frequency counts the
    views whose age is strictly less than the window length.

    No filtering is applied. Views on or after the reference date count in every window, and a recency
    of exactly zero is reported as null.

    Very wide requests are pivoted from long format, which is eagerly materialized to a working directory.
    """
    is_wide = (
        len(request.page_types) > 1 and len(request.columns) > MAX_SINGLE_STAGE_COLUMNS
    )
    if is_wide and not events.isStreaming:
        long_df = user_type_metrics(
            events, request.reference_date, request.frequency_windows
        )
        return pivot_to_wide(
            materialize_in_small_tasks(long_df, "long-metrics"), request
        )
    return aggregate_request(
        _with_default_views(events),
        ["user_id"],
        request,
        age_in_days(request.reference_date),
    )


def aggregate_request(
    typed_df: DataFrame, group_keys: Sequence[str], request: MetricRequest, age: Column
) -> DataFrame:
    """Compute all requested metrics in one aggregation, shuffling one partial aggregate per key and task."""
    # With an age column per type, a view's type is compared once instead of once for every window.
    age_columns = {name: f"age_{i}" for i, name in enumerate(request.page_types)}
    ages_df = typed_df.withColumns(
        {
            age_columns[name]: F.when(F.col("webpage_type") == name, age)
            for name in age_columns
        }
    )
    aggregates = []
    for column in request.columns:
        type_age = F.col(age_columns[column.page_type])
        value = (
            F.nullifzero(recency(type_age))
            if column.is_recency
            else frequency(type_age, column.window)
        )
        aggregates.append(value.alias(column.name))
    return ages_df.groupBy(*group_keys).agg(*aggregates)


def user_type_metrics(
    events: DataFrame, reference_date: dt.date, windows: Sequence[int]
) -> DataFrame:
    """Compute long-format metrics: one row per user and type, with ``dur`` and ``fre_<window>`` columns."""
    return (
        _with_default_views(events)
        .groupBy("user_id", "webpage_type")
        .agg(*rf_aggregates(reference_date, windows))
    )


def rf_aggregates(reference_date: dt.date, windows: Sequence[int]) -> list[Column]:
    """Build aggregate expressions over typed views: ``dur`` and one ``fre_<window>`` per window."""
    age = age_in_days(reference_date)
    frequencies = (frequency(age, days).alias(measure_name(days)) for days in windows)
    return [recency(age).alias(RECENCY), *frequencies]


def pivot_to_wide(long_df: DataFrame, request: MetricRequest) -> DataFrame:
    """Pivot long-format metrics to one row per user. Missing types get null recency and zero frequency.

    Rows are shuffled while they are still narrow, and each user's wide row is built only once.
    """
    aggregates = []
    for column in request.columns:
        value = F.max(
            F.when(
                F.col("webpage_type") == column.page_type,
                F.col(measure_name(column.window)),
            )
        )
        aggregates.append(
            (F.nullifzero if column.is_recency else F.zeroifnull)(value).alias(
                column.name
            )
        )
    return (
        repartition_for_fan_out(long_df, "user_id", fan_out=result_width(request))
        .groupBy("user_id")
        .agg(*aggregates)
    )


def result_width(request: MetricRequest) -> float:
    """Estimate the hash table footprint of one result row, relative to a narrow row."""
    return max(1, len(request.columns) / 10)


def metrics_schema(request: MetricRequest) -> StructType:
    """Return the output schema for a request."""
    column_names = ["user_id", *(column.name for column in request.columns)]
    return StructType([StructField(name, LongType()) for name in column_names])


def sample_users(views: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all views for a fraction of identified users, sampled deterministically by hashing the id."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    num_buckets = 1 << 32
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col("user_id").cast("bigint")), F.lit(num_buckets)
    )
    return views.filter(
        F.col("user_id").isNotNull() & (bucket < int(fraction * num_buckets))
    )


def _with_default_views(events: DataFrame) -> DataFrame:
    return events if "views" in events.columns else events.withColumn("views", F.lit(1))
