"""Historical metrics computed from the daily rollup.

The rollup has at most one row per user, type and calendar day. This limits skew from high-volume users,
so unlike the raw log it is safe to partition and sort by user.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import date_literal, dated_before
from footfall.operators.enrich import has_type
from footfall.operators.metrics import aggregate_request, result_width, rf_metrics
from footfall.plans.partitioning import repartition_for_fan_out
from footfall.request import RECENCY, MetricRequest, measure_name

ROLLUP_KEYS = ("user_id", "webpage_type", "event_date")


def daily_counts(typed_df: DataFrame) -> DataFrame:
    """Build the daily rollup, dropping null dates. It has the typed views schema and supports any request."""
    return (
        typed_df.filter(F.isnotnull("event_date"))
        .groupBy(*ROLLUP_KEYS)
        .agg(F.sum("views").alias("views"))
    )


def metrics_from_rollup(rollup: DataFrame, request: MetricRequest) -> DataFrame:
    """Compute the requested metrics from a rollup. Equivalent to ``metrics_from_log`` on the source log."""
    filtered_df = rollup.filter(
        has_type(request.page_types) & dated_before(request.reference_date)
    )
    return rf_metrics(filtered_df, request)


def metrics_at_dates(
    rollup: DataFrame, request: MetricRequest, dates: Sequence[dt.date]
) -> DataFrame:
    """Compute the requested metrics as of each of ``dates``, ignoring the request's own reference date.

    The rollup is shuffled once, before each row is exploded across the later reference dates. A task holds
    one row per user and date, so more dates mean fewer users per partition.
    """
    reference_dates = F.array(*map(date_literal, sorted(set(dates))))
    filtered_df = rollup.filter(has_type(request.page_types) & dated_before(max(dates)))
    exploded_df = (
        repartition_for_fan_out(
            filtered_df, "user_id", fan_out=len(set(dates)) * result_width(request)
        )
        .withColumn("reference_date", F.explode(reference_dates))
        .filter(F.col("event_date") < F.col("reference_date"))
    )
    age = F.datediff("reference_date", "event_date")
    return aggregate_request(exploded_df, ["reference_date", "user_id"], request, age)


def point_in_time_metrics(rollup: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add point-in-time recency and frequency to each rollup row, using only earlier days."""
    timeline_window = Window.partitionBy("user_id", "webpage_type").orderBy("day_no")

    def sum_prior_views(min_age: int) -> Column:
        return F.zeroifnull(
            F.sum("views").over(
                timeline_window.rangeBetween(Window.unboundedPreceding, -min_age)
            )
        )

    # Running totals update incrementally, whereas a sliding frame would be re-aggregated for every row.
    frequencies = (
        (sum_prior_views(1) - sum_prior_views(max(days, 1))).alias(measure_name(days))
        for days in windows
    )
    recency_days = F.col("day_no") - F.lag("day_no").over(timeline_window)
    return rollup.withColumn("day_no", F.unix_date("event_date").cast("bigint")).select(
        *ROLLUP_KEYS, "views", recency_days.alias(RECENCY), *frequencies
    )
