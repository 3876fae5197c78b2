"""Sessionization: a visit is a sequence of a user's views with no inactivity longer than a given gap.

Time is split into buckets as long as the gap. A user's views in one bucket always belong to the same visit,
so they are pre-aggregated before sorting. This reduces even the most active bot to a few dozen rows a day.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import age_in_days, wall_clock_seconds, dated_before
from footfall.functions.measures import recency
from footfall.operators.enrich import has_type, filter_identified, page_listings
from footfall.plans.partitioning import materialize_in_small_tasks
from footfall.plans.sizing import broadcast_if_small
from footfall.request import RECENCY

VISIT_GAP = dt.timedelta(minutes=30)


def time_bucket(timestamp: Column, gap: dt.timedelta) -> Column:
    """Return the index of the ``gap``-sized time bucket that contains the timestamp."""
    return F.floor(wall_clock_seconds(timestamp) / int(gap.total_seconds()))


def with_visit_start(intervals: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Add ``visit_start`` to intervals of continuous activity (``user_id``, ``first_view``, ``last_view``).

    Intervals may overlap. One that begins more than ``gap`` after all earlier ones end starts a new visit.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_view")
    active_until = F.max("last_view").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.isnull("active_until") | (
        F.col("first_view") - F.col("active_until") > F.lit(gap)
    )
    return (
        intervals.withColumn("active_until", active_until)
        .withColumn(
            "visit_start",
            F.max(F.when(is_new_visit, F.col("first_view"))).over(user_window),
        )
        .drop("active_until")
    )


def compute_visit_metrics(
    views: DataFrame,
    lookup: DataFrame,
    page_types: Sequence[str],
    reference_date: dt.date,
    windows: Sequence[int],
    gap: dt.timedelta = VISIT_GAP,
) -> DataFrame:
    """Compute recency and frequency per user and page type from visits, so that reloads count once.

    A view of any page extends a visit. A visit counts toward each page type it includes and is dated by
    its first view.
    """
    pages = page_listings(lookup.filter(has_type(page_types)))
    type_flags = {name: f"has_type_{index}" for index, name in enumerate(page_types)}
    intervals = (
        filter_identified(views)
        .filter(dated_before(reference_date))
        .join(broadcast_if_small(pages), "web_pageid", "left")
        .groupBy("user_id", time_bucket(F.col("event_date"), gap))
        .agg(
            F.min("event_date").alias("first_view"),
            F.max("event_date").alias("last_view"),
            *(
                F.bool_or(F.col("webpage_type") == name).alias(flag)
                for name, flag in type_flags.items()
            ),
        )
    )
    visited_types = F.array(
        *(F.when(F.bool_or(flag), name) for name, flag in type_flags.items())
    )
    age = age_in_days(reference_date)
    visit_counts = (F.count_if(age < days).alias(f"visits_{days}") for days in windows)
    metrics = (
        with_visit_start(intervals, gap)
        .groupBy("user_id", F.col("visit_start").alias("event_date"))
        .agg(F.explode(visited_types).alias("webpage_type"))
        .filter(F.isnotnull("webpage_type"))
        .groupBy("user_id", "webpage_type")
        .agg(recency(age).alias(RECENCY), *visit_counts)
    )
    return materialize_in_small_tasks(metrics, "visit-metrics")
