"""Audience-level metrics: active users, retention, return gaps and page rankings."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.dates import age_in_days, date_literal, dated_before, event_day
from footfall.functions.measures import recency
from footfall.operators.enrich import has_type, filter_identified
from footfall.operators.history import ROLLUP_KEYS
from footfall.request import RECENCY, measure_name


def rolling_audience(
    typed_df: DataFrame,
    page_types: Sequence[str],
    start_date: dt.date,
    end_date: dt.date,
    windows: Sequence[int],
) -> DataFrame:
    """Count exact distinct users per type, window and reference date from ``start_date`` to ``end_date``.

    Views are not exploded per date. Each active day emits a +1 delta on the following day, and a -1 delta
    when it leaves the window or is superseded by the user's next active day. The running sum of these
    deltas by date is the distinct count.
    """
    lookback_start = start_date - dt.timedelta(days=max(windows))
    filtered_df = typed_df.filter(
        has_type(page_types) & dated_before(end_date) & ~dated_before(lookback_start)
    )
    active_days = _active_days(filtered_df).withColumn(
        "next_date", F.lead("event_date").over(_timeline_window())
    )

    def build_delta(day: Column, delta: int, target_windows: Sequence[int]) -> Column:
        deltas = (
            F.lit(delta if window in target_windows else 0).alias(f"users_{window}")
            for window in windows
        )
        return F.struct(day.alias("reference_date"), *deltas)

    entry_delta = build_delta(F.date_add("event_date", 1), 1, windows)
    exit_deltas = (
        build_delta(
            F.least(
                F.date_add("event_date", max(window, 1)), F.date_add("next_date", 1)
            ),
            -1,
            [window],
        )
        for window in windows
    )
    date_spine = (
        typed_df.sparkSession.range((end_date - start_date).days + 1, numPartitions=1)
        .select(
            F.date_add(date_literal(start_date), F.col("id").cast("int")).alias(
                "reference_date"
            )
        )
        .withColumn("webpage_type", F.explode(F.lit(list(page_types))))
    )
    count_columns = [f"users_{window}" for window in windows]
    cumulative_window = Window.partitionBy("webpage_type").orderBy("reference_date")
    return (
        active_days.select("webpage_type", F.inline(F.array(entry_delta, *exit_deltas)))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("webpage_type", "reference_date")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_columns}
        )
        .filter(
            F.col("reference_date").between(
                date_literal(start_date), date_literal(end_date)
            )
        )
    )


def monthly_retention(views: DataFrame, before: dt.date) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the month of their first view."""
    months_later = F.months_between("month", "cohort_month").cast("int")
    cohort_size = F.max("users").over(Window.partitionBy("cohort_month"))
    return (
        filter_identified(views)
        .filter(dated_before(before))
        .groupBy("user_id", F.trunc(event_day(), "month").alias("month"))
        .agg(F.count("*").alias("views"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("users"), F.sum("views").alias("views"))
        .withColumn("retention", F.col("users") / cohort_size)
    )


def return_gaps(typed_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute the mean, percentiles and maximum of the gaps between a user's active days, per type.

    The percentiles are exact and computed from a histogram with one row per gap length in days.
    """
    gap = F.datediff("event_date", F.lag("event_date").over(_timeline_window())).cast(
        "bigint"
    )
    type_window = Window.partitionBy("webpage_type")
    percentile_columns = (
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("days"))).alias(
            f"p{p}_days"
        )
        for p in percentiles
    )
    return (
        _active_days(typed_df)
        .select("webpage_type", gap.alias("days"))
        .filter(F.isnotnull("days"))
        .groupBy("webpage_type", "days")
        .agg(F.count("*").alias("times"))
        .withColumn("up_to", F.sum("times").over(type_window.orderBy("days")))
        .withColumn("total", F.sum("times").over(type_window))
        .groupBy("webpage_type")
        .agg(
            F.sum("times").alias("gaps"),
            (F.sum(F.col("days") * F.col("times")) / F.sum("times")).alias("mean_days"),
            *percentile_columns,
            F.max("days").alias("max_days"),
        )
    )


def page_metrics(
    views: DataFrame, lookup: DataFrame, reference_date: dt.date, window: int
) -> DataFrame:
    """Compute recency, frequency and users per lookup page and type, ranked by frequency within each type."""
    age = age_in_days(reference_date)
    frequency_column = measure_name(window)
    users_column = f"users_{window}"
    traffic = (
        views.filter(dated_before(reference_date))
        .groupBy("web_pageid")
        .agg(
            recency(age).alias(RECENCY),
            F.count_if(age < window).alias(frequency_column),
            F.count_distinct(F.when(age < window, F.col("user_id"))).alias(
                users_column
            ),
        )
    )
    # The ranking window processes one row per lookup entry, regardless of log size.
    return (
        lookup.select("web_pageid", "webpage_type")
        .dropna()
        .distinct()
        .join(traffic, "web_pageid", "left")
        .fillna(0, [frequency_column, users_column])
        .withColumn(
            "type_rank",
            F.rank().over(
                Window.partitionBy("webpage_type").orderBy(F.desc(frequency_column))
            ),
        )
    )


def _active_days(typed_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per identified user, type and day, so the date range bounds each timeline."""
    return (
        filter_identified(typed_df)
        .filter(F.isnotnull("event_date"))
        .select(*ROLLUP_KEYS)
        .distinct()
    )


def _timeline_window() -> WindowSpec:
    return Window.partitionBy("user_id", "webpage_type").orderBy("event_date")
