"""Distribution drift in per-user metrics between two reference dates."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import date_literal
from footfall.functions.measures import column_named
from footfall.operators.enrich import typed_views
from footfall.operators.history import daily_counts, metrics_at_dates
from footfall.request import MetricRequest
from footfall.sources.tables import table_from_rows


def metric_drift(
    views: DataFrame, lookup: DataFrame, request: MetricRequest, since: dt.date
) -> DataFrame:
    """Return each metric's user count and mean at ``since`` and the reference date, plus a ``distance``.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the empirical CDFs
    of the non-null values. It is null if either sample is empty. Users are counted per value first, so only
    each metric's distinct values are sorted.
    """
    dates = {"old": since, "new": request.reference_date}
    metric_names = [column.name for column in request.columns]
    rollup = daily_counts(
        typed_views(views, lookup, request.page_types, max(dates.values()))
    )
    histogram = (
        metrics_at_dates(rollup, request, list(dates.values()))
        .unpivot(
            "reference_date",
            list(map(column_named, metric_names)),
            "column_name",
            "value",
        )
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            *(
                F.count_if(F.col("reference_date") == date_literal(day)).alias(side)
                for side, day in dates.items()
            )
        )
    )
    window = Window.partitionBy("column_name")
    old_cdf, new_cdf = (
        F.try_divide(
            F.sum(side).over(window.orderBy("value")), F.sum(side).over(window)
        )
        for side in dates
    )
    zero_counts = table_from_rows(
        views.sparkSession,
        [(name, 0, 0) for name in metric_names],
        ["column_name", *dates],
    )
    return (
        histogram.withColumn("gap", F.abs(old_cdf - new_cdf))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(F.sum(side).alias(f"{side}_users") for side in dates),
            *(
                F.expr(f"try_divide(sum(value * {side}), sum({side})) AS {side}_mean")
                for side in dates
            ),
            F.max("gap").alias("distance"),
        )
    )
