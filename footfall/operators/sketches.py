"""Approximate aggregations using mergeable sketches, where exact results would need per-user state."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import age_in_days, dated_before
from footfall.operators.enrich import filter_identified

_MERGE_GROUPS = 256


def build_daily_audience_sketches(
    typed_views: DataFrame, precision: int = 14
) -> DataFrame:
    """Build one HyperLogLog sketch of identified users per page type and day.

    A sketch has ``2 ** precision`` registers. The default takes at most 16 KiB and has a standard error
    of 0.8%.
    """
    return (
        filter_identified(typed_views)
        .filter(F.isnotnull("event_date"))
        .groupBy("webpage_type", "event_date")
        .agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))
    )


def estimate_window_audiences(
    sketches: DataFrame, reference_date: dt.date, windows: Sequence[int]
) -> DataFrame:
    """Estimate distinct users per page type and look-back window by merging the daily sketches."""
    return (
        sketches.filter(dated_before(reference_date))
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .filter(age_in_days(reference_date) < F.col("window_days"))
        .groupBy("webpage_type", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_metric_quantiles(
    metrics: DataFrame,
    metric_names: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of the given long-format metrics per page type, with rank error at most 1/accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        F.struct(
            F.lit(name).alias("metric"),
            F.percentile_approx(name, fractions, accuracy).alias("cut_point"),
        )
        for name in metric_names
    )
    return (
        metrics.groupBy("webpage_type")
        .agg(F.array(*quantiles).alias("metrics"))
        .select(
            "webpage_type",
            F.inline("metrics"),
            F.lit(list(percentiles)).alias("percent"),
        )
        .select(
            "webpage_type", "metric", F.inline(F.arrays_zip("percent", "cut_point"))
        )
    )


def find_frequent_users(views: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: all users with at least ``share`` of identified views, and none below half of that.

    A single pass builds a frequent-items sketch per task, sized to keep the count error under a quarter
    of ``share``. The sketches are merged in two stages because there are too many for a single task.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    max_items_tracked = math.ceil(12 / share)
    max_users = math.ceil(2 / share)
    accumulate_expr = F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked})")
    combine_expr = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    # The final merge groups by a constant because a global aggregation would also run on empty input and fail.
    return (
        filter_identified(views)
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(accumulate_expr.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit(True))
        .agg(combine_expr.alias("sketch"), F.sum("total").alias("total"))
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_users})")), "total"
        )
        .filter(F.col("count") >= F.col("total") * (0.75 * share))
        .select(F.col("item").alias("user_id"), F.col("count").alias("approx_views"))
    )
