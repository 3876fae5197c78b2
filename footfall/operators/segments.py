"""Scores, segments and target lists derived from recency and frequency.

These operators take typed views, except where the argument is named ``metrics``, which expects the
long-format output of ``user_type_metrics``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import age_in_days, dated_before, days_before
from footfall.functions.measures import frequency, recency, share_of_total
from footfall.operators.metrics import user_type_metrics
from footfall.plans.lineage import materialize
from footfall.plans.sizing import broadcast_if_small
from footfall.request import RECENCY, measure_name

_RANKING_BUCKETS = 1024


def compute_rf_scores(metrics: DataFrame, window: int, levels: int = 5) -> DataFrame:
    """Score recency and frequency from 1 to ``levels`` within each page type; higher is better.

    A score is 1 + floor(levels * k / n) when k of the type's n rows are strictly worse, so ties get equal
    scores. Both metrics have low cardinality, so exact score thresholds are computed from value counts
    without sorting users.
    """
    metrics = materialize(metrics, "scored-metrics")
    rank_keys = {"r_score": -F.col(RECENCY), "f_score": F.col(measure_name(window))}
    key_structs = (
        F.struct(F.lit(name).alias("scale"), key.alias("merit"))
        for name, key in rank_keys.items()
    )

    score_window = Window.partitionBy("webpage_type", "scale")
    histogram = (
        metrics.select("webpage_type", F.inline(F.array(*key_structs)))
        .groupBy("webpage_type", "scale", "merit")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "worse", F.sum("users").over(score_window.orderBy("merit")) - F.col("users")
        )
        .withColumn("total", F.sum("users").over(score_window))
    )

    def compute_thresholds(name: str) -> Column:
        """Return the minimum rank key that reaches each score from 2 up, or null if no user reaches it."""
        matches_scale = F.col("scale") == name
        conditions = (
            matches_scale & (F.col("worse") * levels >= F.col("total") * k)
            for k in range(1, levels)
        )
        return F.array(
            *(F.min(F.when(condition, F.col("merit"))) for condition in conditions)
        )

    def compute_score(name: str) -> Column:
        thresholds_met = (
            F.when(F.col(name)[k] <= rank_keys[name], 1).otherwise(0)
            for k in range(levels - 1)
        )
        return sum(thresholds_met, F.lit(1))

    thresholds = histogram.groupBy("webpage_type").agg(
        *(compute_thresholds(name).alias(name) for name in rank_keys)
    )
    thresholds = broadcast_if_small(materialize(thresholds, "score-limits"))
    return metrics.join(thresholds, "webpage_type").select(
        *metrics.columns, *(compute_score(name).alias(name) for name in rank_keys)
    )


def count_segment_transitions(
    typed_views: DataFrame,
    start: dt.date,
    end: dt.date,
    window: int = 365,
    min_regular_views: int = 5,
) -> DataFrame:
    """Count users per page type for each activity segment transition between two dates.

    A user is ``unseen`` before their first view. After it they are ``lapsed``, ``occasional`` or
    ``regular``, depending on their view count in the window.
    """

    def assign_segment(as_of_date: dt.date) -> Column:
        age = _age_as_of(as_of_date)
        return (
            F.when(recency(age).isNull(), "unseen")
            .when(frequency(age, window) == 0, "lapsed")
            .when(frequency(age, window) < min_regular_views, "occasional")
            .otherwise("regular")
        )

    return (
        typed_views.filter(dated_before(max(start, end)))
        .groupBy("user_id", "webpage_type")
        .agg(
            assign_segment(start).alias("from_segment"),
            assign_segment(end).alias("to_segment"),
        )
        .groupBy("webpage_type", "from_segment", "to_segment")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "user_share", share_of_total("users", "webpage_type", "from_segment")
        )
    )


def compute_return_rates(
    typed_views: DataFrame,
    reference_date: dt.date,
    horizon_days: int,
    recency_bands: Sequence[int],
    frequency_bands: Sequence[int],
    window: int = 365,
) -> DataFrame:
    """Compute the share of users who returned within the horizon, by page type, recency and frequency band.

    Bands are specified and reported by their lower bounds.
    """
    age = _age_as_of(reference_date)
    return (
        typed_views.filter(
            dated_before(reference_date + dt.timedelta(days=horizon_days))
        )
        .groupBy("user_id", "webpage_type")
        .agg(
            recency(age).alias("dur"),
            frequency(age, window).alias("fre"),
            F.bool_or(age.isNull()).alias("returned"),
        )
        .filter(F.isnotnull("dur"))
        .groupBy(
            "webpage_type",
            _band_lower_bound(F.col("dur"), recency_bands).alias("dur_from"),
            _band_lower_bound(F.col("fre"), frequency_bands).alias("fre_from"),
        )
        .agg(
            F.count("*").alias("users"), F.count_if("returned").alias("returned_users")
        )
        .withColumn("return_rate", F.col("returned_users") / F.col("users"))
    )


def get_favourite_types(
    typed_views: DataFrame, reference_date: dt.date, window: int
) -> DataFrame:
    """Return each user's most viewed page type in the window, breaking ties by recency, then by name."""
    frequency_col = measure_name(window)
    window_start = days_before(reference_date, max(window - 1, 0))
    recent_views = typed_views.filter(
        dated_before(reference_date) & ~dated_before(window_start)
    )
    sort_key = F.struct(
        (-F.col(frequency_col)).alias("rank"), RECENCY, "webpage_type", frequency_col
    )
    return (
        user_type_metrics(recent_views, reference_date, [window])
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("best"), F.sum(frequency_col).alias("total"))
        .select(
            "user_id",
            "best.webpage_type",
            f"best.{frequency_col}",
            f"best.{RECENCY}",
            "total",
        )
        .withColumn("view_share", F.col(frequency_col) / F.col("total"))
        .drop("total")
    )


def find_lapsed_users(
    metrics: DataFrame, window: int, away_days: int, top: int
) -> DataFrame:
    """Build a win-back list: per page type, the ``top`` most frequent users inactive for ``away_days`` or more."""
    frequency_col = measure_name(window)
    sort_order = (F.desc(frequency_col), RECENCY, "user_id")

    def get_top_per_group(df: DataFrame, *group_keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_order))
        return df.withColumn("user_rank", rank).filter(F.col("user_rank") <= top)

    # Take the top users per hash bucket first, so the single task that ranks each page type gets few rows.
    candidates = metrics.filter(
        (F.col(RECENCY) >= away_days) & (F.col(frequency_col) > 0)
    )
    bucket_top = get_top_per_group(
        candidates,
        "webpage_type",
        F.pmod(F.xxhash64("user_id"), F.lit(_RANKING_BUCKETS)),
    )
    return get_top_per_group(bucket_top, "webpage_type").select(
        "webpage_type", "user_rank", "user_id", RECENCY, frequency_col
    )


def _age_as_of(as_of_date: dt.date) -> Column:
    """Return a view's age in days at ``as_of_date``, or null if the view is not before that date."""
    return F.when(dated_before(as_of_date), age_in_days(as_of_date))


def _band_lower_bound(value: Column, lower_bounds: Sequence[int]) -> Column:
    return F.coalesce(
        *(F.when(value >= bound, bound) for bound in sorted(lower_bounds, reverse=True))
    )
