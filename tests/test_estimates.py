"""Validate sketches and models against exact counts, brute-force results and held-out outcomes."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from footfall.models import clusters, dropout
from footfall.operators.sketches import find_frequent_users
from footfall.queries.sql_parts import typed_views_sql
from footfall.sources.tables import table_from_rows
from tests.support import to_multiset


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_finds_frequent_users(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert estimates.keys() >= {
        user for user, count in exact_counts.items() if count >= 0.002 * total
    }
    assert all(exact_counts[user] >= 0.001 * total for user in estimates)
    assert estimates == pytest.approx(
        {user: exact_counts[user] for user in estimates}, abs=0.001 * total
    )


def test_distinguishes_users_near_frequency_thresholds_at_high_cardinality(spark):
    user_id_expr = """CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 WHEN id % 3 = 0 THEN -3
        ELSE id END AS user_id"""
    views_df = spark.range(600_000, numPartitions=20).selectExpr(user_id_expr)
    estimates = dict(find_frequent_users(views_df, 0.002).collect())
    assert_finds_frequent_users(
        estimates, Counter(views_df.toArrow()["user_id"].to_pylist())
    )


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(
    spark, tmp_path, distinct_points
):
    points = [(1, 0)] * 1000 + [(1, 2**power) for power in range(distinct_points - 1)]
    metrics_df = table_from_rows(spark, points, "dur bigint, fre_7 bigint")
    clusters.save_centres(spark, clusters.fit_centres(metrics_df, 7, 5), str(tmp_path))
    assignments_df = clusters.assign_clusters(
        metrics_df, 7, clusters.load_centres(spark, str(tmp_path))
    )
    assert {row.cluster_no for row in assignments_df.collect()} == set(
        range(min(distinct_points, 5))
    )


def test_points_closer_than_grid_resolution_get_separate_clusters(spark):
    points = [(1, 10**6), *((dur, 0) for dur in range(9000, 9004))]
    metrics_df = table_from_rows(spark, points, "dur bigint, fre_7 bigint")
    assignments_df = clusters.assign_clusters(
        metrics_df, 7, clusters.fit_centres(metrics_df, 7, 5)
    )
    assert to_multiset(assignments_df) == to_multiset(
        (*point, cluster_no) for cluster_no, point in enumerate(points)
    )


def outcomes_sql(keys, columns):
    return f"""SELECT {keys}, {columns} FROM (
        SELECT {keys}, min(age - 181) FILTER (age > 181) AS dur, count(*) FILTER (age <= 181) AS actual_views,
            count(*) FILTER (age - 181 BETWEEN 1 AND 364) AS fre_365
        FROM {typed_views_sql("2019-07-01")} WHERE user_id NOTNULL GROUP BY ALL) WHERE dur NOTNULL"""


def area_under_curve(scores, outcomes):
    positives = outcomes.sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * (~outcomes).sum()
    )


def log_loss(probabilities, outcomes):
    return -np.log(np.where(outcomes, probabilities, 1 - probabilities)).mean()


def mean_log_likelihood(histories, r, alpha, a, b):
    """Compute the mean BG/NBD log-likelihood of a Counter of histories using the formula from the paper."""

    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    total = 0
    for (x, span, tenure), n_users in histories.items():
        common_term = (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
        )
        alive_term = log_beta(a, b + x) - (r + x) * math.log(alpha + tenure)
        dropout_term = (
            log_beta(a + 1, b + (x - 1)) - (r + x) * math.log(alpha + span)
            if x
            else -math.inf
        )
        total += n_users * (common_term + np.logaddexp(alive_term, dropout_term))
    return total / histories.total()


def search_max_likelihood(histories, initial_params):
    """Return the best mean log-likelihood found by coordinate search with decreasing step sizes."""
    params, best_likelihood = list(initial_params), mean_log_likelihood(
        histories, *initial_params
    )
    for factor in [4] * 3 + [2] * 5 + [1.2] * 8 + [1.03] * 8:
        for param_index, scale in (
            (param_index, scale)
            for param_index in range(4)
            for scale in (factor, 1 / factor)
        ):
            candidate = [
                value * scale if index == param_index else value
                for index, value in enumerate(params)
            ]
            likelihood = mean_log_likelihood(histories, *candidate)
            if likelihood > best_likelihood:
                params, best_likelihood = candidate, likelihood
    return best_likelihood


def assert_maximizes_likelihood(histories, model):
    best_likelihood = max(
        search_max_likelihood(histories, initial_params)
        for initial_params in (model, (1, 1, 1, 1))
    )
    assert best_likelihood - mean_log_likelihood(histories, *model) < 1e-4


@pytest.mark.parametrize(
    "histories",
    [
        [(0, 0, 10), (0, 0, 500)],
        [(1, 1, 900)] * 3,
        [(3000, 3000, 3001), (2000, 2000, 18_000), (0, 0, 1), (1, 50, 60)],
        [(x, 95 + x % 5, 100) for x in range(10, 30)],
    ],
    ids=["nobody returns", "all leave at once", "robots", "nobody leaves"],
)
def test_dropout_fit_handles_extreme_histories(spark, histories):
    histories_df = table_from_rows(
        spark, histories, "repeat_days bigint, span_days bigint, tenure_days bigint"
    )
    model = dropout.fit_dropout_model(histories_df)
    assert all(0 < value < math.inf for value in model)
    assert_maximizes_likelihood(to_multiset(histories), model)
    assert all(
        0 <= p_alive <= 1
        for (p_alive,) in histories_df.select(model.p_alive()).collect()
    )
