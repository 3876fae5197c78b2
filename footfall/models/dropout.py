"""BG/NBD churn model (Fader, Hardie and Lee, Marketing Science 24(2), 2005).

An active user visits at a constant daily rate and churns permanently with a fixed probability after each
repeat visit. Across users, visit rates follow gamma(r, alpha) and churn probabilities follow beta(a, b).
"""

import datetime as dt
from collections.abc import Callable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import age_in_days, dated_before
from footfall.operators.enrich import filter_identified
from footfall.plans.lineage import cached

# A function's value, gradient and Hessian at one point.
Expansion = tuple[float, np.ndarray, np.ndarray]


class DropoutModel(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float

    def p_alive(self) -> Column:
        """Return the probability that a user is still active, given their ``activity_histories`` row."""
        return F.when(F.col("repeat_days") == 0, 1.0).otherwise(
            1 / (1 + F.exp(self.log_odds_gone()))
        )

    def log_odds_gone(self) -> Column:
        """Return the log odds that a user churned after their last visit. Only defined for repeat users."""
        x = F.col("repeat_days")
        return F.log(self.a / (self.b + (x - 1))) + (self.r + x) * self.log_silence()

    def log_silence(self) -> Column:
        return F.log(
            (self.alpha + F.col("tenure_days")) / (self.alpha + F.col("span_days"))
        )


def activity_histories(views: DataFrame, reference_date: dt.date) -> DataFrame:
    """Compute each identified user's repeat active days, days from first to last view, and tenure."""
    return (
        filter_identified(views)
        .filter(dated_before(reference_date))
        .select("user_id", age_in_days(reference_date).cast("bigint").alias("age"))
        .distinct()
        .groupBy("user_id")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            (F.max("age") - F.min("age")).alias("span_days"),
            F.max("age").alias("tenure_days"),
        )
    )


def fit_dropout_model(histories: DataFrame) -> DropoutModel:
    """Fit the model to all users by maximum likelihood.

    Identical histories are grouped and weighted by user count. Each Newton step computes the likelihood,
    gradient and Hessian in a single aggregation, so the fit converges in about a dozen passes.
    """
    history_counts = histories.groupBy("repeat_days", "span_days", "tenure_days").agg(
        F.count("*").alias("users")
    )
    with cached(history_counts):
        # A user has at most one repeat per calendar day, which bounds the size of the collected histogram.
        repeat_histogram = dict(
            history_counts.groupBy("repeat_days").sum("users").collect()
        )
        if not repeat_histogram:
            return DropoutModel(1.0, 1.0, 1.0, 1.0)
        num_users = sum(repeat_histogram.values())
        tail_counts = (
            num_users
            - np.bincount(
                list(repeat_histogram), list(repeat_histogram.values())
            ).cumsum()
        )

        def mean_log_likelihood(params: np.ndarray) -> Expansion:
            model = DropoutModel(*params.tolist())
            terms = zip(
                _count_terms(model, tail_counts),
                _timing_terms(model, history_counts),
                strict=True,
            )
            return tuple(
                (count_term + timing_term) / num_users
                for count_term, timing_term in terms
            )

        return DropoutModel(
            *_maximize(mean_log_likelihood, np.array([0.25, 10.0, 0.5, 2.0])).tolist()
        )


def _count_terms(model: DropoutModel, tail_counts: np.ndarray) -> Expansion:
    """Evaluate the log-likelihood's gamma and beta terms, which depend only on the repeat count x.

    For integer x they reduce to the sum over j < x of ln(r + j) + ln(b + j) - ln(a + b + j).
    ``tail_counts[j]`` is the number of users with more than j repeats.
    """
    value = 0.0
    gradient = np.zeros(4)
    hessian = np.zeros((4, 4))
    for sign, param_mask in ((1, (1, 0, 0, 0)), (1, (0, 0, 0, 1)), (-1, (0, 0, 1, 1))):
        weights = sign * tail_counts
        log_arg = np.dot(param_mask, model) + np.arange(len(weights))
        value += weights @ np.log(log_arg)
        gradient += (weights @ log_arg**-1) * np.array(param_mask)
        hessian -= (weights @ log_arg**-2) * np.outer(param_mask, param_mask)
    return value, gradient, hessian


def _timing_terms(model: DropoutModel, history_counts: DataFrame) -> Expansion:
    """Evaluate the log-likelihood's time-dependent terms.

    These are r ln(alpha) - (r + x) ln(alpha + T) + ln(1 + e^d), where d is the log odds of churn.
    """
    r, alpha, a, b = model
    x = F.col("repeat_days")
    span = alpha + F.col("span_days")
    tenure = alpha + F.col("tenure_days")
    d = F.col("d")
    p_churned = F.col("gone")
    shifted_b = b + F.greatest(x - 1, F.lit(0))
    scored_histories = history_counts.withColumn(
        "d", F.when(x > 0, model.log_odds_gone())
    ).withColumn("gone", F.zeroifnull(1 / (1 + F.exp(-d))))

    # Derivatives of the first two terms and of d with respect to r, alpha, a and b. Omitted entries are zero.
    base_grad = [F.log(alpha / tenure), r / alpha - (r + x) / tenure, 0, 0]
    base_hess = {
        (0, 1): 1 / alpha - 1 / tenure,
        (1, 1): (r + x) / tenure**2 - r / alpha**2,
    }
    d_grad = [
        model.log_silence(),
        (r + x) * (1 / tenure - 1 / span),
        1 / a,
        -1 / shifted_b,
    ]
    d_hess = {
        (0, 1): 1 / tenure - 1 / span,
        (1, 1): (r + x) * (span**-2 - tenure**-2),
        (2, 2): -(a**-2),
        (3, 3): shifted_b**-2,
    }

    softplus = F.zeroifnull(F.greatest(d, F.lit(0.0)) + F.log1p(F.exp(-F.abs(d))))
    hessian_indices = list(combinations_with_replacement(range(4), 2))
    terms = [
        r * base_grad[0] - x * F.log(tenure) + softplus,
        *(base_grad[i] + p_churned * d_grad[i] for i in range(4)),
        *(
            base_hess.get((i, j), 0)
            + p_churned
            * (d_hess.get((i, j), 0) + (1 - p_churned) * d_grad[i] * d_grad[j])
            for i, j in hessian_indices
        ),
    ]
    sums = scored_histories.agg(
        *(F.sum(term * F.col("users")) for term in terms)
    ).first()

    hessian = np.zeros((4, 4))
    for (i, j), total in zip(hessian_indices, sums[5:], strict=True):
        hessian[i, j] = hessian[j, i] = total
    return sums[0], np.array(sums[1:5]), hessian


def _maximize(
    objective: Callable[[np.ndarray], Expansion],
    params: np.ndarray,
    tolerance: float = 1e-6,
    max_steps: int = 200,
) -> np.ndarray:
    """Maximize ``objective`` over positive parameters using Newton's method in log space with backtracking."""
    value, gradient, hessian = objective(params)
    trust_radius = 1.0
    for _ in range(max_steps):
        log_space_grad = gradient * params
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian * np.outer(params, params) + np.diag(log_space_grad)
        )
        # Absolute eigenvalues give an ascent direction even where the objective is not concave.
        step = eigenvectors @ (
            eigenvectors.T @ log_space_grad / np.maximum(np.abs(eigenvalues), 1e-9)
        )
        if log_space_grad @ step < tolerance or trust_radius < tolerance:
            return params
        step_size = min(np.abs(step).max(), trust_radius)
        candidate = params * np.exp(step * step_size / np.abs(step).max())
        expansion = objective(candidate)
        if expansion[0] > value:
            params, (value, gradient, hessian), trust_radius = (
                candidate,
                expansion,
                min(2 * trust_radius, 2.0),
            )
        else:
            trust_radius = step_size / 4
    raise ArithmeticError(f"the fit did not settle in {max_steps} steps")
