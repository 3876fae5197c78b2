import pytest
from pyspark.sql import functions as F

from footfall import (
    MetricRequest,
    enrich_events,
    metrics_from_log,
    rf_metrics,
    typed_views,
    user_type_metrics,
)
from footfall.operators.history import daily_counts, metrics_at_dates
from footfall.operators.metrics import sample_users, pivot_to_wide
from footfall.queries.metrics import rf_metrics_user_sample
from footfall.sources.tables import read_log, table_from_rows
from tests.support import TODAY, to_multiset, days_ago, table

REQUEST = MetricRequest(["a", "b.`x y", "never"], ["fre", "dur"], [30], TODAY)
EMPTY_METRICS = (None, 0)


@pytest.fixture(scope="module")
def log(spark):
    views = [
        (1, days_ago(29, "00:00"), 1),
        (2, days_ago(30, "23:59"), 1),
        (3, days_ago(31), 1),
        (4, days_ago(0, "00:00"), 1),
        (5, days_ago(-1), 1),
        (6, days_ago(1, "23:59"), 1),
        *[(7, days_ago(5), 1)] * 3,
        (8, days_ago(5), 99),
        (9, days_ago(5), 2),
        (None, days_ago(5), 1),
        (10, None, 1),
        (11, days_ago(5), None),
        (12, days_ago(5), 3),
    ]
    lookup = [(1, "a"), (2, "b.`x y"), (2, "b.`x y"), (3, "A"), (3, "a "), (None, "a")]
    return table(spark, "page_views", views), table(spark, "page_lookup", lookup)


EXPECTED_ROWS = [
    (1, 29, 1, *EMPTY_METRICS, *EMPTY_METRICS),
    (2, 30, 0, *EMPTY_METRICS, *EMPTY_METRICS),
    (3, 31, 0, *EMPTY_METRICS, *EMPTY_METRICS),
    (6, 1, 1, *EMPTY_METRICS, *EMPTY_METRICS),
    (7, 5, 3, *EMPTY_METRICS, *EMPTY_METRICS),
    (9, *EMPTY_METRICS, 5, 2, *EMPTY_METRICS),
    (None, 5, 1, *EMPTY_METRICS, *EMPTY_METRICS),
]


def test_metrics_at_window_boundaries(log):
    result = metrics_from_log(*log, REQUEST)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert to_multiset(result) == to_multiset(EXPECTED_ROWS)


def test_rf_metrics_does_not_filter_input(log):
    extra_rows = [
        (4, None, 1, *EMPTY_METRICS, *EMPTY_METRICS),
        (5, -1, 1, *EMPTY_METRICS, *EMPTY_METRICS),
        (10, *EMPTY_METRICS, *EMPTY_METRICS, *EMPTY_METRICS),
    ]
    assert to_multiset(
        rf_metrics(typed_views(*log, REQUEST.page_types), REQUEST)
    ) == to_multiset(EXPECTED_ROWS + extra_rows)


def test_wide_format_implementations_return_same_rows(log):
    events = enrich_events(*log, REQUEST)
    rollup = daily_counts(typed_views(*log))
    assert to_multiset(rf_metrics(events, REQUEST)) == to_multiset(EXPECTED_ROWS)
    assert to_multiset(
        pivot_to_wide(user_type_metrics(events, TODAY, [30]), REQUEST)
    ) == to_multiset(EXPECTED_ROWS)
    assert to_multiset(
        metrics_at_dates(rollup, REQUEST, [TODAY]).drop("reference_date")
    ) == to_multiset(EXPECTED_ROWS)


def test_supports_hundreds_of_metric_columns(log):
    page_types = ["a", *(f"other {i}" for i in range(40))]
    request = MetricRequest(page_types, ["fre", "dur"], [30, 6, 5], TODAY)
    rows = {row.user_id: row[1:] for row in metrics_from_log(*log, request).collect()}
    assert rows[7] == (5, 3, 3, 0, *(None, 0, 0, 0) * 40)


def test_accepts_uppercase_columns_int_ids_and_ltz_timestamps(spark):
    events = table_from_rows(
        spark, [(1, "2019-10-10 23:30", "a")], ["USER_ID", "EVENT_DATE", "WEBPAGE_TYPE"]
    )
    casts = {
        "USER_ID": F.col("USER_ID").cast("int"),
        "EVENT_DATE": F.to_timestamp("EVENT_DATE"),
    }
    events = events.withColumns(casts)
    result = rf_metrics(events, MetricRequest(["a"], ["dur", "fre"], [2, 3], TODAY))
    assert result.dtypes[0][1] == "int"
    assert to_multiset(result) == to_multiset([(1, 2, 0, 1)])


def test_frequency_is_monotonic_in_window_size_and_consistent_with_recency(
    spark, small_dir
):
    windows = [-1, 1, 7, 365, 2**31 - 1]
    request = MetricRequest(["news"], ["dur", "fre"], windows, TODAY)
    log = read_log(spark, small_dir)
    rows = metrics_from_log(*log, request).collect()
    for _, recency, *counts in rows:
        assert counts == sorted(counts)
        assert [count > 0 for count in counts] == [
            recency < window for window in windows
        ]
    assert sum(row[-1] for row in rows) == enrich_events(*log, request).count()


def test_user_sample_is_deterministic_ten_percent_subset(spark, medium_dir):
    views, lookup = read_log(spark, medium_dir)
    request = MetricRequest(["news", "movies"], ["dur", "fre"], [365, 730], TODAY)
    population = to_multiset(
        metrics_from_log(views, lookup, request).filter("user_id IS NOT NULL")
    )
    sample = to_multiset(rf_metrics_user_sample(spark, medium_dir))
    assert sample <= population
    assert abs(len(sample) - len(population) / 10) <= 1.5 * len(population) ** 0.5
    assert (
        to_multiset(
            metrics_from_log(sample_users(views.repartition(3), 0.1), lookup, request)
        )
        == sample
    )
