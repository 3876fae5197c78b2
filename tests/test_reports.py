"""Check report queries on small inputs against manually calculated results."""

import datetime as dt
import random
from itertools import product

import pytest

from footfall.operators.similarity import find_related_pages
from footfall.plans import partitioning
from footfall.plans.settings import session_settings
from footfall.queries import audience, metrics, profiles
from footfall.sources.tables import SCHEMAS, read_table, table_from_rows
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    counted_work,
    days_ago,
    physical_plan,
    table,
)

NEWS, MOVIES, SPORT = 1, 2, 3
LOOKUP = [(NEWS, "news"), (MOVIES, "movies"), (SPORT, "sport")]
ORDER_SCHEMAS = {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_type string",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, views, lookup=LOOKUP, **extra_tables):
        for name, rows in {
            "page_views": views,
            "page_lookup": lookup,
            **extra_tables,
        }.items():
            rows = table_from_rows(spark, rows, (SCHEMAS | ORDER_SCHEMAS)[name])
            rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return to_multiset(query(spark, str(tmp_path)))

    return run_query


def make_views_at_ages(user, *ages, page=NEWS):
    return [(user, days_ago(age), page) for age in ages]


def make_views_at_times(user, *timestamps, page=NEWS):
    return [(user, parse_timestamp(timestamp), page) for timestamp in timestamps]


def test_tied_users_get_same_quintile_score(run):
    views = (
        make_views_at_ages(1, 1, 1459)
        + make_views_at_ages(2, 5)
        + make_views_at_ages(3, 5, 1460)
        + make_views_at_ages(4, 1460)
        + make_views_at_ages(None, 1)
    )
    assert run(audience.rf_quintile_scores, views) == to_multiset(
        [
            (1, "news", 1, 2, 4, 4),
            (2, "news", 5, 1, 2, 2),
            (3, "news", 5, 1, 2, 2),
            (4, "news", 1460, 0, 1, 1),
        ]
    )


def test_segment_thresholds_are_one_and_five_views_per_year(run):
    views = (
        make_views_at_ages(1, 365)
        + make_views_at_ages(2, 364)
        + make_views_at_ages(3, 1, 1, 1, 1, 1)
        + make_views_at_ages(4, 1, 1, 1, 1)
        + make_views_at_ages(None, 1)
    )
    transitions = [
        ("occasional", "lapsed"),
        ("occasional", "occasional"),
        ("unseen", "regular"),
        ("unseen", "occasional"),
    ]
    assert run(audience.rf_segment_transitions, views) == to_multiset(
        ("news", *transition, 1, 0.5) for transition in transitions
    )


def test_return_rate_includes_last_day_of_six_month_window(run):
    views = make_views_at_times(
        1, "2018-12-02", "2019-06-30 23:59"
    ) + make_views_at_times(2, "2018-12-02", "2019-07-01")
    views += (
        make_views_at_times(3, "2018-12-03", "2018-01-02", "2019-01-01")
        + make_views_at_times(4, "2018-01-01")
        + make_views_at_times(5, "2019-02-02")
    )
    assert run(audience.return_rate_by_rf, views) == to_multiset(
        [
            ("news", 30, 1, 2, 1, 0.5),
            ("news", 1, 2, 1, 1, 1.0),
            ("news", 365, 0, 1, 0, 0.0),
        ]
    )


def test_favourite_type_breaks_ties_by_recency_then_type_name(run):
    views = (
        make_views_at_ages(1, 9, 365)
        + make_views_at_ages(1, 8, page=SPORT)
        + make_views_at_ages(2, 364)
        + make_views_at_ages(2, 364, page=MOVIES)
        + make_views_at_ages(None, 1)
    )
    assert run(audience.user_favourite_type, views) == to_multiset(
        [(1, "sport", 1, 8, 0.5), (2, "movies", 1, 364, 0.5)]
    )


def test_user_is_lapsed_after_exactly_one_year(run):
    views = (
        make_views_at_ages(1, 364)
        + make_views_at_ages(2, 400)
        + make_views_at_ages(3, 365)
        + make_views_at_ages(4, 365)
        + make_views_at_ages(5, 500, 1459)
        + make_views_at_ages(6, 1460)
    )
    assert run(
        audience.lapsed_audience, views + make_views_at_ages(None, 400)
    ) == to_multiset(
        [
            ("news", 1, 5, 500, 2),
            ("news", 2, 3, 365, 1),
            ("news", 3, 4, 365, 1),
            ("news", 4, 2, 400, 1),
        ]
    )


def test_tied_pages_share_rank_and_unviewed_pages_are_included(run):
    views = make_views_at_ages(1, 3, 364, 365, page=1) + make_views_at_ages(
        None, 2, 2, 0, page=2
    )
    assert run(
        audience.page_recency_frequency, views, [(1, "a"), (1, "a"), (2, "a"), (3, "a")]
    ) == to_multiset(
        [(1, "a", 3, 2, 1, 1), (2, "a", 2, 2, 0, 1), (3, "a", None, 0, 0, 3)]
    )


def test_user_is_active_from_next_day_until_view_leaves_rolling_window(run):
    rows = run(
        audience.rolling_active_users,
        make_views_at_ages(1, 7, 7) + make_views_at_ages(None, 20),
    )
    assert len(rows) == 2 * 1381
    assert to_multiset(row for row in rows if row[-1]) == to_multiset(
        ("news", dt.date(2019, 10, day), int(day < 12), 1, 1) for day in range(6, 13)
    )


def test_cohorts_are_grouped_by_calendar_month(run):
    views = make_views_at_times(
        1, "2018-12-31 23:59", "2019-01-01", "2019-01-31"
    ) + make_views_at_times(2, "2018-12-01", "2019-10-12")
    cohort_month = dt.date(2018, 12, 1)
    assert run(
        audience.cohort_retention, views + make_views_at_ages(None, 1)
    ) == to_multiset([(cohort_month, 0, 2, 2, 1.0), (cohort_month, 1, 1, 2, 0.5)])


def test_return_gap_percentiles_use_nearest_rank(run):
    views = (
        make_views_at_ages(1, 1, 1, 2, 4)
        + make_views_at_ages(2, 0, 10, 13, 23)
        + make_views_at_ages(None, 1, 99)
    )
    assert run(audience.return_gap_percentiles, views) == to_multiset(
        [("news", 4, 4.0, 2, 10, 10, 10)]
    )


def test_drift_is_kolmogorov_smirnov_statistic(run):
    rows = {
        row[0]: row[1:]
        for row in run(
            audience.rf_metric_drift,
            make_views_at_times(1, "2018-12-31") + make_views_at_ages(None, 1, 1),
        )
    }
    assert len(rows) == 10
    assert rows["pageview_news_dur"] == (1, 2, 1.0, 143.0, 0.5)
    assert rows["pageview_news_fre_365"] == (1, 2, 1.0, 1.5, 0.5)
    assert rows["pageview_movies_dur"] == (0, 0, None, None, None)
    assert rows["pageview_movies_fre_730"] == (1, 2, 0.0, 0.0, 0.0)


def test_page_flow_continues_across_gap_of_exactly_thirty_minutes(run):
    views = make_views_at_times(
        1, "2019-01-01 23:45", "2019-01-01 23:45", "2019-01-02 00:46", page=1
    )
    views += make_views_at_times(
        1, "2019-01-01 23:45", "2019-01-02 00:15", page=2
    ) + make_views_at_ages(None, 1)
    assert run(audience.page_flows, views) == to_multiset(
        [
            (None, 1, 2, 1, 1.0),
            (1, 2, 1, 1, 0.5),
            (2, 2, 1, 1, 0.5),
            (2, None, 1, 1, 0.5),
            (1, None, 1, 1, 0.5),
        ]
    )


def test_related_pages_break_ties_by_page_id(run):
    views = [
        (user, None, page)
        for user, page in [*product([1, None], [1, 2, 3]), (2, 3), (2, 3), (3, 4)]
    ]
    rank_1_rows = [(1, 1, 2, 1, 1.0), (2, 1, 1, 1, 1.0), (3, 1, 1, 1, 0.5)]
    rank_2_rows = [(1, 2, 3, 1, 0.5), (2, 2, 3, 1, 0.5), (3, 2, 2, 1, 0.5)]
    assert run(audience.related_pages, views) == to_multiset(rank_1_rows + rank_2_rows)


def test_related_pages_are_independent_of_block_size(spark, awkward_dir):
    related = find_related_pages(
        read_table(spark, awkward_dir, "page_views"), top=10, block_pages=3
    )
    assert_matches_sql(related, awkward_dir, audience.RELATED_PAGES_SQL)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_related_pages_count_distinct_non_null_users(spark, broadcast_limit):
    min_long = -(2**63)
    user_pages = [
        (0, 1),
        (0, 1),
        (0, 2),
        (0, min_long),
        (0, None),
        (-1, 1),
        (-1, 2),
        (5, 2),
        (6, 2),
        (7, 9),
        (None, 1),
        (None, 9),
    ]
    views = table(
        spark, "page_views", [(user, None, page) for user, page in user_pages]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        related = to_multiset(find_related_pages(views, top=2, block_pages=1))
    rank_1_rows = [
        (min_long, 1, 1, 1, 0.5),
        (1, 1, min_long, 1, 0.5),
        (2, 1, 1, 2, 0.5),
    ]
    rank_2_rows = [
        (min_long, 2, 2, 1, 0.25),
        (1, 2, 2, 2, 0.5),
        (2, 2, min_long, 1, 0.25),
    ]
    assert related == to_multiset(rank_1_rows + rank_2_rows)


def test_related_pages_shuffle_only_ids_and_partition_by_user_once(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_BYTES", 16 << 10)
    rng = random.Random(1)
    views = [
        (user, None, page)
        for user in range(1000)
        for page in rng.sample(range(300), 10)
    ]
    related = find_related_pages(
        table(spark, "page_views", views), top=1, block_pages=64
    )
    assert physical_plan(related).count("Exchange hashpartitioning(user_id") == 1
    with counted_work(spark) as task_metrics:
        assert len(related.collect()) == 300
    assert task_metrics["bytes_shuffled"] < 90 * len(views)


def test_views_per_user_exclude_only_null_users(run):
    views = [
        (1, None, None),
        *make_views_at_ages(1, 1, 1),
        *make_views_at_ages(2, 1),
        *make_views_at_ages(None, 1),
    ]
    assert run(profiles.profile_events_per_user, views) == to_multiset(
        [(3, 1, 0.5, 0.75), (1, 1, 0.5, 0.25)]
    )


def test_null_dates_are_grouped_under_null_year(run):
    views = (
        make_views_at_times(1, "2018-12-31 23:59", "2019-01-01")
        + make_views_at_times(None, "2019-01-01 10:00")
        + [(2, None, 1)]
    )
    assert run(profiles.profile_events_per_year, views) == to_multiset(
        [(2018, 1, 1, 1, 0.25), (2019, 2, 1, 1, 0.5), (None, 1, 1, 0, 0.25)]
    )


def test_type_share_groups_null_and_empty_types_separately(run):
    views = [(1, None, 1), (None, None, 2), (1, None, 9)]
    lookup = [(1, "a"), (1, "a"), (2, ""), (2, None)]
    assert run(profiles.profile_type_share, views, lookup) == to_multiset(
        [("a", 2, 1, 1, 0.5), ("", 1, 0, 1, 0.25), (None, 1, 0, 1, 0.25)]
    )


def test_type_mix_counts_distinct_types_per_user(run):
    views = (
        make_views_at_ages(1, 1, 2)
        + make_views_at_ages(2, 1)
        + [(2, None, SPORT), (None, None, MOVIES)]
    )
    assert run(profiles.profile_type_mix, views) == to_multiset(
        [("news", 1, 1, 0.5), ("news", 2, 1, 0.5), ("sport", 2, 1, 1.0)]
    )


def test_duplicate_rows_require_matching_timestamps(run):
    views = (
        make_views_at_ages(1, 1, 1, 1)
        + [(None, None, None)] * 3
        + [(1, days_ago(1, "12:01"), NEWS)]
    )
    assert run(profiles.profile_repeated_rows, views) == to_multiset(
        [(3, 2, 1, 4), (1, 1, 1, 0)]
    )


def test_heavy_users_get_consecutive_ranks_and_share_of_total_views(run):
    views = (
        make_views_at_ages(None, 1, 1, 1, 1)
        + make_views_at_ages(7, 1, 2)
        + [(5, None, None)] * 2
    )
    assert run(profiles.heavy_users, views) == to_multiset(
        [(5, 1, 2, 0.25, 0, 0), (7, 2, 2, 0.25, 2, 1)]
    )


def test_view_gets_first_matching_drop_reason(run):
    views = [(None, None, None), (1, days_ago(0, "00:00"), None)]
    views += [
        (1, days_ago(1, "23:59"), page) for page in (None, 9, SPORT, MOVIES, NEWS)
    ]
    dropped = [
        (reason, 1, 0, 0)
        for reason in ("too_recent", "null_page", "unknown_page", "other_type")
    ]
    assert run(
        profiles.dropped_view_reasons, views, [*LOOKUP, (MOVIES, "news")]
    ) == to_multiset(
        [("null_date", 1, 1, 0), *dropped, ("multiplied", 1, 0, 2), ("kept", 1, 0, 1)]
    )


def test_lookup_audit_reports_first_matching_issue_per_page(run):
    lookup = [
        (1, "news"),
        (2, "a"),
        (2, None),
        (3, " "),
        (3, " "),
        (4, " "),
        (5, " News"),
        (6, "Sport"),
    ]
    views = [(1, None, 9), (1, None, 9), (None, None, 2), (1, None, 1)]
    unviewed_pages = [(3, "repeated", 0, 0), (4, "untyped", 0, 0), (5, "variant", 0, 0)]
    assert run(profiles.lookup_audit, views, lookup) == to_multiset(
        [(9, "unknown", 2, 1), (2, "conflicting", 1, 0), *unviewed_pages]
    )


def test_as_of_join_uses_latest_tied_edit_with_inclusive_start_time(run):
    edits = [
        (2, NEWS, "movies", days_ago(365), False),
        (1, NEWS, "sport", days_ago(365), False),
    ]
    edits += [(3, NEWS, "news", days_ago(2), True)]
    views = [
        (None, days_ago(365, "11:59"), NEWS),
        *make_views_at_ages(None, 365, 364, 2),
    ]
    assert run(metrics.rf_metrics_type_as_of, views, lookup_edits=edits) == to_multiset(
        [(None, 365, 0, 1, 364, 1, 2)]
    )


def test_session_continues_across_midnight_and_gap_of_exactly_thirty_minutes(run):
    views = [
        (user, days_ago(365, "23:50"), None) for user in (1, 2)
    ] + make_views_at_ages(None, 1)
    views += [(1, days_ago(364, "00:20"), NEWS), (2, days_ago(364, "00:21"), NEWS)]
    assert run(metrics.rf_metrics_by_visit, views) == to_multiset(
        [(1, "news", 365, 0, 1), (2, "news", 364, 1, 1)]
    )


def test_counts_every_line_item_with_requested_part_type(run):
    orders = [
        (1, None, parse_timestamp("1999-01-01")),
        (2, None, parse_timestamp("1999-01-02")),
        (3, 7, parse_timestamp("2000-01-01")),
    ]
    line_items = [(1, 1), (2, 1), (2, 1), (2, 2), (2, 9), (3, 1), (9, 1)]
    parts = [(1, "PROMO"), (2, "economy")]
    assert run(
        metrics.rf_metrics_large_lookup,
        [],
        orders=orders,
        lineitem=line_items,
        part=parts,
    ) == to_multiset([(None, None, 0, 0, 0, 364, 2, 3, 3)])


def test_point_in_time_metrics_use_only_prior_days_within_window(run):
    views = make_views_at_times(
        1, "2019-01-01", "2019-01-01", "2019-01-30", "2019-01-31"
    ) + make_views_at_ages(None, 1)
    daily_metrics = [(1, 2, None, 0, 0), (30, 1, 29, 2, 2), (31, 1, 1, 1, 3)]
    assert run(metrics.rf_point_in_time, views) == to_multiset(
        (1, "news", dt.date(2019, 1, day), *values) for day, *values in daily_metrics
    )
