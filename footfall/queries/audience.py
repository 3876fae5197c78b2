"""Scores, segments and audience reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audience, navigation, segments, similarity
from footfall.operators.drift import metric_drift
from footfall.operators.enrich import filter_identified, typed_views
from footfall.queries.inputs import compute_four_year_metrics
from footfall.queries.presets import (
    HALF_YEAR_DAYS,
    LONG_WINDOWS,
    MAIN_TYPES,
    NEW_YEAR,
    REPORT_DATE,
    build_rf_request,
)
from footfall.queries.sql_parts import (
    ANY_TYPE_FILTER,
    typed_views_sql,
    long_metrics_sql,
    snapshots_sql,
)
from footfall.sources.tables import read_log, read_table


def rf_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency and frequency quintile scores (1 to 5) within each page type."""
    return segments.compute_rf_scores(
        compute_four_year_metrics(spark, data_dir), window=1460
    )


RF_QUINTILE_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (peers ORDER BY dur DESC) - 1) // count(*) OVER peers)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (peers ORDER BY fre_1460) - 1) // count(*) OVER peers)::INTEGER AS f_score
FROM {long_metrics_sql(typed_views_sql("2019-10-12"), 1460)}
WHERE user_id IS NOT NULL
WINDOW peers AS (PARTITION BY webpage_type)
"""


def rf_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between activity segments since the start of the year."""
    typed_df = filter_identified(typed_views(*read_log(spark, data_dir), MAIN_TYPES))
    return segments.count_segment_transitions(typed_df, NEW_YEAR, REPORT_DATE)


def _segments_as_of_sql(day: str) -> str:
    return f"""(
        SELECT user_id, webpage_type,
            CASE WHEN fre_365 = 0 THEN 'lapsed'
                 WHEN fre_365 < 5 THEN 'occasional'
                 ELSE 'regular' END AS segment
        FROM {long_metrics_sql(typed_views_sql(day), 365)} WHERE user_id IS NOT NULL
    )"""


RF_SEGMENT_TRANSITIONS_SQL = f"""
WITH moves AS (
    SELECT webpage_type, coalesce(a.segment, 'unseen') AS from_segment,
        coalesce(b.segment, 'unseen') AS to_segment, count(*) AS users
    FROM {_segments_as_of_sql("2019-01-01")} a FULL JOIN {_segments_as_of_sql("2019-10-12")} b USING (user_id, webpage_type)
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY webpage_type, from_segment) AS user_share FROM moves
"""


def return_rate_by_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute January-to-June return rates by start-of-year recency and frequency bucket."""
    typed_df = filter_identified(typed_views(*read_log(spark, data_dir), MAIN_TYPES))
    return segments.compute_return_rates(
        typed_df, NEW_YEAR, HALF_YEAR_DAYS, [1, 30, 90, 365, 730], [0, 1, 2, 5, 20]
    )


RETURN_RATE_BY_RF_SQL = f"""
WITH returned AS (
    SELECT DISTINCT user_id, webpage_type, true AS is_back FROM {typed_views_sql(None)}
    WHERE day BETWEEN DATE '2019-01-01' AND DATE '2019-06-30'
)
SELECT webpage_type,
    list_max([band FOR band IN [1, 30, 90, 365, 730] IF band <= dur]) AS dur_from,
    list_max([band FOR band IN [0, 1, 2, 5, 20] IF band <= fre_365]) AS fre_from,
    count(*) AS users, count(is_back) AS returned_users, count(is_back) / count(*) AS return_rate
FROM {long_metrics_sql(typed_views_sql("2019-01-01"), 365)} LEFT JOIN returned USING (user_id, webpage_type)
WHERE user_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def user_favourite_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's most viewed page type over the past year."""
    return segments.get_favourite_types(
        filter_identified(typed_views(*read_log(spark, data_dir))), REPORT_DATE, 365
    )


USER_FAVOURITE_TYPE_SQL = f"""
SELECT user_id, webpage_type, fre_365, dur, fre_365 / sum(fre_365) OVER (PARTITION BY user_id) AS view_share
FROM {long_metrics_sql(typed_views_sql("2019-10-12", ANY_TYPE_FILTER), 365)}
WHERE user_id IS NOT NULL AND fre_365 > 0
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fre_365 DESC, dur, webpage_type) = 1
"""


def lapsed_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 users by frequency per page type, among those inactive for at least a year."""
    return segments.find_lapsed_users(
        compute_four_year_metrics(spark, data_dir), window=1460, away_days=365, top=1000
    )


LAPSED_AUDIENCE_SQL = f"""
SELECT webpage_type,
    row_number() OVER (PARTITION BY webpage_type ORDER BY fre_1460 DESC, dur, user_id)::INTEGER AS user_rank,
    user_id, dur, fre_1460
FROM {long_metrics_sql(typed_views_sql("2019-10-12"), 1460)}
WHERE user_id IS NOT NULL AND dur >= 365 AND fre_1460 >= 1
QUALIFY user_rank <= 1000
"""


def page_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and rank within page type for each page, including pages with no views."""
    return audience.page_metrics(*read_log(spark, data_dir), REPORT_DATE, window=365)


PAGE_RECENCY_FREQUENCY_SQL = """
WITH pages AS (
    SELECT DISTINCT * FROM page_lookup WHERE web_pageid IS NOT NULL AND webpage_type IS NOT NULL
), aged AS (
    SELECT *, DATE '2019-10-12' - event_date::DATE AS age FROM page_views WHERE event_date < DATE '2019-10-12'
), measured AS (
    SELECT web_pageid, webpage_type, min(age) AS dur, count(*) FILTER (age < 365) AS fre_365,
        count(DISTINCT user_id) FILTER (age < 365) AS users_365
    FROM pages LEFT JOIN aged USING (web_pageid) GROUP BY web_pageid, webpage_type
)
SELECT *, rank() OVER (PARTITION BY webpage_type ORDER BY fre_365 DESC)::INTEGER AS type_rank FROM measured
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 7-, 30- and 365-day active users of news and movies for each day since 2016."""
    typed_df = typed_views(*read_log(spark, data_dir), MAIN_TYPES)
    return audience.rolling_audience(
        typed_df, MAIN_TYPES, dt.date(2016, 1, 1), REPORT_DATE, [7, 30, 365]
    )


ROLLING_ACTIVE_USERS_SQL = f"""
WITH calendar AS (
    SELECT unnest(['news', 'movies']) AS webpage_type, day::DATE AS reference_date
    FROM generate_series(DATE '2016-01-01', DATE '2019-10-12', INTERVAL 1 DAY) AS days(day)
), active AS (
    SELECT DISTINCT user_id, webpage_type, day FROM {typed_views_sql(None)}
), aged AS (
    SELECT *, day + age::INTEGER AS reference_date FROM (SELECT *, unnest(range(1, 365)) AS age FROM active)
)
SELECT webpage_type, reference_date, count(DISTINCT user_id) FILTER (age < 7) AS users_7,
    count(DISTINCT user_id) FILTER (age < 30) AS users_30, count(DISTINCT user_id) AS users_365
FROM calendar LEFT JOIN aged USING (webpage_type, reference_date)
GROUP BY webpage_type, reference_date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first view."""
    return audience.monthly_retention(
        read_table(spark, data_dir, "page_views"), REPORT_DATE
    )


COHORT_RETENTION_SQL = """
WITH dated AS (
    SELECT user_id, date_trunc('month', event_date)::DATE AS month FROM page_views
    WHERE user_id IS NOT NULL AND event_date < DATE '2019-10-12'
), members AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later,
    count(DISTINCT user_id) AS users, count(*) AS views, count(DISTINCT user_id) / cohort_size AS retention
FROM dated JOIN members USING (user_id)
GROUP BY cohort_month, months_later, cohort_size
"""


def return_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the gap between a user's active days per page type, to guide window sizing."""
    return audience.return_gaps(
        typed_views(*read_log(spark, data_dir), before=REPORT_DATE), [50, 90, 99]
    )


RETURN_GAP_PERCENTILES_SQL = f"""
WITH paced AS (
    SELECT webpage_type, day - lag(day) OVER (PARTITION BY user_id, webpage_type ORDER BY day) AS gap
    FROM {typed_views_sql("2019-10-12", ANY_TYPE_FILTER)} WHERE user_id IS NOT NULL
), gathered AS (
    SELECT webpage_type, count(*) AS gaps, avg(gap) AS mean_days, list(gap ORDER BY gap) AS days
    FROM paced WHERE gap > 0 GROUP BY webpage_type
)
SELECT webpage_type, gaps, mean_days, days[(gaps * 50 + 99) // 100] AS p50_days,
    days[(gaps * 90 + 99) // 100] AS p90_days, days[(gaps * 99 + 99) // 100] AS p99_days,
    days[gaps] AS max_days
FROM gathered
"""


def rf_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each metric's distribution across users since the start of the year."""
    return metric_drift(
        *read_log(spark, data_dir), build_rf_request(LONG_WINDOWS), since=NEW_YEAR
    )


RF_METRIC_DRIFT_SQL = f"""
WITH cells AS (
    SELECT *, reference_date = DATE '2019-01-01' AS is_old
    FROM ({snapshots_sql(["2019-01-01", "2019-10-12"], [365, 730, 1460, 2920])})
    UNPIVOT (value FOR column_name IN (COLUMNS('pageview_')))
), shares AS (
    SELECT *, sum(is_old::INTEGER) OVER up_to / nullif(sum(is_old::INTEGER) OVER whole, 0)
        - sum(1 - is_old::INTEGER) OVER up_to / nullif(sum(1 - is_old::INTEGER) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
), names AS (
    SELECT 'pageview_' || kind || '_' || measure AS column_name
    FROM unnest(['news', 'movies']) t(kind), unnest(['dur', 'fre_365', 'fre_730', 'fre_1460', 'fre_2920']) m(measure)
)
SELECT column_name, count(*) FILTER (is_old) AS old_users, count(*) FILTER (NOT is_old) AS new_users,
    avg(value) FILTER (is_old) AS old_mean, avg(value) FILTER (NOT is_old) AS new_mean, max(abs(gap)) AS distance
FROM names LEFT JOIN shares USING (column_name)
GROUP BY column_name
"""


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within visits, including site entries and exits."""
    return navigation.page_flows(read_table(spark, data_dir, "page_views"))


PAGE_FLOWS_SQL = """
WITH steps AS (
    SELECT user_id, web_pageid,
        if(event_date - lag(event_date) OVER path <= INTERVAL 30 MINUTE, lag(web_pageid) OVER path, NULL) AS origin,
        coalesce(lead(event_date) OVER path - event_date > INTERVAL 30 MINUTE, true) AS leaves
    FROM (SELECT DISTINCT * FROM page_views WHERE COLUMNS(*) IS NOT NULL)
    WINDOW path AS (PARTITION BY user_id ORDER BY event_date, web_pageid)
), all_moves AS (
    SELECT user_id, origin AS from_pageid, web_pageid AS to_pageid FROM steps
    UNION ALL
    SELECT user_id, web_pageid, NULL FROM steps WHERE leaves
)
SELECT from_pageid, to_pageid, count(*) AS moves, count(DISTINCT user_id) AS users,
    moves / sum(moves) OVER (PARTITION BY from_pageid) AS move_share
FROM all_moves
GROUP BY from_pageid, to_pageid
"""


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top 10 related pages by Jaccard similarity of their users."""
    return similarity.find_related_pages(
        read_table(spark, data_dir, "page_views"), top=10
    )


RELATED_PAGES_SQL = """
WITH readers AS (
    SELECT *, count(*) OVER (PARTITION BY web_pageid) AS audience
    FROM (SELECT DISTINCT user_id, web_pageid FROM page_views)
    WHERE user_id IS NOT NULL AND web_pageid IS NOT NULL
), pairs AS (
    SELECT a.web_pageid, b.web_pageid AS related_pageid, count(*) AS shared_users,
        count(*) / (min(a.audience) + min(b.audience) - count(*)) AS similarity
    FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.web_pageid <> b.web_pageid
    GROUP BY 1, 2
)
SELECT web_pageid,
    row_number() OVER (PARTITION BY web_pageid ORDER BY similarity DESC, related_pageid)::INTEGER AS related_rank,
    related_pageid, shared_users, similarity
FROM pairs
QUALIFY related_rank <= 10
"""
