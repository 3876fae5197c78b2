"""Data profiling and data quality queries for the event log and page lookup."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import profiles
from footfall.operators.quality import audit_lookup, view_outcomes
from footfall.plans.partitioning import compute_partition_balance
from footfall.queries.presets import LONG_WINDOWS, MAIN_TYPES, build_rf_request
from footfall.queries.sql_parts import MAIN_TYPES_FILTER
from footfall.request import DEFAULT_PARTITIONS
from footfall.sources.tables import read_log, read_table


def profile_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of views per user, including the share of users with a single view."""
    return profiles.events_per_user(read_table(spark, data_dir, "page_views"))


PROFILE_EVENTS_PER_USER_SQL = """
WITH per_user AS (SELECT count(*) AS views FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT views AS views_per_user, count(*) AS users,
    count(*) / (SELECT count(*) FROM per_user) AS user_share,
    sum(views) / (SELECT sum(views) FROM per_user) AS view_share
FROM per_user
GROUP BY views
"""


def profile_events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and users per calendar year, which also exposes timestamps from misconfigured clocks."""
    return profiles.events_per_year(read_table(spark, data_dir, "page_views"))


PROFILE_EVENTS_PER_YEAR_SQL = """
SELECT year(event_date)::INTEGER AS event_year, count(*) AS views, count(DISTINCT user_id) AS users,
    count(DISTINCT event_date::DATE) AS active_days,
    count(*) / (SELECT count(*) FROM page_views) AS view_share
FROM page_views
GROUP BY event_year
"""


def profile_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page type's share of views."""
    return profiles.type_share(*read_log(spark, data_dir))


PROFILE_TYPE_SHARE_SQL = """
SELECT webpage_type, count(*) AS views, count(DISTINCT user_id) AS users, count(DISTINCT web_pageid) AS pages,
    count(*) / sum(count(*)) OVER () AS view_share
FROM page_views JOIN page_lookup USING (web_pageid)
GROUP BY webpage_type
"""


def profile_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page type's users by the number of distinct page types they viewed."""
    return profiles.type_mix(*read_log(spark, data_dir))


PROFILE_TYPE_MIX_SQL = """
WITH touched AS (
    SELECT DISTINCT user_id, webpage_type FROM page_views JOIN page_lookup USING (web_pageid)
    WHERE webpage_type IS NOT NULL
), breadth AS (
    SELECT user_id, count(*) AS types_per_user FROM touched GROUP BY user_id
)
SELECT webpage_type, types_per_user, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY webpage_type) AS user_share
FROM touched JOIN breadth USING (user_id)
GROUP BY webpage_type, types_per_user
"""


def profile_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate frequency, since each one counts as a view."""
    return profiles.repeated_rows(read_table(spark, data_dir, "page_views"))


PROFILE_REPEATED_ROWS_SQL = """
SELECT copies, count(*) AS distinct_rows, count(DISTINCT user_id) AS users,
    count(*) * (copies - 1) AS surplus_rows
FROM (SELECT user_id, count(*) AS copies FROM page_views GROUP BY user_id, event_date, web_pageid)
GROUP BY copies
"""


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by view count."""
    return profiles.heaviest_users(read_table(spark, data_dir, "page_views"), top=100)


HEAVY_USERS_SQL = """
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS user_rank, count(*) AS views,
    count(*) / (SELECT count(*) FROM page_views) AS view_share,
    count(DISTINCT event_date::DATE) AS active_days, count(DISTINCT web_pageid) AS pages
FROM page_views
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY user_rank <= 100
"""


def user_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew in users and views at the job's default partition count."""
    return compute_partition_balance(
        read_table(spark, data_dir, "page_views"), DEFAULT_PARTITIONS
    )


def dropped_view_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the metrics: count views kept, dropped or fanned out by the join, by reason."""
    return view_outcomes(*read_log(spark, data_dir), build_rf_request(LONG_WINDOWS))


DROPPED_VIEW_REASONS_SQL = f"""
WITH matched AS (
    SELECT *,
        (SELECT count(*) FROM page_lookup l WHERE l.web_pageid = v.web_pageid) AS listed,
        (SELECT count(*) FROM page_lookup l WHERE l.web_pageid = v.web_pageid AND {MAIN_TYPES_FILTER}) AS wanted
    FROM page_views v
), classified AS (
    SELECT *, CASE
        WHEN event_date IS NULL THEN 'null_date'
        WHEN event_date >= DATE '2019-10-12' THEN 'too_recent'
        WHEN web_pageid IS NULL THEN 'null_page'
        WHEN listed = 0 THEN 'unknown_page'
        WHEN wanted = 0 THEN 'other_type'
        WHEN wanted > 1 THEN 'multiplied'
        ELSE 'kept' END AS outcome
    FROM matched
)
SELECT outcome, count(*) AS views, count(*) - count(user_id) AS null_user_views,
    sum(CASE WHEN outcome IN ('kept', 'multiplied') THEN wanted ELSE 0 END)::BIGINT AS enriched_rows
FROM classified
GROUP BY outcome
"""


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with missing, duplicate or invalid lookup rows, and the traffic each one affects."""
    return audit_lookup(*read_log(spark, data_dir), MAIN_TYPES)


LOOKUP_AUDIT_SQL = f"""
WITH listed AS (
    SELECT web_pageid, count(*) AS listings, count(DISTINCT [webpage_type]) AS types,
        min(webpage_type) AS webpage_type
    FROM page_lookup GROUP BY web_pageid
), viewed AS (
    SELECT web_pageid, count(*) AS views, count(DISTINCT user_id) AS users FROM page_views GROUP BY web_pageid
)
SELECT web_pageid, CASE
        WHEN listings IS NULL THEN 'unknown'
        WHEN types > 1 THEN 'conflicting'
        WHEN listings > 1 THEN 'repeated'
        WHEN webpage_type IS NULL OR regexp_full_match(webpage_type, ' *') THEN 'untyped'
        WHEN regexp_full_match(webpage_type, ' *([nN][eE][wW][sS]|[mM][oO][vV][iI][eE][sS]) *')
            AND NOT {MAIN_TYPES_FILTER} THEN 'variant'
    END AS problem,
    coalesce(views, 0) AS views, coalesce(users, 0) AS users
FROM listed FULL JOIN viewed USING (web_pageid)
WHERE web_pageid IS NOT NULL AND problem IS NOT NULL
"""
