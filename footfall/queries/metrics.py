"""Recency and frequency queries over typed tables, covering a range of requests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import date_literal
from footfall.functions.parsing import parse_feed_time
from footfall.operators import enrich, metrics
from footfall.operators.enrich import filter_identified, typed_views
from footfall.operators.history import daily_counts, point_in_time_metrics
from footfall.operators.lookup_edits import typed_views_as_of
from footfall.operators.metrics import metrics_from_log, sample_users
from footfall.operators.purchases import typed_purchases
from footfall.operators.visits import compute_visit_metrics
from footfall.queries.presets import (
    LONG_WINDOWS,
    MAIN_TYPES,
    NEW_YEAR,
    PAST_REPORT_DATE,
    REPORT_DATE,
    SHORT_WINDOWS,
    build_rf_request,
)
from footfall.queries.sql_parts import (
    ANY_TYPE_FILTER,
    DELIVERIES_SQL,
    MAIN_TYPES_FILTER,
    typed_views_sql,
    wide_metrics_sql,
)
from footfall.request import FREQUENCY, RECENCY, MetricRequest
from footfall.sources.tables import read_log, read_table, table_from_rows


def rf_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency and 1-, 2-, 4- and 8-year frequency for news and movies."""
    return metrics_from_log(*read_log(spark, data_dir), build_rf_request(LONG_WINDOWS))


RF_METRICS_SQL = wide_metrics_sql(typed_views_sql("2019-10-12"), [365, 730, 1460, 2920])


def rf_metrics_frequency_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute news frequency as of a past date. Users whose views all predate the windows get zeros."""
    request = MetricRequest(["news"], [FREQUENCY], SHORT_WINDOWS, PAST_REPORT_DATE)
    return metrics_from_log(*read_log(spark, data_dir), request)


RF_METRICS_FREQUENCY_ONLY_SQL = f"""
SELECT user_id,
    count(*) FILTER (age < 365) AS pageview_news_fre_365,
    count(*) FILTER (age < 730) AS pageview_news_fre_730
FROM {typed_views_sql("2017-10-12")}
WHERE webpage_type = 'news'
GROUP BY user_id
"""


def rf_metrics_recency_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency only: days since each user's latest news view, with no lookback limit."""
    request = MetricRequest(["news"], [RECENCY], SHORT_WINDOWS, NEW_YEAR)
    return metrics_from_log(*read_log(spark, data_dir), request)


RF_METRICS_RECENCY_ONLY_SQL = f"""
SELECT user_id, min(age) AS pageview_news_dur
FROM {typed_views_sql("2019-01-01")}
WHERE webpage_type = 'news'
GROUP BY user_id
"""


def rf_metrics_single_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and frequency for news only. Users with no news views are excluded."""
    return metrics_from_log(
        *read_log(spark, data_dir), build_rf_request(LONG_WINDOWS, page_types=["news"])
    )


RF_METRICS_SINGLE_TYPE_SQL = wide_metrics_sql(
    typed_views_sql("2019-10-12", "webpage_type = 'news'"),
    [365, 730, 1460, 2920],
    ["news"],
)

PORTAL_SECTIONS = (
    "news",
    "movies",
    "sport",
    "music",
    "travel",
    "finance",
    "games",
    "science",
    "weather",
)


def rf_metrics_many_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both metrics for the nine portal sections. Requests this wide are pivoted from long format."""
    request = build_rf_request(LONG_WINDOWS, page_types=PORTAL_SECTIONS)
    return metrics_from_log(*read_log(spark, data_dir), request)


RF_METRICS_MANY_TYPES_SQL = wide_metrics_sql(
    typed_views_sql("2019-10-12", f"webpage_type IN {PORTAL_SECTIONS}"),
    [365, 730, 1460, 2920],
    PORTAL_SECTIONS,
)


def rf_metrics_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics including views on or after the reference date. A recency of zero becomes null."""
    typed_df = typed_views(*read_log(spark, data_dir), MAIN_TYPES)
    return metrics.rf_metrics(typed_df, build_rf_request(SHORT_WINDOWS))


RF_METRICS_UNFILTERED_SQL = f"""
WITH aged AS (
    SELECT user_id, webpage_type, DATE '2019-10-12' - event_date::DATE AS age
    FROM page_views JOIN page_lookup USING (web_pageid)
    WHERE {MAIN_TYPES_FILTER}
)
{wide_metrics_sql("aged", [365, 730])}
"""


def rf_metrics_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over all feed deliveries, skipping rows with unparseable timestamp strings."""
    feed_df = read_table(spark, data_dir, "view_feed")
    lookup_df = read_table(spark, data_dir, "page_lookup")
    return metrics_from_log(
        feed_df, lookup_df, build_rf_request([7, 30, 365]), parse_feed_time
    )


RF_METRICS_TEXT_TIMES_SQL = wide_metrics_sql(
    typed_views_sql("2019-10-12", views=DELIVERIES_SQL), [7, 30, 365]
)


def rf_metrics_inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over product events, mapped to browse and convert stages by an inline lookup."""
    stages = [
        ("click", "browse"),
        ("view", "browse"),
        ("purchase", "convert"),
        ("signup", "convert"),
    ]
    lookup_df = table_from_rows(spark, stages, "web_pageid string, webpage_type string")
    views_df = read_table(spark, data_dir, "events").select(
        "user_id",
        F.col("ts").alias("event_date"),
        F.col("event_type").alias("web_pageid"),
    )
    request = build_rf_request([7, 14, 21], dt.date(2024, 1, 25), ["browse", "convert"])
    return metrics_from_log(views_df, lookup_df, request)


RF_METRICS_INLINE_LOOKUP_SQL = f"""
WITH aged AS (
    SELECT user_id, DATE '2024-01-25' - ts::DATE AS age,
        CASE WHEN event_type IN ('click', 'view') THEN 'browse' ELSE 'convert' END AS webpage_type
    FROM events
    WHERE event_type IN ('click', 'view', 'purchase', 'signup') AND ts < DATE '2024-01-25'
)
{wide_metrics_sql("aged", [7, 14, 21], ["browse", "convert"])}
"""


def rf_metrics_large_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency and frequency per product type, with a growing catalogue as the lookup."""
    line_items_df = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    orders_df = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderdate"
    )
    parts_df = read_table(spark, data_dir, "part").select("p_partkey", "p_type")
    request = build_rf_request(
        [365, 730, 1460], dt.date(2000, 1, 1), ["economy", "promo"]
    )
    purchases_df = typed_purchases(
        line_items_df.toDF("order_id", "product_id"),
        orders_df.toDF("order_id", "user_id", "event_date"),
        parts_df.toDF("product_id", "product_type"),
        {name.upper(): name for name in request.page_types},
        request.reference_date,
    )
    return metrics.rf_metrics(purchases_df, request)


RF_METRICS_LARGE_LOOKUP_SQL = f"""
WITH aged AS (
    SELECT o_custkey AS user_id, lower(p_type) AS webpage_type, DATE '2000-01-01' - o_orderdate::DATE AS age
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE p_type IN ('ECONOMY', 'PROMO') AND o_orderdate < DATE '2000-01-01'
)
{wide_metrics_sql("aged", [365, 730, 1460], ["economy", "promo"])}
"""


def rf_metrics_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics using each page's type as of the view time, based on the lookup edit history."""
    edits_df = read_table(spark, data_dir, "lookup_edits")
    typed_df = typed_views_as_of(
        *read_log(spark, data_dir), edits_df, MAIN_TYPES, REPORT_DATE
    )
    return metrics.rf_metrics(typed_df, build_rf_request(SHORT_WINDOWS))


RF_METRICS_TYPE_AS_OF_SQL = f"""
WITH deciding AS (
    SELECT * FROM lookup_edits
    QUALIFY row_number() OVER (PARTITION BY web_pageid, valid_from ORDER BY edit_id DESC) = 1
), matched AS (
    SELECT v.user_id, v.web_pageid, e.is_removal, e.webpage_type,
        DATE '2019-10-12' - v.event_date::DATE AS age
    FROM (SELECT * FROM page_views WHERE event_date < DATE '2019-10-12') v
    ASOF LEFT JOIN deciding e ON v.web_pageid = e.web_pageid AND v.event_date >= e.valid_from
), typed AS (
    SELECT user_id, age, webpage_type FROM matched WHERE NOT is_removal
    UNION ALL
    SELECT user_id, age, l.webpage_type
    FROM matched JOIN page_lookup l USING (web_pageid) WHERE is_removal IS NULL
), counted AS (
    SELECT * FROM typed WHERE {MAIN_TYPES_FILTER}
)
{wide_metrics_sql("counted", [365, 730])}
"""


def rf_metrics_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit-based recency and frequency, sessionizing views with a 30-minute inactivity timeout."""
    return compute_visit_metrics(
        *read_log(spark, data_dir), MAIN_TYPES, REPORT_DATE, SHORT_WINDOWS
    )


RF_METRICS_BY_VISIT_SQL = f"""
WITH paced AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS pause
    FROM page_views WHERE user_id IS NOT NULL AND event_date < DATE '2019-10-12'
), numbered AS (
    SELECT *,
        sum(if(pause > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_date) AS visit
    FROM paced
), aged AS (
    SELECT *, DATE '2019-10-12' - min(event_date::DATE) OVER (PARTITION BY user_id, visit) AS age
    FROM numbered
)
SELECT user_id, webpage_type, min(age) AS dur,
    count(DISTINCT visit) FILTER (age < 365) AS visits_365,
    count(DISTINCT visit) FILTER (age < 730) AS visits_730
FROM aged JOIN page_lookup USING (web_pageid)
WHERE {MAIN_TYPES_FILTER}
GROUP BY user_id, webpage_type
"""


def rf_metrics_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a request by computing exact metrics for a deterministic 10% sample of users."""
    views_df, lookup_df = read_log(spark, data_dir)
    return metrics_from_log(
        sample_users(views_df, 0.1), lookup_df, build_rf_request(SHORT_WINDOWS)
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics input: news and movies views before the reference date, enriched with page type."""
    return enrich.enrich_events(
        *read_log(spark, data_dir), build_rf_request(LONG_WINDOWS)
    )


ENRICH_EVENTS_SQL = f"SELECT user_id, day AS event_date, webpage_type FROM {typed_views_sql('2019-10-12')}"


def user_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-format metrics and the latest view date per user for every page type in the lookup."""
    typed_df = typed_views(*read_log(spark, data_dir), before=REPORT_DATE)
    long_df = metrics.user_type_metrics(typed_df, REPORT_DATE, LONG_WINDOWS)
    user_col, page_type_col, *metric_cols = long_df.columns
    last_date = F.date_sub(date_literal(REPORT_DATE), F.col(RECENCY).cast("int"))
    return long_df.select(
        user_col, page_type_col, last_date.alias("last_date"), *metric_cols
    )


USER_TYPE_METRICS_SQL = f"""
SELECT user_id, webpage_type, max(day) AS last_date, min(age) AS dur,
    count(*) FILTER (age < 365) AS fre_365, count(*) FILTER (age < 730) AS fre_730,
    count(*) FILTER (age < 1460) AS fre_1460, count(*) FILTER (age < 2920) AS fre_2920
FROM {typed_views_sql("2019-10-12", ANY_TYPE_FILTER)}
GROUP BY user_id, webpage_type
"""


def rf_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time metrics for each user's active days, avoiding leakage of future data."""
    typed_df = filter_identified(typed_views(*read_log(spark, data_dir), MAIN_TYPES))
    return point_in_time_metrics(daily_counts(typed_df), [30, 365])


RF_POINT_IN_TIME_SQL = f"""
WITH days AS (
    SELECT user_id, webpage_type, day, day - DATE '1970-01-01' AS day_no, count(*) AS views
    FROM {typed_views_sql(None)} WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, webpage_type, day AS event_date, views, day - lag(day) OVER timeline AS dur,
    coalesce(sum(views) OVER (timeline RANGE BETWEEN 29 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS fre_30,
    coalesce(sum(views) OVER (timeline RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS fre_365
FROM days
WINDOW timeline AS (PARTITION BY user_id, webpage_type ORDER BY day_no)
"""
