"""Queries over persisted event logs, rollups and metrics, and the jobs that maintain them."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.backfill import SnapshotHistory, month_starts
from footfall.jobs.erasure import UserData
from footfall.jobs.event_store import FeedStore, read_date_store, write_date_store
from footfall.jobs.refresh import DailyMetrics
from footfall.jobs.restate import LateViewRestatement, LookupEditRestatement
from footfall.jobs.retention import RetainedLog
from footfall.jobs.rollup_store import RollupStore
from footfall.jobs.user_store import UserStore, bucket_count
from footfall.operators.enrich import typed_views
from footfall.operators.history import metrics_at_dates, metrics_from_rollup
from footfall.operators.metrics import metrics_from_log
from footfall.queries.inputs import restore_event_files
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
    CSV_EVENTS_SQL,
    MESSAGES_SQL,
    typed_views_sql,
    long_metrics_sql,
    snapshots_sql,
    wide_metrics_sql,
)
from footfall.sources.csv import read_event_csv
from footfall.sources.feed import list_received_dates
from footfall.sources.tables import read_log, read_table, table_from_rows
from footfall.storage.workspace import working_folder, generate_temp_table_name

_EVE_OF_REPORT = REPORT_DATE - dt.timedelta(days=1)


def event_store_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event files into a date-partitioned store and return view, user and page counts per date."""
    path = working_folder(spark, "date-store")
    write_date_store(read_event_csv(spark, restore_event_files(spark, data_dir)), path)
    return (
        read_date_store(spark, path)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("web_pageid").alias("pages"),
        )
    )


EVENT_STORE_BY_DATE_SQL = f"""
SELECT event_date, count(*) AS views, count(DISTINCT user_id) AS users, count(DISTINCT web_pageid) AS pages
FROM {CSV_EVENTS_SQL}
GROUP BY event_date
"""


def rf_metrics_from_date_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the log by date, then compute metrics as of a past date, reading only earlier partitions."""
    views, lookup = read_log(spark, data_dir)
    path = working_folder(spark, "date-store")
    write_date_store(views, path)
    stored_views = read_date_store(spark, path, before=PAST_REPORT_DATE)
    return metrics_from_log(
        stored_views, lookup, build_rf_request(SHORT_WINDOWS, PAST_REPORT_DATE)
    )


RF_METRICS_FROM_DATE_STORE_SQL = wide_metrics_sql(
    typed_views_sql("2017-10-12"), [365, 730]
)


def event_store_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a date-partitioned store and return view, late view and load counts per date."""
    feed = read_table(spark, data_dir, "view_feed")
    store = FeedStore(spark, working_folder(spark, "feed-store"))
    for end_date in _get_catch_up_end_dates(feed):
        store.add_loads(feed, end_date)
    load_date = F.col("received_at").cast("date")
    return (
        store.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("views"),
            F.count_if(load_date > F.col("event_date")).alias("late_views"),
            F.count_distinct(load_date).alias("loads"),
        )
    )


EVENT_STORE_DAILY_LOAD_SQL = f"""
SELECT event_date::DATE AS event_date, count(*) AS views,
    count(*) FILTER (received_at::DATE > event_date::DATE) AS late_views,
    count(DISTINCT received_at::DATE) AS loads
FROM {MESSAGES_SQL}
GROUP BY 1
"""


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup of view counts per user, page type and day, and return it."""
    return _build_rollup_store(spark, data_dir).read()


def _rollup_sql(views: str) -> str:
    return f"""
    SELECT user_id, webpage_type, day AS event_date, count(*) AS views
    FROM {typed_views_sql(None, ANY_TYPE_FILTER, views)}
    GROUP BY ALL
    """


DAILY_ROLLUP_SQL = _rollup_sql("page_views")


def rf_metrics_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for three reference dates using only the stored rollup."""
    rollup = _build_rollup_store(spark, data_dir).read(before=REPORT_DATE)
    return metrics_at_dates(
        rollup,
        build_rf_request(LONG_WINDOWS),
        [PAST_REPORT_DATE, NEW_YEAR, REPORT_DATE],
    )


RF_METRICS_FROM_ROLLUP_SQL = snapshots_sql(
    ["2017-10-12", "2019-01-01", "2019-10-12"], [365, 730, 1460, 2920]
)


def rf_metrics_from_user_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup bucketed by user, then compute metrics from it without a shuffle."""
    views, lookup = read_log(spark, data_dir)
    store = UserStore(
        spark, generate_temp_table_name("by_user"), working_folder(spark, "user-store")
    )
    store.rebuild(typed_views(views, lookup), bucket_count(views))
    return metrics_from_rollup(store.read(), build_rf_request(LONG_WINDOWS))


RF_METRICS_FROM_USER_BUCKETS_SQL = wide_metrics_sql(
    typed_views_sql("2019-10-12"), [365, 730, 1460, 2920]
)


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored rollup of the log and return the updated table."""
    store = _build_rollup_store(spark, data_dir, period="day")
    feed = read_table(spark, data_dir, "view_feed")
    lookup = read_table(spark, data_dir, "page_lookup")
    for end_date in _get_catch_up_end_dates(feed):
        store.merge_feed(feed, lookup, end_date)
    return store.read()


def _union_log_and_feed_sql(received_filter: str = "true") -> str:
    return f"""(
        SELECT user_id, event_date, web_pageid FROM page_views
        UNION ALL
        SELECT user_id, event_date, web_pageid FROM {MESSAGES_SQL} WHERE {received_filter}
    )"""


DAILY_ROLLUP_MERGE_SQL = _rollup_sql(_union_log_and_feed_sql())


def rf_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one day's metrics, refresh them for the next day, and return each row with its change type."""
    views, lookup = read_log(spark, data_dir)
    request = build_rf_request(SHORT_WINDOWS, _EVE_OF_REPORT)
    table = DailyMetrics(spark, working_folder(spark, "daily-metrics"), request)
    table.initialize(views, lookup)
    table.refresh(views, lookup, REPORT_DATE)
    return table.read()


RF_DAILY_REFRESH_SQL = f"""
WITH old AS (
    SELECT user_id, [*COLUMNS('_fre_')] AS counts
    FROM ({wide_metrics_sql(typed_views_sql("2019-10-11"), [365, 730])})
), new AS (
    SELECT *, [*COLUMNS('_fre_')] AS counts FROM ({wide_metrics_sql(typed_views_sql("2019-10-12"), [365, 730])})
)
SELECT new.* EXCLUDE (counts), CASE
    WHEN old.counts IS NULL THEN 'new'
    WHEN old.counts <> new.counts THEN 'recounted'
    ELSE 'same_counts' END AS change
FROM new LEFT JOIN old ON new.user_id IS NOT DISTINCT FROM old.user_id
"""

_MONTH_STARTS = month_starts(dt.date(2018, 11, 1), REPORT_DATE)


def rf_backfill_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of monthly snapshots and return them all."""
    history = SnapshotHistory(
        spark, working_folder(spark, "snapshots"), build_rf_request([30, 365])
    )
    history.backfill(*read_log(spark, data_dir), _MONTH_STARTS)
    return history.read()


RF_BACKFILL_MONTHLY_SQL = snapshots_sql(
    [day.isoformat() for day in _MONTH_STARTS], [30, 365]
)


def rf_restate_late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics on their reference date, restate them for late-arriving views, and return the corrections."""
    views, lookup = read_log(spark, data_dir)
    feed = read_table(spark, data_dir, "view_feed")
    restatement = LateViewRestatement(
        spark, working_folder(spark, "late-views"), MAIN_TYPES, REPORT_DATE, [365]
    )
    restatement.publish(views, feed, lookup, through=_EVE_OF_REPORT)
    restatement.restate(
        feed, lookup, through=max(list_received_dates(feed), default=_EVE_OF_REPORT)
    )
    return restatement.corrections()


def _metrics_diff_sql(old_views: str, new_views: str) -> str:
    return f"""
    SELECT coalesce(old.user_id, new.user_id) AS user_id,
        coalesce(old.webpage_type, new.webpage_type) AS webpage_type,
        old.dur AS old_dur, new.dur AS new_dur,
        coalesce(old.fre_365, 0) AS old_fre_365, coalesce(new.fre_365, 0) AS new_fre_365
    FROM {long_metrics_sql(old_views, 365)} old FULL JOIN {long_metrics_sql(new_views, 365)} new
        ON old.user_id IS NOT DISTINCT FROM new.user_id AND old.webpage_type = new.webpage_type
    WHERE old_dur IS DISTINCT FROM new_dur OR old_fre_365 <> new_fre_365
    """


RF_RESTATE_LATE_VIEWS_SQL = _metrics_diff_sql(
    typed_views_sql(
        "2019-10-12", views=_union_log_and_feed_sql("received_at < DATE '2019-10-12'")
    ),
    typed_views_sql("2019-10-12", views=_union_log_and_feed_sql()),
)


def rf_restate_lookup_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics, merge the pending edits into the lookup table, and return the corrections."""
    views, lookup = read_log(spark, data_dir)
    path = working_folder(spark, "lookup-edits")
    restatement = LookupEditRestatement(spark, path, MAIN_TYPES, REPORT_DATE, [365])
    restatement.publish(views, lookup)
    restatement.restate(views, read_table(spark, data_dir, "lookup_edits"))
    return restatement.corrections()


_EDITED_LOOKUP = """(
    SELECT * FROM page_lookup ANTI JOIN lookup_edits USING (web_pageid)
    UNION ALL
    SELECT web_pageid, webpage_type FROM lookup_edits
    QUALIFY row_number() OVER (PARTITION BY web_pageid ORDER BY valid_from DESC, edit_id DESC) = 1
        AND NOT is_removal
)"""

RF_RESTATE_LOOKUP_EDITS_SQL = _metrics_diff_sql(
    typed_views_sql("2019-10-12"), typed_views_sql("2019-10-12", lookup=_EDITED_LOOKUP)
)


def rf_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, rollup and metrics, apply erasure requests, and summarize the remaining data per user."""
    stores = UserData(
        spark, working_folder(spark, "user-data"), build_rf_request([365])
    )
    stores.build(*read_log(spark, data_dir))
    requests = read_table(spark, data_dir, "erasure_requests")
    end_dates = _get_catch_up_end_dates(
        requests.select(F.col("requested_at").alias("received_at"))
    )
    stores.erase(requests, end_dates)
    return stores.holdings()


RF_ERASE_USERS_SQL = f"""
WITH log AS (
    SELECT user_id, count(*) AS log_views FROM page_views ANTI JOIN erasure_requests USING (user_id) GROUP BY 1
), rollup AS (
    SELECT user_id, count(*) AS days, sum(views)::BIGINT AS views FROM ({DAILY_ROLLUP_SQL}) GROUP BY 1
), metrics AS ({wide_metrics_sql(typed_views_sql("2019-10-12"), [365])})
SELECT log.*, coalesce(days, 0) AS rollup_rows, coalesce(views, 0) AS rollup_views, metrics.* EXCLUDE (user_id)
FROM log LEFT JOIN rollup ON log.user_id IS NOT DISTINCT FROM rollup.user_id
    LEFT JOIN metrics ON log.user_id IS NOT DISTINCT FROM metrics.user_id
"""


def event_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two-year retention to raw views in two runs, then compute metrics from the retained data."""
    views, lookup = read_log(spark, data_dir)
    store = RetainedLog(spark, working_folder(spark, "retained-log"))
    store.build(views)
    for run_date in (NEW_YEAR, REPORT_DATE):
        store.expire(run_date, keep_days=max(SHORT_WINDOWS))
    return store.metrics(lookup, REPORT_DATE, SHORT_WINDOWS)


EVENT_STORE_RETENTION_SQL = f"""
SELECT user_id, webpage_type, min(age) AS dur, count(*) FILTER (age < 365) AS fre_365,
    count(*) FILTER (age < 730) AS fre_730, count(*) FILTER (age >= 730) AS expired_views
FROM {typed_views_sql("2019-10-12", ANY_TYPE_FILTER)}
GROUP BY ALL
"""


def event_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as separate files per load, compact them, and return row and file counts per date."""
    feed = read_table(spark, data_dir, "view_feed")
    store = FeedStore(spark, working_folder(spark, "feed-store"))
    for end_date in list_received_dates(feed)[-1:]:
        store.add_loads(feed, end_date, files_per_load=True)
    files_before = store.table.files_on_disk()
    store.compact(rows_per_file=1_000_000)
    store.table.purge(retention=dt.timedelta())
    files_after = store.table.files_on_disk()

    rows = [
        (dt.date.fromisoformat(day), files_before[day], files_after[day])
        for day in files_after
    ]
    file_counts = table_from_rows(
        spark, rows, "event_date date, files_before bigint, files_after bigint"
    )
    return (
        store.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("web_pageid").alias("pages"),
            F.count_distinct(F.col("received_at").cast("date")).alias("loads"),
        )
        .join(file_counts, "event_date")
    )


EVENT_STORE_COMPACTION_SQL = f"""
SELECT event_date::DATE AS event_date, count(*) AS views, count(DISTINCT user_id) AS users,
    count(DISTINCT web_pageid) AS pages, count(DISTINCT received_at::DATE) AS loads,
    loads AS files_before, ceil(views / 1e6)::BIGINT AS files_after
FROM {MESSAGES_SQL}
GROUP BY 1
"""


def _build_rollup_store(
    spark: SparkSession, data_dir: str, period: str = "month"
) -> RollupStore:
    store = RollupStore(spark, working_folder(spark, "rollup"), period)
    store.rebuild(typed_views(*read_log(spark, data_dir)))
    return store


def _get_catch_up_end_dates(feed: DataFrame) -> list[dt.date]:
    """Return the end dates of two incremental loads that cover the feed: its older half, then the rest."""
    dates = list_received_dates(feed)
    return [dates[(len(dates) - 1) // 2], dates[-1]] if dates else []
