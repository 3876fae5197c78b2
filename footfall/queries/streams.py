"""Queries that run each streaming job over a replayed table until all input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.sizing import estimate_task_count
from footfall.queries.inputs import restore_event_files
from footfall.queries.presets import LONG_WINDOWS, MAIN_TYPES, build_rf_request
from footfall.queries.sql_parts import (
    ANY_TYPE_FILTER,
    CSV_EVENTS_SQL,
    DELIVERIES_SQL,
    ON_TIME_MESSAGES_SQL,
    typed_views_sql,
    wide_metrics_sql,
)
from footfall.sources.csv import stream_event_csv
from footfall.sources.tables import read_log, read_table
from footfall.storage.workspace import working_folder
from footfall.streaming.alerts import LapseAlerts
from footfall.streaming.health import FeedHealth
from footfall.streaming.ingest import CsvIngestion
from footfall.streaming.metrics import StreamingMetrics, StreamingRollup, SlidingMetrics
from footfall.streaming.replay import (
    estimate_batch_count,
    replay,
    create_unordered_stream,
)
from footfall.streaming.runner import StreamOptions, await_all
from footfall.streaming.visits import StreamingVisits


def stream_rf_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job as a stream over the log. The final table matches the batch result."""
    views, lookup = read_log(spark, data_dir)
    job = StreamingMetrics(
        spark, working_folder(spark, "live-metrics"), build_rf_request(LONG_WINDOWS)
    )
    stream = create_unordered_stream(
        views, working_folder(spark, "replay"), estimate_batch_count(views)
    )
    await_all(job.start(stream, lookup, _build_stream_options(views)))
    return job.read()


STREAM_RF_METRICS_SQL = wide_metrics_sql(
    typed_views_sql("2019-10-12"), [365, 730, 1460, 2920]
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files as they arrive and return a summary per file and event year."""
    input_dir = restore_event_files(spark, data_dir, by_file=True)
    events = stream_event_csv(
        spark, input_dir, spark.sparkContext.defaultParallelism, in_parts=True
    )
    job = CsvIngestion(spark, working_folder(spark, "csv-intake"))
    await_all(job.start(events, StreamOptions()))
    return job.summary()


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, year(event_date)::INTEGER AS event_year, count(*) AS views,
    count(event_date) FILTER (user_id IS NOT NULL AND web_pageid IS NOT NULL) AS complete_views,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM {CSV_EVENTS_SQL}
GROUP BY file_name, event_year
"""


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollup of the streaming feed, accepting views up to one day late."""
    feed = read_table(spark, data_dir, "view_feed")
    job = StreamingRollup(spark, working_folder(spark, "live-rollup"))
    _replay_feed(job.start, feed, read_table(spark, data_dir, "page_lookup"))
    return job.read()


STREAM_DAILY_ROLLUP_SQL = f"""
SELECT user_id, webpage_type, day AS event_date, count(*) AS views
FROM {typed_views_sql(None, ANY_TYPE_FILTER, ON_TIME_MESSAGES_SQL)}
GROUP BY ALL
"""


def stream_sliding_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and frequency from the streaming feed over a seven-day window that slides daily."""
    feed = read_table(spark, data_dir, "view_feed")
    job = SlidingMetrics(
        spark, working_folder(spark, "sliding-metrics"), MAIN_TYPES, window=7
    )
    _replay_feed(job.start, feed, read_table(spark, data_dir, "page_lookup"))
    return job.read()


STREAM_SLIDING_RF_SQL = f"""
WITH aged AS (
    SELECT user_id, webpage_type, day, unnest(range(1, 7)) AS age
    FROM {typed_views_sql(None, views=ON_TIME_MESSAGES_SQL)}
)
SELECT day + age::INTEGER AS reference_date, user_id, webpage_type, min(age) AS dur, count(*) AS fre_7
FROM aged
GROUP BY 1, 2, 3
"""


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the streaming feed into visits, including those still open when the feed ends."""
    feed = read_table(spark, data_dir, "view_feed")
    job = StreamingVisits(spark, working_folder(spark, "live-visits"))
    _replay_feed(job.start, feed)
    return job.read()


STREAM_VISITS_SQL = f"""
WITH paced AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS pause
    FROM {ON_TIME_MESSAGES_SQL} WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *,
        sum(if(pause > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_date) AS visit
    FROM paced
)
SELECT user_id, min(event_date) AS visit_start, max(event_date) AS visit_end, count(*) AS views,
    count(DISTINCT web_pageid) AS pages
FROM numbered
GROUP BY user_id, visit
"""


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a user's seven-day frequency drops to zero."""
    feed = read_table(spark, data_dir, "view_feed")
    job = LapseAlerts(spark, working_folder(spark, "lapse-alerts"), window=7)
    _replay_feed(job.start, feed)
    return job.read()


STREAM_LAPSE_ALERTS_SQL = f"""
WITH days AS (
    SELECT user_id, event_date::DATE AS day, count(*) AS views FROM {ON_TIME_MESSAGES_SQL}
    WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, day AS last_date, day + 7 AS alert_date, (sum(views) OVER timeline)::BIGINT AS views_so_far
FROM days
WINDOW timeline AS (PARTITION BY user_id ORDER BY day)
QUALIFY coalesce(lead(day) OVER timeline - day, 7) > 6 AND day + 7 < max(day) OVER ()
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed health: redelivered, unparseable, early and late messages, and unknown pages."""
    feed = read_table(spark, data_dir, "view_feed")
    job = FeedHealth(spark, working_folder(spark, "feed-health"))
    _replay_feed(job.start, feed, read_table(spark, data_dir, "page_lookup"))
    return job.read()


STREAM_FEED_HEALTH_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (event_date IS NULL) AS unreadable,
    count(DISTINCT message_id) FILTER (received_at < event_date) AS early,
    count(DISTINCT message_id) FILTER (received_at > event_date + INTERVAL 24 HOUR) AS late,
    count(DISTINCT message_id) FILTER (is_listed IS NULL) AS unknown_pages
FROM {DELIVERIES_SQL}
LEFT JOIN (SELECT DISTINCT web_pageid, true AS is_listed FROM page_lookup) USING (web_pageid)
GROUP BY hour_start
"""


def _replay_feed(
    start: Callable[..., list[StreamingQuery]],
    feed: DataFrame,
    *static_inputs: DataFrame,
) -> None:
    """Replay the feed through a streaming job in ``received_at`` order."""
    replay_dir = working_folder(feed.sparkSession, "replay")
    options = _build_stream_options(feed)
    replay(
        feed,
        "received_at",
        replay_dir,
        estimate_batch_count(feed),
        lambda source: start(source, *static_inputs, options),
    )


def _build_stream_options(table: DataFrame) -> StreamOptions:
    """Build stream options with the state partition count sized for one micro-batch of the input table."""
    return StreamOptions(
        partitions=estimate_task_count(table, 1 / estimate_batch_count(table))
    )
