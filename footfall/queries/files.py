"""Queries for the CSV job: ingestion, validation, execution and export."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.ingest import ValidatedEvents
from footfall.jobs.metrics_job import read_result, run_job
from footfall.jobs.request_batch import run_requests
from footfall.jobs.tuning import (
    compare_layouts,
    compare_partitionings,
    write_amplified_log,
)
from footfall.operators.metrics import metrics_from_log
from footfall.operators.requests import validate_requests
from footfall.plans.partitioning import (
    materialize_in_small_tasks,
    use_small_shuffle_partitions,
)
from footfall.queries.inputs import restore_event_files, restore_lookup_file
from footfall.queries.presets import (
    LONG_WINDOWS,
    PAST_REPORT_DATE,
    SHORT_WINDOWS,
    build_rf_request,
)
from footfall.queries.sql_parts import (
    ANY_TYPE_FILTER,
    CSV_EVENTS_SQL,
    CSV_LOOKUP_SQL,
    typed_views_sql,
    wide_metrics_sql,
)
from footfall.request import JobOptions
from footfall.sinks.csv import merge_csv_parts, write_metrics_csv
from footfall.sources import csv
from footfall.sources.tables import read_log, read_table
from footfall.storage.workspace import working_folder


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event files as typed rows, keeping the parseable fields of malformed lines."""
    return csv.read_event_csv(spark, restore_event_files(spark, data_dir))


READ_EVENT_CSV_SQL = f"SELECT user_id, event_date, web_pageid FROM {CSV_EVENTS_SQL}"


def read_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup file as typed rows, including duplicate and conflicting entries."""
    return csv.read_lookup_csv(spark, restore_lookup_file(spark, data_dir))


READ_LOOKUP_CSV_SQL = f"SELECT * FROM {CSV_LOOKUP_SQL}"


def event_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event lines into valid and quarantine tables, and return the quarantined rows."""
    validated_events = ValidatedEvents(spark, working_folder(spark, "checked-events"))
    validated_events.replace(read_table(spark, data_dir, "fact_csv_lines"))
    return validated_events.quarantine()


EVENT_CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN len(fields) <> 3 THEN 'field_count'
         WHEN user_id IS NULL THEN 'bad_user'
         WHEN event_date IS NULL THEN 'bad_date'
         WHEN web_pageid IS NULL THEN 'bad_page' END AS reason
FROM {CSV_EVENTS_SQL}
WHERE reason IS NOT NULL
"""


def rf_job_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the command-line job end to end from string options, and read back its CSV output."""
    output_dir = f"{working_folder(spark, 'job')}/output"
    cli_args = "news, movies", "fre, dur", "365, 730, 1460, 2920", "12/10/2019"
    options = JobOptions.parse(*cli_args, output=output_dir)
    run_job(
        spark,
        restore_event_files(spark, data_dir),
        restore_lookup_file(spark, data_dir),
        options,
    )
    return read_result(spark, output_dir, options.request)


RF_JOB_CSV_SQL = wide_metrics_sql(
    typed_views_sql("2019-10-12", views=CSV_EVENTS_SQL, lookup=CSV_LOOKUP_SQL),
    [365, 730, 1460, 2920],
)


def rf_export_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metrics to a single CSV file, and return that file's lines."""
    output_dir = f"{working_folder(spark, 'export')}/output"
    request = build_rf_request(SHORT_WINDOWS, PAST_REPORT_DATE, ["news"])
    write_metrics_csv(metrics_from_log(*read_log(spark, data_dir), request), output_dir)
    merge_csv_parts(spark, output_dir, f"{output_dir}.csv")
    return csv.read_lines(spark, f"{output_dir}.csv")


RF_EXPORT_SINGLE_CSV_SQL = f"""
SELECT 'USER_ID,pageview_news_dur,pageview_news_fre_365,pageview_news_fre_730' AS line_text, true AS is_first
UNION ALL
SELECT concat(user_id, ',', min(age), ',', count(*) FILTER (age < 365), ',', count(*) FILTER (age < 730)),
    false
FROM {typed_views_sql("2017-10-12")}
WHERE webpage_type = 'news'
GROUP BY user_id
"""


def rf_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored request and derive its CSV header, without reading the event log."""
    return validate_requests(read_table(spark, data_dir, "metric_requests"))


_CHECKED_REQUESTS = r"""
listed AS (
    SELECT *,
        regexp_extract_all(page_type, '[^,\s]([^,]*[^,\s])?') AS types,
        regexp_extract_all(metric_type, '[^,\s]([^,]*[^,\s])?') AS metrics,
        [CASE WHEN regexp_full_match(w, '[+-]?\d+') THEN try_cast(w AS INTEGER) END
            FOR w IN regexp_extract_all(time_window, '[^,\s]([^,]*[^,\s])?')] AS windows,
        CASE WHEN regexp_full_match(date_ref, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_ref, '%d/%m/%Y')::DATE END AS reference_date,
        CASE WHEN n_partitions IS NULL THEN 16
            WHEN regexp_full_match(n_partitions, '\+?\d+') THEN try_cast(n_partitions AS INTEGER) END AS parts
    FROM metric_requests
), measured AS (
    SELECT *, flatten([
        [{'page_type': t, 'days': w, 'name': 'pageview_' || t || coalesce('_fre_' || w, '_dur')}
            FOR w IN if('dur' IN metrics, [NULL::INTEGER], []) || if('fre' IN metrics, windows, [])]
        FOR t IN types]) AS measures
    FROM listed
), checked AS (
    SELECT *, CASE
        WHEN page_type || metric_type || time_window || date_ref IS NULL THEN 'missing_option'
        WHEN list_count(windows) < len(windows) THEN 'bad_window'
        WHEN reference_date IS NULL THEN 'bad_date'
        WHEN coalesce(parts, 0) < 1 THEN 'bad_partitions'
        WHEN len(measures) = 0 THEN 'no_columns'
        WHEN list_unique([lower(m.name) FOR m IN measures]) < len(measures) THEN 'repeated_column'
        ELSE 'ok' END AS status
    FROM measured
)"""

RF_REQUEST_VALIDATION_SQL = f"""
WITH {_CHECKED_REQUESTS}
SELECT request_id, status, reference_date, parts AS n_partitions,
    coalesce(output_path, 'output') AS output_path,
    'USER_ID,' || array_to_string([m.name FOR m IN measures], ',') AS header
FROM checked WHERE status = 'ok'
UNION ALL
SELECT request_id, status, NULL, NULL, NULL, NULL FROM checked WHERE status <> 'ok'
"""


def rf_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid stored request's result to CSV, and return row counts and control totals per column."""
    requests_df = read_table(spark, data_dir, "metric_requests")
    return run_requests(
        requests_df, *read_log(spark, data_dir), working_folder(spark, "requests")
    )


RF_REQUEST_BATCH_SQL = f"""
WITH {_CHECKED_REQUESTS}, wanted AS (
    SELECT request_id, types, reference_date, unnest(measures) AS m,
        generate_subscripts(measures, 1)::INTEGER AS column_no
    FROM checked WHERE status = 'ok'
), cells AS (
    SELECT request_id, column_no, user_id, coalesce(
        min(reference_date - day) FILTER (webpage_type = m.page_type AND m.days IS NULL),
        count(*) FILTER (webpage_type = m.page_type AND reference_date - day < m.days)
    ) AS cell
    FROM wanted JOIN {typed_views_sql(None, ANY_TYPE_FILTER)}
        ON list_contains(types, webpage_type) AND day < reference_date
    GROUP BY request_id, column_no, user_id
)
SELECT request_id, column_no, m.name AS column_name, count(cell) AS result_rows,
    coalesce(sum(cell), 0)::BIGINT AS total
FROM wanted LEFT JOIN cells USING (request_id, column_no)
GROUP BY ALL
"""


def partitioning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the CSV job with 8, 16, 32 and 64 user partitions and with no explicit count, five runs each."""
    events_dir = restore_event_files(spark, data_dir)
    lookup_dir = restore_lookup_file(spark, data_dir)
    output_dir = working_folder(spark, "partitioning")
    return compare_partitionings(
        spark, events_dir, lookup_dir, build_rf_request(LONG_WINDOWS), output_dir
    )


def layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event storage layouts by storage cost and the cost of running a historical request."""
    views_df = csv.read_event_csv(spark, restore_event_files(spark, data_dir))
    lookup_df = csv.read_lookup_csv(spark, restore_lookup_file(spark, data_dir))
    request = build_rf_request(SHORT_WINDOWS, PAST_REPORT_DATE)
    return compare_layouts(
        views_df, lookup_df, request, working_folder(spark, "layouts")
    )


def amplify_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four copies of the log as gzipped event files, and return each user's ID and row count per copy."""
    views_df = read_table(spark, data_dir, "page_views")
    users_df = write_amplified_log(
        views_df, working_folder(spark, "amplified-log"), copies=4, gzip=True
    )
    with use_small_shuffle_partitions(spark):
        return materialize_in_small_tasks(users_df, "amplified-users")
