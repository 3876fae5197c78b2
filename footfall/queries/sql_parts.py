"""Shared DuckDB SQL fragments for the reference statements defined alongside the queries.

The fragments favour clarity over performance and are independent of the library's
implementation.
"""

from collections.abc import Sequence

MAIN_TYPES_FILTER = "webpage_type IN ('news', 'movies')"
ANY_TYPE_FILTER = "webpage_type IS NOT NULL"


def typed_views_sql(
    reference_date: str | None,
    type_filter: str = MAIN_TYPES_FILTER,
    views: str = "page_views",
    lookup: str = "page_lookup",
) -> str:
    """Build SQL joining dated views to the lookup. A reference date keeps only earlier views and sets ``age``."""
    if reference_date is None:
        age_expr = "NULL"
        date_filter = "event_date IS NOT NULL"
    else:
        age_expr = f"DATE '{reference_date}' - event_date::DATE"
        date_filter = f"event_date < DATE '{reference_date}'"
    return f"""(
        SELECT user_id, web_pageid, webpage_type, event_date::DATE AS day, {age_expr} AS age
        FROM {views} JOIN {lookup} USING (web_pageid)
        WHERE {type_filter} AND {date_filter}
    )"""


def wide_metrics_sql(
    source: str, windows: Sequence[int], page_types: Sequence[str] = ("news", "movies")
) -> str:
    """Build SQL for metrics per user from a source with ``user_id``, ``webpage_type`` and ``age``."""
    columns = []
    for page_type in page_types:
        type_filter = f"webpage_type = '{page_type}'"
        columns.append(
            f'nullif(min(age) FILTER ({type_filter}), 0) AS "pageview_{page_type}_dur"'
        )
        for days in windows:
            columns.append(
                f'count(*) FILTER ({type_filter} AND age < {days}) AS "pageview_{page_type}_fre_{days}"'
            )
    return f"SELECT user_id, {', '.join(columns)} FROM {source} GROUP BY user_id"


def long_metrics_sql(source: str, *windows: int) -> str:
    """Build SQL for metrics per user and page type from a source with ``user_id``, ``webpage_type`` and ``age``."""
    counts = ", ".join(
        f"count(*) FILTER (age < {window}) AS fre_{window}" for window in windows
    )
    return f"(SELECT user_id, webpage_type, min(age) AS dur, {counts} FROM {source} GROUP BY 1, 2)"


def snapshots_sql(dates: Sequence[str], windows: Sequence[int]) -> str:
    """Build SQL that unions the wide-format metrics for each reference date."""
    return " UNION ALL ".join(
        f"SELECT DATE '{day}' AS reference_date, * FROM ({wide_metrics_sql(typed_views_sql(day), windows)})"
        for day in dates
    )


def csv_fields_sql(table: str) -> str:
    """Build SQL that splits raw CSV lines into a ``fields`` list, skipping headers and blank lines."""
    return f"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',("[^"]*"?[^,]*|[^,]*)', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN split_part(field, '"', 2) ELSE field END
        ) AS fields
        FROM {table}
        WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *')
    )"""


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _parse_timestamp_sql(expr: str, fmt: str) -> str:
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


CSV_EVENTS_SQL = f"""(
    SELECT *,
        {_parse_id_sql("fields[1]")} AS user_id,
        ({_parse_timestamp_sql("fields[2]", "%d/%m/%Y %H:%M")})::DATE AS event_date,
        {_parse_id_sql("fields[3]")} AS web_pageid
    FROM {csv_fields_sql("fact_csv_lines")}
)"""

CSV_LOOKUP_SQL = f"""(
    SELECT {_parse_id_sql("fields[1]")} AS web_pageid, nullif(fields[2], '') AS webpage_type
    FROM {csv_fields_sql("lookup_csv_lines")}
)"""

DELIVERIES_SQL = f"(SELECT * REPLACE ({_parse_timestamp_sql('event_date', '%Y-%m-%d %H:%M')} AS event_date) FROM view_feed)"

MESSAGES_SQL = f"(SELECT DISTINCT * FROM {DELIVERIES_SQL} WHERE event_date IS NOT NULL)"

ON_TIME_MESSAGES_SQL = f"""(
    SELECT * FROM {MESSAGES_SQL} WHERE received_at BETWEEN event_date AND event_date + INTERVAL 24 HOUR
)"""
