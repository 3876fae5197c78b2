"""Data quality checks for malformed lines, dropped or duplicated views, and invalid lookup rows."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import dated_before
from footfall.functions.parsing import CSV_FIELD, matches
from footfall.operators.enrich import has_type, page_listings
from footfall.plans.sizing import broadcast_if_small
from footfall.request import MetricRequest
from footfall.sources.csv import parse_event_lines
from footfall.sources.line_archive import filter_archived_data_lines


def check_event_lines(lines: DataFrame) -> DataFrame:
    """Parse archived event lines and set ``reason`` to the first failed check, or null for a valid line."""
    reason = (
        F.when(~matches(F.col("line_text"), ",".join([CSV_FIELD] * 3)), "field_count")
        .when(F.isnull("user_id"), "bad_user")
        .when(F.isnull("event_date"), "bad_date")
        .when(F.isnull("web_pageid"), "bad_page")
    )
    return parse_event_lines(
        filter_archived_data_lines(lines), *lines.columns
    ).withColumn("reason", reason)


def view_outcomes(
    views: DataFrame, lookup: DataFrame, request: MetricRequest
) -> DataFrame:
    """Count all views by outcome for a request: dropped (by reason), kept, or duplicated by the lookup join."""
    match_count = F.count_if(has_type(request.page_types)).alias("matches")
    page_matches = lookup.groupBy("web_pageid").agg(match_count)
    outcome = (
        F.when(F.isnull("event_date"), "null_date")
        .when(~dated_before(request.reference_date), "too_recent")
        .when(F.isnull("web_pageid"), "null_page")
        .when(F.isnull("matches"), "unknown_page")
        .when(F.col("matches") == 0, "other_type")
        .when(F.col("matches") > 1, "multiplied")
        .otherwise("kept")
    )
    enriched_row_count = F.when(dated_before(request.reference_date), F.col("matches"))
    return (
        views.join(broadcast_if_small(page_matches), "web_pageid", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("views"),
            F.count_if(F.isnull("user_id")).alias("null_user_views"),
            F.zeroifnull(F.sum(enriched_row_count)).alias("enriched_rows"),
        )
    )


def audit_lookup(
    views: DataFrame, lookup: DataFrame, page_types: Sequence[str]
) -> DataFrame:
    """Return pages with missing or invalid lookup rows, each with its first problem and affected traffic.

    A page is ``unknown`` if it has no row, ``conflicting`` if its rows disagree, ``repeated`` if it has
    duplicate rows, ``untyped`` if its type is blank, and a ``variant`` if its type differs from one of
    ``page_types`` only by uppercase letters or leading or trailing spaces.
    """
    normalized_type = F.translate(
        F.trim("webpage_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    problem = (
        F.when(F.count("*") > 1, "conflicting")
        .when(F.sum("listings") > 1, "repeated")
        .when(F.bool_or(F.coalesce(normalized_type, F.lit("")) == ""), "untyped")
        .when(
            F.bool_or(~has_type(page_types) & normalized_type.isin(*page_types)),
            "variant",
        )
    )
    has_page_id = F.col("web_pageid").isNotNull()
    audited_pages = (
        page_listings(lookup.filter(has_page_id))
        .groupBy("web_pageid")
        .agg(problem.alias("problem"))
    )
    valid_pages = broadcast_if_small(audited_pages.filter(F.isnull("problem")))
    affected_traffic = (
        views.filter(has_page_id)
        .join(valid_pages, "web_pageid", "left_anti")
        .groupBy("web_pageid")
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("users"))
    )
    return affected_traffic.join(
        audited_pages.filter(F.isnotnull("problem")), "web_pageid", "full"
    ).select(
        "web_pageid",
        F.coalesce("problem", F.lit("unknown")).alias("problem"),
        F.zeroifnull("views").alias("views"),
        F.zeroifnull("users").alias("users"),
    )
