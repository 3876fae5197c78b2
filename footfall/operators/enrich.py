"""Enrich views with their page types.

A *log* has ``user_id``, ``event_date`` (a date or a timestamp) and ``web_pageid``; a *lookup* has
``web_pageid`` and ``webpage_type``. A view counts once per matching lookup row, and types must match
exactly. Most operators work on *typed views*: ``user_id``, ``event_date`` (a date), ``webpage_type``
and ``views``, the number of views the row represents.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import dated_before, event_day
from footfall.functions.parsing import Parser, with_parsed
from footfall.plans.sizing import broadcast_if_small
from footfall.request import MetricRequest


def has_type(page_types: Sequence[str] | None) -> Column:
    """Return a predicate matching ``webpage_type`` against ``page_types``, or any non-null type if ``None``."""
    page_type = F.col("webpage_type")
    return page_type.isNotNull() if page_types is None else page_type.isin(*page_types)


def page_listings(lookup: DataFrame) -> DataFrame:
    """Deduplicate the lookup by page and type, keeping the row count as ``listings``.

    Duplicate lookup rows become a weight, so they do not cause join fan-out.
    """
    return lookup.groupBy("web_pageid", "webpage_type").agg(
        F.count("*").alias("listings")
    )


def typed_views(
    views: DataFrame,
    lookup: DataFrame,
    page_types: Sequence[str] | None = None,
    before: dt.date | None = None,
    keep: Sequence[str] = (),
    parse_time: Parser | None = None,
) -> DataFrame:
    """Return typed views for the given page types (all by default), optionally before a cutoff date.

    ``views`` may be a streaming DataFrame. ``keep`` lists extra columns to pass through. For string
    timestamps, pass ``parse_time``; it is only applied to views of the requested page types.
    """
    typed_df = views.join(
        broadcast_if_small(page_listings(lookup.filter(has_type(page_types)))),
        "web_pageid",
    )
    if parse_time is not None:
        typed_df = with_parsed(typed_df, "event_date", parse_time)
    if before is not None:
        typed_df = typed_df.filter(dated_before(before))
    return typed_df.select(
        "user_id",
        event_day().alias("event_date"),
        "webpage_type",
        F.col("listings").alias("views"),
        *keep
    )


def enrich_events(
    views: DataFrame, lookup: DataFrame, request: MetricRequest
) -> DataFrame:
    """Return the unaggregated events for a request: one row per view and matching lookup row."""
    pages = broadcast_if_small(lookup.filter(has_type(request.page_types)))
    return (
        views.filter(dated_before(request.reference_date))
        .join(pages, "web_pageid")
        .select("user_id", event_day().alias("event_date"), "webpage_type")
    )


def filter_identified(views: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``."""
    return views.filter(F.col("user_id").isNotNull())
