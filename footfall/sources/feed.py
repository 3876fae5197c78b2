"""Parsing and filtering for the collector's feed, which has one row per message delivery.

Each message is one page view. Redeliveries appear as exact duplicate rows. The event time is a string
and comes from the clock on the user's device.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import time_literal
from footfall.functions.parsing import parse_feed_time, with_parsed

MAX_DELAY = dt.timedelta(hours=24)


def parse_event_times(feed: DataFrame) -> DataFrame:
    """Parse ``event_date`` as a timestamp. Invalid values become null."""
    return with_parsed(feed, "event_date", parse_feed_time)


def get_parseable_messages(feed: DataFrame) -> DataFrame:
    """Return deduplicated messages that have a parseable event time."""
    return parse_event_times(feed).filter(F.col("event_date").isNotNull()).distinct()


def is_early() -> Column:
    """Return whether a parsed message was received before its event time."""
    return F.col("received_at") < F.col("event_date")


def is_late() -> Column:
    """Return whether a parsed message was received more than ``MAX_DELAY`` after its event time."""
    return F.col("received_at") - F.col("event_date") > F.lit(MAX_DELAY)


def filter_by_received_date(
    feed: DataFrame, after: dt.date | None, through: dt.date
) -> DataFrame:
    """Return deliveries received between ``after`` (exclusive, optional) and ``through`` (inclusive)."""
    one_day = dt.timedelta(days=1)
    if after is not None:
        feed = feed.filter(F.col("received_at") >= time_literal(after + one_day))
    return feed.filter(F.col("received_at") < time_literal(through + one_day))


def list_received_dates(feed: DataFrame) -> list[dt.date]:
    """Return the distinct ``received_at`` dates in ascending order."""
    dates_df = feed.select(F.col("received_at").cast("date").alias("day")).distinct()
    return sorted(row.day for row in dates_df.collect())
