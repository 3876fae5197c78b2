"""Validation, watermarking and deduplication of the live feed for the streaming jobs.

The feed is ordered by ``received_at``. A message is *on time* if its event time can be parsed and it was
received at that time or at most ``MAX_DELAY`` later. This depends only on the message itself, so results
are independent of micro-batch boundaries. It also means that clock skew cannot advance a watermark, and
that an on-time message can never fall behind one.
"""

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import to_instant
from footfall.sources.feed import MAX_DELAY, is_early, is_late, parse_event_times

FAULTS = ("unreadable", "early", "late")

# Spark treats a row that is exactly on the watermark as late.
_WATERMARK_MARGIN = dt.timedelta(minutes=1)


def with_fault(feed_df: DataFrame) -> DataFrame:
    """Parse the feed and add a ``fault`` column: ``unreadable``, ``early``, ``late``, or null if on time."""
    fault = (
        F.when(F.isnull("event_date"), "unreadable")
        .when(is_early(), "early")
        .when(is_late(), "late")
    )
    return parse_event_times(feed_df).withColumn("fault", fault)


def with_watermark(df: DataFrame, event_time: Column, delay: dt.timedelta) -> DataFrame:
    """Add ``event_time`` as the ``clock`` column, with a watermark that tolerates rows up to ``delay`` late."""
    delay_seconds = int((delay + _WATERMARK_MARGIN).total_seconds())
    return df.withColumn("clock", to_instant(event_time)).withWatermark(
        "clock", f"{delay_seconds} seconds"
    )


def deduplicate_messages(
    df: DataFrame, event_time: Column, delay: dt.timedelta
) -> DataFrame:
    """Apply ``with_watermark`` and deduplicate messages. Each is evicted from state once the watermark passes it."""
    return with_watermark(
        deduplicate_within_batches(df), event_time, delay
    ).dropDuplicates(["message_id", "clock"])


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate messages map-side, within each Arrow batch.

    Streaming deduplication only runs after the shuffle, so a message that a device resends endlessly would
    cause skew by sending every copy to one task. This step keeps only about one copy in ten thousand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)


def get_on_time_views(
    feed_df: DataFrame, event_time: Column | None = None
) -> DataFrame:
    """Return deduplicated on-time messages. ``clock`` is the view time, or an ``event_time`` derived from it."""
    on_time_df = with_fault(feed_df).filter(F.isnull("fault")).drop("fault")
    return deduplicate_messages(
        on_time_df, F.col("event_date") if event_time is None else event_time, MAX_DELAY
    )
