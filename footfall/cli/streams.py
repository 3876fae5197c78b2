"""Commands that stream from an input directory. Without ``--interval``, they process available files and exit."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.options import LOOKUP, REQUEST, STREAM, lookup, store
from footfall.request import split_list
from footfall.sources.csv import stream_event_csv
from footfall.sources.tables import SCHEMAS, stream_folder
from footfall.streaming.alerts import LapseAlerts
from footfall.streaming.health import FeedHealth
from footfall.streaming.ingest import CsvIngestion
from footfall.streaming.metrics import StreamingMetrics, StreamingRollup, SlidingMetrics
from footfall.streaming.runner import StreamOptions, await_all
from footfall.streaming.visits import StreamingVisits


def stream_csv(spark: SparkSession, args: Namespace) -> CsvIngestion:
    """Append each incoming event CSV file to a typed event log exactly once."""
    job = CsvIngestion(spark, store(spark, args, "csv-intake"))
    events_df = stream_event_csv(spark, args.inbox, args.files_per_batch)
    await_all(job.start(events_df, StreamOptions(args.interval)))
    return job


def stream_metrics(spark: SparkSession, args: Namespace) -> StreamingMetrics:
    """Update the requested metrics as Parquet files of page views arrive, in any order."""
    request = args.job.request
    path = store(spark, args, "live-metrics", request.columns, request.reference_date)
    views_df = stream_folder(
        spark, args.inbox, SCHEMAS["page_views"], args.files_per_batch
    )
    job = StreamingMetrics(spark, path, request)
    await_all(job.start(views_df, lookup(spark, args), StreamOptions(args.interval)))
    return job


def stream_rollup(spark: SparkSession, args: Namespace) -> StreamingRollup:
    """Maintain view counts per user, page type and day from the streaming feed."""
    job = StreamingRollup(spark, store(spark, args, "live-rollup"))
    await_all(
        job.start(
            _read_feed_stream(spark, args),
            lookup(spark, args),
            StreamOptions(args.interval),
        )
    )
    return job


def stream_sliding(spark: SparkSession, args: Namespace) -> SlidingMetrics:
    """Maintain sliding-window recency and frequency from the streaming feed, with each day as a reference date."""
    settings = split_list(args.page_type), args.window
    job = SlidingMetrics(
        spark, store(spark, args, "sliding-metrics", *settings), *settings
    )
    await_all(
        job.start(
            _read_feed_stream(spark, args),
            lookup(spark, args),
            StreamOptions(args.interval),
        )
    )
    return job


def stream_visits(spark: SparkSession, args: Namespace) -> StreamingVisits:
    """Sessionize the streaming feed into visits."""
    job = StreamingVisits(spark, store(spark, args, "live-visits"))
    await_all(job.start(_read_feed_stream(spark, args), StreamOptions(args.interval)))
    return job


def stream_alerts(spark: SparkSession, args: Namespace) -> LapseAlerts:
    """Record an alert whenever a user's frequency in the window falls to zero."""
    job = LapseAlerts(
        spark, store(spark, args, "lapse-alerts", args.window), args.window
    )
    await_all(job.start(_read_feed_stream(spark, args), StreamOptions(args.interval)))
    return job


def stream_health(spark: SparkSession, args: Namespace) -> FeedHealth:
    """Count duplicate, malformed, early and late messages per hour in the streaming feed."""
    job = FeedHealth(spark, store(spark, args, "feed-health"))
    await_all(
        job.start(
            _read_feed_stream(spark, args),
            lookup(spark, args),
            StreamOptions(args.interval),
        )
    )
    return job


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_folder(spark, args.inbox, SCHEMAS["view_feed"], args.files_per_batch)


COMMANDS = {
    stream_csv: STREAM,
    stream_metrics: (*REQUEST, *LOOKUP, *STREAM),
    stream_rollup: (*LOOKUP, *STREAM),
    stream_sliding: ("page_type", "window", *LOOKUP, *STREAM),
    stream_visits: STREAM,
    stream_alerts: ("window", *STREAM),
    stream_health: (*LOOKUP, *STREAM),
}
