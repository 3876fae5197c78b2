"""Batch commands that fully recompute their output on every run."""

from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli.options import EVENTS, LOOKUP, REQUEST, events, lookup
from footfall.functions.parsing import parse_log_date
from footfall.jobs.metrics_job import write_metrics
from footfall.jobs.request_batch import run_requests
from footfall.jobs.tuning import (
    compare_layouts,
    compare_partitionings,
    write_amplified_log,
)
from footfall.queries import discover_queries
from footfall.sinks.folders import write_table
from footfall.sources.csv import read_event_fields
from footfall.sources.tables import read_parquet


def metrics(spark: SparkSession, args: Namespace) -> None:
    """Write each user's recency and frequency per page type as CSV.

    Writes the directory OUTPUT and the single file OUTPUT.csv. A rerun overwrites both.
    """
    if args.events_format == "csv":
        views_df = read_event_fields(spark, args.events)
        time_parser = parse_log_date
    else:
        views_df, time_parser = events(spark, args), None
    write_metrics(
        views_df, lookup(spark, args), args.job, not args.folder_only, time_parser
    )


def requests(spark: SparkSession, args: Namespace) -> None:
    """Process a table of metric requests in a single scan of the event log.

    Writes three subdirectories under OUTPUT: results (CSV per request), requests (status per request) and totals.
    """
    requests_df = read_parquet(spark, args.requests, "metric_requests")
    totals_df = run_requests(
        requests_df, events(spark, args), lookup(spark, args), args.output
    )
    write_table(totals_df, f"{args.output}/totals")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in profile, audit, audience report or model and write the result as Parquet."""
    write_table(discover_queries()[args.query](spark, args.tables), args.output)


def amplify(spark: SparkSession, args: Namespace) -> None:
    """Generate event files for load testing by replicating a log with new user IDs."""
    write_amplified_log(events(spark, args), args.output, args.copies)


def tune_partitions(spark: SparkSession, args: Namespace) -> None:
    """Benchmark the CSV job with different user partition counts."""
    timings_df = compare_partitionings(
        spark, args.events, args.lookup, args.job.request, args.output
    )
    timings_df.orderBy("slowdown").show()


def tune_layout(spark: SparkSession, args: Namespace) -> None:
    """Benchmark a request against each storage layout of the event log."""
    timings_df = compare_layouts(
        events(spark, args), lookup(spark, args), args.job.request, args.output
    )
    timings_df.orderBy("slowdown").show()


COMMANDS = {
    metrics: (
        *REQUEST,
        *EVENTS,
        *LOOKUP,
        "output",
        "folder_only",
        "n_partitions",
        "adaptive",
    ),
    requests: ("requests", *EVENTS, *LOOKUP, "output"),
    report: ("query", "tables", "output"),
    amplify: (*EVENTS, "copies", "output"),
    tune_partitions: (*REQUEST, "events", "lookup", "output"),
    tune_layout: (*REQUEST, *EVENTS, *LOOKUP, "output"),
}
