"""End-to-end job that computes recency and frequency metrics from event and lookup CSV files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.parsing import Parser, parse_log_date
from footfall.operators.metrics import metrics_from_log, metrics_schema
from footfall.plans.partitioning import use_user_partitions
from footfall.request import JobOptions, MetricRequest
from footfall.sinks.csv import merge_csv_parts, write_metrics_csv
from footfall.sources.csv import read_event_fields, read_lookup_csv


def run_job(
    spark: SparkSession,
    events_path: str,
    lookup_path: str,
    options: JobOptions,
    single_file: bool = True,
) -> None:
    """Read event and lookup CSV files, and write the requested metrics."""
    raw_events = read_event_fields(spark, events_path)
    lookup = read_lookup_csv(spark, lookup_path)
    write_metrics(raw_events, lookup, options, single_file, parse_log_date)


def write_metrics(
    views: DataFrame,
    lookup: DataFrame,
    options: JobOptions,
    single_file: bool = True,
    parse_time: Parser | None = None,
) -> None:
    """Write the requested metrics to the ``options.output`` directory and, if ``single_file``, to ``<output>.csv``.

    A rerun overwrites both.
    """
    with use_user_partitions(views, options.partitions):
        write_metrics_csv(
            metrics_from_log(views, lookup, options.request, parse_time), options.output
        )
    if single_file:
        merge_csv_parts(
            views.sparkSession, options.output, f"{options.output.rstrip('/')}.csv"
        )


def read_result(spark: SparkSession, path: str, request: MetricRequest) -> DataFrame:
    """Read a metrics result from its output directory or merged CSV file."""
    return spark.read.csv(path, metrics_schema(request), header=True, escape='"')
