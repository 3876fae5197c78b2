"""Shared CLI option definitions and helpers for loading the inputs they specify."""

import dataclasses
import datetime as dt
import hashlib
from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.event_store import read_date_store
from footfall.queries import discover_queries
from footfall.request import (
    DEFAULT_OUTPUT,
    DEFAULT_PARTITIONS,
    InvalidRequest,
    JobOptions,
    parse_date,
)
from footfall.sources.csv import read_event_csv, read_lookup_csv
from footfall.sources.tables import read_parquet
from footfall.storage.paths import HadoopPath

REQUEST = ("page_type", "metric_type", "time_window", "date_ref")
EVENTS = ("events", "events_format")
LOOKUP = ("lookup", "lookup_format")
STREAM = ("inbox", "store", "files_per_batch", "interval", "export")


class UsageError(ValueError):
    """Raised when options are well formed but incompatible with each other or with the target store."""


def _parse_date_arg(text: str) -> dt.date:
    try:
        return parse_date(text)
    except InvalidRequest as error:
        raise ArgumentTypeError(str(error)) from error


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _window(text: str) -> int:
    if _positive_int(text) < 2:
        raise ArgumentTypeError("a window of under two days holds no views")
    return int(text)


def _option(*flags: str, **kwargs: object) -> tuple[tuple[str, ...], dict[str, object]]:
    return flags, kwargs


OPTIONS = {
    "page_type": _option(
        "-p", "--page-type", required=True, help="page types, such as 'news, movies'"
    ),
    "metric_type": _option(
        "-m", "--metric-type", required=True, help="'dur' (recency), 'fre' or both"
    ),
    "time_window": _option(
        "-t", "--time-window", required=True, help="windows in days, such as '30, 365'"
    ),
    "date_ref": _option(
        "-d", "--date-ref", required=True, help="reference date as day/month/year"
    ),
    "window": _option(
        "--window", type=_window, default=7, help="window in days (%(default)s)"
    ),
    "events": _option(
        "--events", default="data/fact.csv", help="event file or folder (%(default)s)"
    ),
    "events_format": _option(
        "--events-format", choices=("csv", "parquet", "date-store"), default="csv"
    ),
    "lookup": _option(
        "--lookup", default="data/lookup.csv", help="page lookup (%(default)s)"
    ),
    "lookup_format": _option(
        "--lookup-format", choices=("csv", "parquet"), default="csv"
    ),
    "feed": _option(
        "--feed", required=True, help="Parquet table of the collector's deliveries"
    ),
    "edits": _option(
        "--edits", required=True, help="Parquet table of all lookup edits so far"
    ),
    "lines": _option("--lines", required=True, help="Parquet archive of event lines"),
    "requests": _option(
        "--requests", required=True, help="Parquet table of stored requests"
    ),
    "erasures": _option(
        "--erasures", required=True, help="Parquet table of all erasure requests so far"
    ),
    "today": _option(
        "--today",
        type=_parse_date_arg,
        required=True,
        help="date of the run, as day/month/year",
    ),
    "keep_days": _option(
        "--keep-days",
        type=_positive_int,
        required=True,
        help="age in days at which views expire",
    ),
    "keep_hours": _option(
        "--keep-hours",
        type=float,
        default=24,
        help="time left to readers (%(default)s)",
    ),
    "rows_per_file": _option(
        "--rows-per-file",
        type=_positive_int,
        default=1_000_000,
        help="at most (%(default)s)",
    ),
    "tables": _option(
        "--tables", required=True, help="folder that holds the tables as NAME.parquet"
    ),
    "query": _option(
        "query", choices=list(discover_queries()), metavar="QUERY", help="%(choices)s"
    ),
    "output": _option(
        "-o", "--output", default=DEFAULT_OUTPUT, help="result folder (%(default)s)"
    ),
    "folder_only": _option(
        "--folder-only", action="store_true", help="do not also write OUTPUT.csv"
    ),
    "store": _option(
        "--store", required=True, help="folder in which the job keeps its tables"
    ),
    "export": _option(
        "--export",
        help="afterwards, copy the job's table to this folder as plain Parquet",
    ),
    "through": _option(
        "--through",
        type=_parse_date_arg,
        required=True,
        help="last complete day of deliveries",
    ),
    "since": _option(
        "--since",
        type=_parse_date_arg,
        required=True,
        help="earliest date, as day/month/year",
    ),
    "copies": _option(
        "--copies",
        type=_positive_int,
        required=True,
        help="number of copies, the original too",
    ),
    "n_partitions": _option(
        "-np", "--n-partitions", help=f"user partitions ({DEFAULT_PARTITIONS})"
    ),
    "adaptive": _option(
        "--adaptive",
        action="store_true",
        help="let Spark choose the number of partitions",
    ),
    "inbox": _option("--inbox", required=True, help="folder in which files arrive"),
    "files_per_batch": _option(
        "--files-per-batch", type=_positive_int, help="most files to take in at once"
    ),
    "interval": _option(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    ),
}


def parse_request(args: Namespace) -> JobOptions:
    """Parse a command's metric request, including the partition count and output path if it accepts them."""
    options = vars(args)
    job = JobOptions.parse(
        *(options[name] for name in REQUEST),
        options.get("n_partitions"),
        options.get("output"),
    )
    if options.get("adaptive") and args.n_partitions:
        raise UsageError("--adaptive and --n-partitions exclude each other")
    return dataclasses.replace(job, partitions=None) if options.get("adaptive") else job


def events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the event log specified by ``--events``."""
    if args.events_format == "parquet":
        return spark.read.parquet(args.events).select(
            "user_id", "event_date", "web_pageid"
        )
    return (read_event_csv if args.events_format == "csv" else read_date_store)(
        spark, args.events
    )


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the page lookup table specified by ``--lookup``."""
    if args.lookup_format == "parquet":
        return read_parquet(spark, args.lookup, "page_lookup")
    return read_lookup_csv(spark, args.lookup)


def store(
    spark: SparkSession, args: Namespace, job_type: str, *settings: object
) -> str:
    """Validate ownership of the ``--store`` directory and return its path.

    On first use, the directory is bound to this job type and these settings. Jobs are incremental, so
    rerunning with different settings would mix incompatible results in one table.
    """
    owner_id = f"{job_type}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}"
    owner_dir = HadoopPath(spark, f"{args.store}/_owner")
    if other_owners := set(owner_dir.names("[a-z]*")) - {owner_id}:
        raise UsageError(
            f"{args.store} was made by another job or with other settings ({min(other_owners)})"
        )
    (owner_dir / owner_id).touch()
    return args.store
