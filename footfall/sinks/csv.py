"""CSV exports: a directory of part files, a single merged file, and event files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.parsing import LOG_TIME_FORMAT
from footfall.request import USER_HEADER
from footfall.sinks.folders import safe_overwrite_writer
from footfall.storage.paths import HadoopPath

# The header lines of event and lookup files.
EVENT_HEADER = "USER_ID,EVENT_DATE,WEB_PAGEID"
LOOKUP_HEADER = "WEB_PAGEID,WEBPAGE_TYPE"

# Gzip is not splittable, so cap the records per file to limit how much a single task must read.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_500_000,
}

_FIRST_RECORD_PATTERN = re.compile(rb'(?:[^"\n]++|"[^"]*+")*+\n')


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the metrics as CSV, with a header in each part file and nulls as empty fields."""
    safe_overwrite_writer(metrics.withColumnRenamed("user_id", USER_HEADER), path).csv(
        path, header=True, escape='"'
    )


def write_event_csv(
    views: DataFrame, path: str, folders: Sequence[str] = (), gzip: bool = False
) -> None:
    """Overwrite ``path`` with the views in the format ``read_event_csv`` expects, optionally gzipped."""
    events = views.select(
        "user_id", F.col("event_date").cast("timestamp_ntz"), "web_pageid", *folders
    )
    writer = safe_overwrite_writer(
        events.toDF(*EVENT_HEADER.split(","), *folders), path
    ).partitionBy(list(folders))
    writer.options(
        header=True,
        lineSep="\r\n",
        timestampNTZFormat=LOG_TIME_FORMAT,
        **(_GZIP_OPTIONS if gzip else {}),
    ).csv(path)


def merge_csv_parts(spark: SparkSession, parts_dir: str, output_path: str) -> None:
    """Merge a directory of CSV part files into a single file with one header.

    A single file cannot be written in parallel, so the parts are concatenated as raw bytes without parsing,
    which works the same on every file system. Runtime is still linear in the output size, so large outputs
    are better left as part files. The merged file is staged and then renamed, so readers see either the
    previous file or the new one.
    """
    source = HadoopPath(spark, parts_dir)
    target = HadoopPath(spark, output_path)
    part_files = [source / name for name in source.names("part-*")]
    header = _read_header(part_files[0])
    with target.parent.staging_folder() as staging_dir:
        merged_file = staging_dir / "joined.csv"
        merged_file.write_bytes(header, followed_by=part_files, skip=len(header))
        merged_file.move_to(target)


def _read_header(part_file: HadoopPath) -> bytes:
    """Read the first CSV record of a file, allowing for line breaks inside quoted fields."""
    read_size = 1 << 12
    while not (
        match := _FIRST_RECORD_PATTERN.match(prefix := part_file.read_bytes(read_size))
    ):
        if len(prefix) < read_size:
            raise ValueError(f"{part_file} has no header line")
        read_size *= 4
    return match[0]
