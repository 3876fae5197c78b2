"""Readers for Parquet tables and small in-memory tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from footfall.plans.settings import session_settings

SCHEMAS = {
    "page_views": "user_id bigint, event_date timestamp_ntz, web_pageid bigint",
    "page_lookup": "web_pageid bigint, webpage_type string",
    "view_feed": (
        "message_id bigint, received_at timestamp_ntz, user_id bigint, event_date string, web_pageid bigint"
    ),
    "lookup_edits": (
        "edit_id bigint, web_pageid bigint, webpage_type string, valid_from timestamp_ntz, is_removal boolean"
    ),
    "fact_csv_lines": "file_name string, line_no bigint, line_text string",
    "lookup_csv_lines": "line_no bigint, line_text string",
    "erasure_requests": "erasure_id bigint, user_id bigint, requested_at timestamp_ntz",
    "metric_requests": (
        "request_id bigint, page_type string, metric_type string, time_window string, date_ref string, "
        "n_partitions string, output_path string"
    ),
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet table, using its schema from ``SCHEMAS`` if one is defined."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a file or a directory of part files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the page views and the page lookup, which most jobs need together."""
    return read_table(spark, data_dir, "page_views"), read_table(
        spark, data_dir, "page_lookup"
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes incoming files oldest first, regardless of their age."""
    # By default, Spark silently skips files last modified more than a week before the newest one.
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    folders: str = "event_date",
) -> DataFrame:
    """Stream Parquet files from a directory, which may be partitioned by the ``folders`` column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Spark moves the partition column to the end on partition discovery, which may be after the stream starts.
    read_schema = StructType(sorted(schema, key=lambda field: field.name == folders))
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(read_schema)
        .parquet(path)
        .select(*schema.names)
    )


def table_from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | Sequence[str]
) -> DataFrame:
    """Create a small DataFrame, such as a lookup, from in-memory rows. Given only column names, infer types.

    Passing the rows as Arrow data embeds them in the plan, so Spark knows their size and can broadcast them.
    """
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else None
    column_names = schema if parsed_schema is None else parsed_schema.names
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def read_partitions(
    spark: SparkSession, root: str, schema: StructType | str, partitions: Sequence[str]
) -> DataFrame:
    """Read the given ``column=value`` partitions of a Parquet table. The result is empty if none are given."""
    reader = spark.read.schema(schema)
    if partitions:
        reader = reader.option("basePath", root)
    # By default, Spark launches one listing task per partition directory.
    parallelism = spark.sparkContext.defaultParallelism
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return reader.parquet(*(f"{root}/{partition}" for partition in partitions))
