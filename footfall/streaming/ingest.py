"""Streaming ingestion of event CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.csv import filter_data_lines, parse_event_lines
from footfall.storage.versioned import VersionedTable
from footfall.streaming.runner import StreamOptions, write_to_table

_SCHEMA = "file_name string, user_id bigint, event_date date, web_pageid bigint"


class CsvIngestion:
    """Appends each incoming file to a typed event log exactly once, even across restarts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA)

    def start(
        self, lines_df: DataFrame, options: StreamOptions
    ) -> list[StreamingQuery]:
        """Start a query that parses the lines from ``stream_event_csv`` and appends the resulting views."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(
                parse_event_lines(filter_data_lines(batch_df), "file_name"), batch_id
            )

        return [write_to_table(lines_df, self.table, "append", options, append_batch)]

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.table.read()

    def summary(self) -> DataFrame:
        """Return the total and complete view counts and the date range per file and event year."""
        is_complete = (
            F.isnotnull("user_id")
            & F.isnotnull("event_date")
            & F.isnotnull("web_pageid")
        )
        return (
            self.read()
            .groupBy("file_name", F.year("event_date").alias("event_year"))
            .agg(
                F.count("*").alias("views"),
                F.count_if(is_complete).alias("complete_views"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
        )
