"""Ingestion of raw event lines with strict validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.quality import check_event_lines
from footfall.sinks.folders import write_table

_EVENT_COLUMNS = ("user_id", "event_date", "web_pageid")
_ORIGIN_COLUMNS = ("file_name", "line_no", "line_text")
_SCHEMA = (
    "user_id bigint, event_date date, web_pageid bigint, "
    "file_name string, line_no bigint, line_text string, reason string, verdict string"
)


class ValidatedEvents:
    """Event lines split into valid, typed events and quarantined records.

    They are stored in the ``verdict=accepted`` and ``verdict=rejected`` partitions. A single write produces
    both, so lines are parsed once, no caching is needed, and an interruption cannot leave them out of sync.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def replace(self, lines: DataFrame) -> None:
        """Validate archived lines and overwrite the stored data with the result."""
        is_rejected = F.isnotnull("reason")
        verdict = F.when(is_rejected, "rejected").otherwise("accepted").alias("verdict")
        origin_columns = (
            F.when(is_rejected, F.col(name)).alias(name) for name in _ORIGIN_COLUMNS
        )
        validated = check_event_lines(lines).select(
            *_EVENT_COLUMNS, *origin_columns, "reason", verdict
        )
        write_table(validated, self._path, ["verdict"], regroup=False)

    def events(self) -> DataFrame:
        """Return the accepted lines as an event log with no null fields."""
        return self._with_verdict("accepted").select(*_EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file name, line number, text and first rejection ``reason``."""
        return self._with_verdict("rejected").select(*_ORIGIN_COLUMNS, "reason")

    def _with_verdict(self, verdict: str) -> DataFrame:
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(self._path)
            .filter(F.col("verdict") == verdict)
        )
