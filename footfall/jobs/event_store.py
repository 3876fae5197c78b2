"""Event log storage partitioned by event date, so that jobs read only the days they need."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import event_day
from footfall.functions.parsing import parse_feed_time
from footfall.plans.sizing import estimate_task_count
from footfall.sinks.folders import write_table
from footfall.sources.feed import get_parseable_messages, filter_by_received_date
from footfall.sources.tables import read_partitions
from footfall.storage.partitioned import PartitionedTable
from footfall.storage.paths import HadoopPath

_EVENT_SCHEMA = "user_id bigint, web_pageid bigint, event_date date"
_MESSAGE_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {_EVENT_SCHEMA}"


def write_date_store(views: DataFrame, path: str) -> None:
    """Overwrite the store with a full event log. Views with a null date go to Spark's default partition."""
    id_columns = (F.col(name).cast("bigint") for name in ("user_id", "web_pageid"))
    write_table(
        views.select(*id_columns, event_day().alias("event_date")), path, ["event_date"]
    )


def log_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table for ``as_log_rows`` output whose date partitions can be overwritten or dropped."""
    return PartitionedTable(
        spark, path, f"event_time timestamp_ntz, {_EVENT_SCHEMA}", "event_date"
    )


def as_log_rows(views: DataFrame) -> DataFrame:
    """Truncate ``event_date`` to a date and preserve the full timestamp as ``event_time``."""
    return views.withColumns(
        {
            "event_time": F.col("event_date").cast("timestamp_ntz"),
            "event_date": event_day(),
        }
    )


def read_date_store(
    spark: SparkSession, path: str, before: dt.date | None = None
) -> DataFrame:
    """Read the stored log. If ``before`` is set, partitions from that date on are pruned before file listing."""
    store_path = HadoopPath(spark, path)
    if not store_path.exists():
        raise FileNotFoundError(path)
    partitions = store_path.names(
        "event_date=*" if before is None else "event_date=[0-9]*"
    )
    if before is not None:
        partitions = [
            name for name in partitions if name < f"event_date={before.isoformat()}"
        ]
    return read_partitions(spark, path, _EVENT_SCHEMA, partitions)


class FeedStore:
    """An incremental store partitioned by event date. A *load* is all feed messages received on one day.

    Each run atomically appends the loads up to a given date. Late-arriving views are added to their date
    partition as new files, without rewriting existing rows; ``compact`` merges the resulting small files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, f"{path}/events", _MESSAGE_SCHEMA, "event_date"
        )
        self._quarantine_path = f"{path}/quarantine"
        self._announced = HadoopPath(spark, f"{path}/runs/announced")

    def loaded_through(self) -> dt.date | None:
        """Return the date of the last committed load."""
        progress = self.table.progress()
        return dt.date.fromordinal(progress) if progress else None

    def add_loads(
        self, feed: DataFrame, through: dt.date, files_per_load: bool = False
    ) -> None:
        """Append missing loads up to and including ``through``, which must be a fully delivered day.

        An interrupted run is retried first with the same loads, overwriting its quarantine output. With
        ``files_per_load``, a run of several loads writes each to separate files, as daily runs would.
        """
        last_started_date = max(
            map(dt.date.fromisoformat, self._announced.names("[0-9]*")), default=None
        )
        for run_date in (last_started_date, through):
            watermark = self.loaded_through()
            if run_date is not None and (watermark is None or watermark < run_date):
                self._add(
                    filter_by_received_date(feed, watermark, run_date),
                    run_date,
                    files_per_load,
                )

    def read(self) -> DataFrame:
        """Return the deduplicated messages from all committed loads."""
        return self.table.read()

    def compact(self, rows_per_file: int) -> list[str]:
        """Compact each date into the fewest files of at most ``rows_per_file`` rows; return the rewritten dates.

        Superseded files stay on disk for active readers until they are old enough for ``table.purge``.
        """
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be positive")
        files = self.read().groupBy("event_date", F.input_file_name()).count()
        needs_rewrite = (F.count("*") > F.ceil(F.sum("count") / rows_per_file)) | (
            F.max("count") > rows_per_file
        )
        partitions = self.table.partitions_of(
            files.groupBy("event_date").agg(needs_rewrite.alias("due")).filter("due")
        )
        if partitions:
            compacted = _repartition_into_full_files(
                self.table.read(partitions), rows_per_file
            )
            self.table.replace(
                partitions, compacted, self.table.progress(), rows_per_file
            )
        return partitions

    def _add(self, batch: DataFrame, run_date: dt.date, files_per_load: bool) -> None:
        (self._announced / run_date.isoformat()).touch()
        unparseable = batch.filter(
            parse_feed_time(F.col("event_date")).isNull()
        ).distinct()
        write_table(unparseable, f"{self._quarantine_path}/run={run_date.isoformat()}")
        messages = get_parseable_messages(batch).withColumn("event_date", event_day())
        load_date = F.col("received_at").cast("date") if files_per_load else None
        self.table.append(messages, run_date.toordinal(), apart_by=load_date)


def _repartition_into_full_files(messages: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition each date's rows in groups of ``rows_per_file``; only its last group may be smaller.

    Rows are numbered within hash buckets of each date, so a skewed date is not processed by a single task.
    """
    salted = messages.withColumn(
        "slice", F.pmod(F.xxhash64("message_id"), F.lit(estimate_task_count(messages)))
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("event_date").orderBy("slice")
    ) - F.col("count")
    offsets = (
        salted.groupBy("event_date", "slice").count().withColumn("before", row_offset)
    )
    index_in_slice = (
        F.row_number().over(
            Window.partitionBy("event_date", "slice").orderBy("message_id")
        )
        - 1
    )
    return (
        salted.join(offsets, ["event_date", "slice"])
        .withColumn(
            "file_no", F.floor((F.col("before") + index_in_slice) / rows_per_file)
        )
        .repartition(estimate_task_count(messages), "event_date", "file_no")
        .select(*messages.columns)
    )
