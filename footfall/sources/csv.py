"""Readers for event and lookup CSV files.

The first line of each file is always treated as the header, and fields are mapped by position. Lines
containing only spaces are skipped, but fields are not trimmed. A missing or malformed field becomes null
without affecting the others; any extra fields are ignored.

Spark's CSV reader would treat the first non-blank line as the header, skip tab-only lines and fail on rows
with too many fields. Files are therefore read as text, and lines are split with built-in functions.
"""

import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.parsing import (
    csv_fields,
    parse_id,
    parse_log_date,
    unquote,
    with_leading_fields,
    with_parsed,
)
from footfall.plans.sizing import estimate_size_bytes
from footfall.sources.tables import file_stream_reader


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one view per ``user id,"dd/MM/yyyy HH:mm",page id`` line, dropping the time of day."""
    return parse_event_lines(filter_data_lines(_read_text(spark, path)))


def read_event_fields(
    spark: SparkSession, path: str, *partition_defs: str
) -> DataFrame:
    """Read views with ``event_date`` left as a string, for callers that need to parse few or no timestamps.

    For files in ``column=value`` directories, ``partition_defs`` declares each column as ``"name type"``.
    """
    lines = filter_data_lines(_read_text(spark, path))
    partition_cols = {
        name: (F.col(name) if name in lines.columns else F.lit(None)).cast(data_type)
        for name, data_type in map(str.split, partition_defs)
    }
    return _parse_event_fields(lines.withColumns(partition_cols), *partition_cols)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page id,type`` lookup rows. An empty type is null; ``""`` in a quoted field is an escaped quote."""
    fields = csv_fields(F.col("line_text"))
    raw_page_id = F.get(fields, 0)
    raw_type = F.get(fields, 1)
    unquoted_type = F.replace(
        F.regexp_extract(raw_type, '"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')
    )
    page_type = F.nullif(
        F.when(raw_type.startswith('"'), unquoted_type).otherwise(raw_type), F.lit("")
    )
    lines = filter_data_lines(_read_text(spark, path))
    return lines.select(
        _evaluate_once(
            web_pageid=parse_id(unquote(raw_page_id)), webpage_type=page_type
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``line_text``, with ``is_first`` flagging each file's header."""
    return _read_text(spark, path).select(
        "line_text", _is_first_line().alias("is_first")
    )


def stream_event_csv(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Stream the lines of incoming files with their ``file_name``, for ``filter_data_lines`` to process per
    micro-batch. With ``in_parts``, each file is a ``file_name=<name>`` directory of parts, each with a header.
    """
    reader = file_stream_reader(
        _clone_session_for_single_splits(spark, spark._jconf.filesMaxPartitionBytes()),
        files_per_batch,
    )
    if in_parts:
        return _to_lines_df(
            spark, reader.schema("value string, file_name string").text(path)
        )
    # Spark reports the name URI-encoded, where "+" is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return _to_lines_df(spark, reader.text(path).withColumn("file_name", file_name))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines. ``lines`` must come unmodified from this module's text scans."""
    flagged_lines = lines.withColumn("is_first", _is_first_line())
    return flagged_lines.filter(~F.col("is_first") & (F.ltrim("line_text") != "")).drop(
        "is_first", "in_first_split"
    )


def parse_event_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``line_text`` into typed view columns, preceded by ``passthrough_cols``."""
    return with_parsed(
        _parse_event_fields(lines, *passthrough_cols), "event_date", parse_log_date
    )


def _parse_event_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    raw_fields = {
        name: unquote(F.get("fields", index))
        for index, name in enumerate(["user", "time", "page"])
    }
    parsed_fields = _evaluate_once(
        user_id=parse_id(F.col("user")),
        event_date=F.col("time"),
        web_pageid=parse_id(F.col("page")),
    )
    return (
        with_leading_fields(lines, 3)
        .withColumns(raw_fields)
        .select(*passthrough_cols, parsed_fields)
    )


def _evaluate_once(**columns: Column) -> Column:
    """Wrap columns in a generator so that downstream filters and joins cannot re-evaluate their expressions."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    session = _clone_session_for_single_splits(
        spark, spark._jconf.filesMaxPartitionBytes()
    )
    text_df = session.read.text(path)
    # Match Spark's default behavior: reduce the split size when needed to use every core.
    bytes_per_core = (
        estimate_size_bytes(text_df) // spark.sparkContext.defaultParallelism + 1
    )
    min_bytes = spark._jconf.filesOpenCostInBytes()
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    _set_split_bytes(session, min(max_bytes, max(min_bytes, bytes_per_core)))
    return _to_lines_df(spark, text_df)


def _clone_session_for_single_splits(
    spark: SparkSession, split_bytes: int
) -> SparkSession:
    """Clone the session so that its scans read one file split per task, whichever session executes them.

    A header is then the first row of its task and can be detected without a shuffle or a second pass.
    """
    session = copy.copy(spark)
    session._jsparkSession = spark._jsparkSession.cloneSession()
    _set_split_bytes(session, split_bytes)
    return session


def _set_split_bytes(session: SparkSession, split_bytes: int) -> None:
    conf = session._jsparkSession.conf()
    conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    conf.set("spark.sql.files.openCostInBytes", str(split_bytes))
    conf.unset("spark.sql.files.maxPartitionNum")


def _to_lines_df(spark: SparkSession, text_df: DataFrame) -> DataFrame:
    """Flag the rows in each file's first split and rebind the DataFrame to the caller's session."""
    flagged_lines = text_df.withColumn(
        "in_first_split", F.col("_metadata.file_block_start") == 0
    )
    plan = flagged_lines.withColumnRenamed("value", "line_text")._jdf.logicalPlan()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


def _is_first_line() -> Column:
    # The lower 33 bits of this ID are the row index within the partition.
    return (F.monotonically_increasing_id() % (1 << 33) == 0) & F.col("in_first_split")
