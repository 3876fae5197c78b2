"""Validation of a table of stored requests, using the same rules as ``JobOptions.parse``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import matches
from footfall.request import (
    COLUMN_PREFIX,
    DATE_PATTERN,
    DEFAULT_OUTPUT,
    DEFAULT_PARTITIONS,
    FREQUENCY,
    INTEGER_PATTERN,
    RECENCY,
    USER_HEADER,
)

# Matches the leading and trailing whitespace that Python's str.strip removes.
_OUTER_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into typed options, output column names and a validation ``status``.

    The status is ``ok`` or the first failed rule. Options may be unusable unless the status is ``ok``.
    """
    parsed = requests.select(
        "request_id",
        _split_tokens("page_type").alias("page_types"),
        _split_tokens("metric_type").alias("metrics"),
        F.transform(_split_tokens("time_window"), _parse_integer).alias("windows"),
        "date_ref",
        _parse_date(F.col("date_ref")).alias("reference_date"),
        _parse_integer(
            F.coalesce("n_partitions", F.lit(str(DEFAULT_PARTITIONS)))
        ).alias("n_partitions"),
        F.coalesce("output_path", F.lit(DEFAULT_OUTPUT)).alias("output_path"),
    ).withColumn(
        "column_names", F.flatten(F.transform("page_types", _metric_column_names))
    )

    has_missing_option = (
        F.isnull("page_types")
        | F.isnull("metrics")
        | F.isnull("windows")
        | F.isnull("date_ref")
    )
    distinct_names = F.array_distinct(
        F.transform("column_names", lambda name: F.lower(name))
    )
    status = (
        F.when(has_missing_option, "missing_option")
        .when(F.exists("windows", lambda window: window.isNull()), "bad_window")
        .when(F.isnull("reference_date"), "bad_date")
        .when(F.zeroifnull("n_partitions") < 1, "bad_partitions")
        .when(F.size("column_names") == 0, "no_columns")
        .when(F.size(distinct_names) < F.size("column_names"), "repeated_column")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("date_ref")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's status and, for valid requests, the settings and output header line."""
    is_valid = F.col("status") == "ok"
    setting_columns = ("reference_date", "n_partitions", "output_path")
    return parse_requests(requests).select(
        "request_id",
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in setting_columns),
        F.when(is_valid, F.concat_ws(",", F.lit(USER_HEADER), "column_names")).alias(
            "header"
        ),
    )


def _split_tokens(column_name: str) -> Column:
    trimmed = F.transform(
        F.split(column_name, ","),
        lambda token: F.regexp_replace(token, _OUTER_SPACE, ""),
    )
    return F.array_remove(trimmed, "")


def _parse_integer(text: Column) -> Column:
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("int"))


def _parse_date(text: Column) -> Column:
    iso_date = F.regexp_replace(text, DATE_PATTERN, "$3-$2-$1")
    return F.when(matches(text, DATE_PATTERN), iso_date.try_cast("date"))


def _metric_column_names(page_type: Column) -> Column:
    def build_name_if_requested(metric: str, *suffixes: Column) -> Column:
        name = F.concat_ws(
            "_", F.lit(COLUMN_PREFIX), page_type, F.lit(metric), *suffixes
        )
        return F.when(F.array_contains("metrics", metric), name)

    frequency_names = F.transform(
        "windows",
        lambda window: build_name_if_requested(FREQUENCY, window.cast("string")),
    )
    return F.array_compact(
        F.concat(F.array(build_name_if_requested(RECENCY)), frequency_names)
    )
