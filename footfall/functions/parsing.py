"""Strict parsers for log text fields. Values that do not exactly match the expected format become null."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]

# Timestamp format used in event CSV files.
LOG_TIME_FORMAT = "dd/MM/yyyy HH:mm"

# A field that starts with a quote may contain commas up to the closing quote or the end of the line.
CSV_FIELD = r'(?:"[^"]*+"?+)*+[^,]*+'

_YEAR = r"(?!0000)\d\d\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A{pattern}\z")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CSV_FIELD})"))


def with_leading_fields(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Add a ``fields`` array whose first ``num_fields`` elements match the ``csv_fields`` of ``line_text``.

    Splitting on commas is several times faster, so the regex is only used when that would break a quoted field.
    """
    tokens = [F.get("fields", index) for index in range(num_fields)]
    needs_regex = reduce(
        or_,
        (
            token.startswith('"') & ((token == '"') | ~token.endswith('"'))
            for token in tokens
        ),
    )
    split_df = lines_df.withColumn("fields", F.split("line_text", ",", num_fields + 1))
    return split_df.withColumn(
        "fields",
        F.when(needs_regex, csv_fields(F.col("line_text"))).otherwise(F.col("fields")),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field. Assumes the value has no embedded quotes."""
    unquoted = F.substring_index(F.substring_index(field, '"', 2), '"', -1)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_id(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    # The cast would trim whitespace. Checking the first and last characters rejects it at half the cost of a regex.
    is_unpadded = text.between("+", ":") & F.substring(text, -1, 1).between("0", "9")
    return F.when(is_unpadded, text.try_cast("bigint"))


def parse_log_date(text: Column) -> Column:
    """Parse the date from a valid ``dd/MM/yyyy HH:mm`` timestamp."""
    # Reordering to ISO format and casting validates the date, and is much faster than a date formatter.
    text_bytes = text.cast("binary")
    year, month, day = (
        F.substring(text_bytes, *span).cast("string")
        for span in ((7, 4), (4, 2), (1, 2))
    )
    is_well_formed = matches(text, rf"\d\d/\d\d/{_YEAR} {_HOUR_MINUTE}")
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def parse_feed_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm`` timestamp as ``timestamp_ntz``."""
    return F.when(
        matches(text, rf"{_YEAR}-\d\d-\d\d {_HOUR_MINUTE}"),
        text.try_cast("timestamp_ntz"),
    )


def with_parsed(df: DataFrame, col_name: str, parser: Parser) -> DataFrame:
    """Replace a string column with its parsed value, evaluating the parser once per row.

    The optimizer inlines a projected expression into every filter and join condition that references it,
    which would repeat the parsing. Wrapping the expression in a generator prevents this.
    """
    parsed_col = F.explode(F.array(parser(F.col(col_name)))).alias(col_name)
    return df.select(
        *(parsed_col if column == col_name else column for column in df.columns)
    )
