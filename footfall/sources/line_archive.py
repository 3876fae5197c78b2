"""CSV files archived as tables with one row per line: ``line_no``, ``line_text`` and optionally ``file_name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sinks.folders import safe_overwrite_writer

# Use Unicode noncharacters for all CSV special characters so that lines are written verbatim.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
    "comment": "\ufdd0",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def filter_archived_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines from the archived lines."""
    return lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))


def restore_csv(
    lines: DataFrame, path: str, header: str, by_file: bool = False
) -> None:
    """Write archived lines back to CSV files with CRLF line endings.

    Each task writes its lines to a part file with its own header, which avoids a shuffle and spreads large
    files across tasks. With ``by_file``, the output is partitioned into ``file_name=<name>`` directories.
    """
    partition_cols = ["file_name"] if by_file else []
    output_df = lines.filter(F.col("line_no") != 1).select(
        *partition_cols, F.col("line_text").alias(header)
    )
    safe_overwrite_writer(output_df, path).partitionBy(partition_cols).options(
        header=True, lineSep="\r\n", **_VERBATIM_CSV_OPTIONS
    ).csv(path)
