"""Shared inputs for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.enrich import filter_identified, typed_views
from footfall.operators.metrics import user_type_metrics
from footfall.queries.presets import MAIN_TYPES, REPORT_DATE
from footfall.sinks.csv import EVENT_HEADER, LOOKUP_HEADER
from footfall.sources.line_archive import restore_csv
from footfall.sources.tables import read_log, read_table
from footfall.storage.workspace import working_folder


def restore_event_files(
    spark: SparkSession, data_dir: str, by_file: bool = False
) -> str:
    """Restore the archived event files, and return their directory."""
    path = working_folder(spark, "event-files")
    restore_csv(
        read_table(spark, data_dir, "fact_csv_lines"), path, EVENT_HEADER, by_file
    )
    return path


def restore_lookup_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lookup file, and return its directory."""
    path = working_folder(spark, "lookup-file")
    restore_csv(read_table(spark, data_dir, "lookup_csv_lines"), path, LOOKUP_HEADER)
    return path


def compute_four_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``dur`` and ``fre_1460`` per identified user for news and movies."""
    typed_df = filter_identified(
        typed_views(*read_log(spark, data_dir), MAIN_TYPES, REPORT_DATE)
    )
    return user_type_metrics(typed_df, REPORT_DATE, [1460])
