"""Aggregate expressions shared by all metrics."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def recency(age: Column) -> Column:
    """Return the minimum age in the group, or null if all ages are null."""
    return F.min(age).cast("bigint")


def frequency(age: Column, window_days: int) -> Column:
    """Count the views in the group whose age is less than ``window_days``."""
    return sum_views_where(age < window_days)


def sum_views_where(condition: Column) -> Column:
    """Sum ``views`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col("views")).otherwise(0))


def share_of_total(value_col: str, *partition_cols: str) -> Column:
    """Return each row's fraction of the ``value_col`` total within its ``partition_cols`` group.

    Each window partition runs in a single task, so use this on summaries, not view-level or user-level data.
    """
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(*partition_cols))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoting it because page types can contain dots and spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
