"""Checkpointing, global prefix sums, and unique keys for rows that may have duplicate ids."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.measures import column_named
from footfall.plans.lineage import materialize
from footfall.plans.settings import session_settings
from footfall.plans.sizing import broadcast_if_small

# The composite key that ``to_keyed_rows`` uses to identify and order rows.
KEY = ["id", "copy"]

_MAX_ID = (1 << 63) - 1


def low_disk_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes use zstd and clean up their shuffle files as soon as they finish."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    return session_settings(spark, settings)


def checkpoint_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, where it survives executor loss."""
    with low_disk_writes(df.sparkSession):
        return materialize(df, label)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **amounts: Column
) -> DataFrame:
    """Add a column per keyword argument with its exclusive prefix sum, ordered by ``order_by``.

    Rows are range-partitioned and the ranges are summed in parallel. Only one total per range is moved to
    a single partition and broadcast, and there are no more ranges than shuffle partitions.
    """
    ranged_df = checkpoint_rows(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals_df = ranged_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in amounts
        )
    )
    prefix_sums = {
        name: F.col("_base")[name] + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranged_df.repartitionById(n_partitions, "_range")
        .join(F.broadcast(totals_df.select("_range", offsets.alias("_base"))), "_range")
        .withColumns(prefix_sums)
        .drop("_range", "_base")
    )


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return each document as ``(id, copy, row)``: a unique key and a struct of the original columns.

    Keys increase in document order. ``copy`` is 0 where ``doc_id`` is unique, so a table without duplicates
    is only scanned for its ids. Rows with duplicate or null ids are numbered by a distributed sort.
    """
    keyed_df = docs_df.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.lit(0).cast("bigint").alias("copy"),
        F.struct(*map(column_named, docs_df.columns)).alias("row"),
    )
    dup_ids_df = checkpoint_rows(
        keyed_df.groupBy("id").count().filter("count > 1").select("id"), "shared-ids"
    )
    if dup_ids_df.isEmpty():
        return keyed_df
    dup_ids_df = broadcast_if_small(dup_ids_df)
    dup_rows_df = keyed_df.join(dup_ids_df, "id", "left_semi").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    order_by = ["id", "row.text", F.xxhash64(F.col("row").cast("string")), "copy"]
    numbered_df = with_prefix_sums(
        checkpoint_rows(dup_rows_df, "clashing-rows"), order_by, copy=F.lit(1)
    )
    return keyed_df.join(dup_ids_df, "id", "left_anti").unionByName(
        checkpoint_rows(numbered_df, "numbered-rows")
    )


def to_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return the key, ``doc_id`` and ``text`` of each document."""
    return select_texts(to_keyed_rows(docs_df.select("doc_id", "text")))


def select_texts(df: DataFrame) -> DataFrame:
    """Select the key, ``doc_id`` and ``text`` from keyed rows."""
    return df.select(
        *KEY,
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        F.col("row.text").alias("text")
    )


def from_keyed_rows(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the original columns of keyed rows. ``result_cols`` replace same-named columns or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name: value.alias(name) for name, value in (result_cols or {}).items()}
    )
    return df.select(*columns.values())


def exclude_by_key(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``excluded_df``. A small key set is broadcast to avoid a shuffle."""
    keys_df = checkpoint_rows(excluded_df.select(*KEY), "unwanted-keys")
    return from_keyed_rows(df.join(broadcast_if_small(keys_df), KEY, "left_anti"))
