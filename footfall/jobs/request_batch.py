"""Batch execution of stored requests with a single scan of the event log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.enrich import typed_views
from footfall.operators.history import daily_counts, metrics_from_rollup
from footfall.operators.requests import parse_requests
from footfall.plans.concurrency import map_concurrently
from footfall.plans.partitioning import materialize_in_small_tasks, use_small_tasks
from footfall.request import MetricRequest
from footfall.sinks.csv import write_metrics_csv
from footfall.sinks.folders import write_table
from footfall.sources.tables import table_from_rows
from footfall.storage.paths import HadoopPath

log = logging.getLogger(__name__)

_TOTALS_SCHEMA = "request_id bigint, column_no int, column_name string, result_rows bigint, total bigint"


def run_requests(
    requests: DataFrame,
    views: DataFrame,
    lookup: DataFrame,
    output: str,
    concurrency: int = 4,
) -> DataFrame:
    """Write each valid request's result to ``<output>/results/request_id=<id>``, overwriting any previous one.

    ``<output>/requests`` lists every request with its status, which explains why any was skipped. The previous
    result of a skipped request is overwritten with an empty one. The log is aggregated once into a shared
    daily rollup, and the requests run against it concurrently.

    Returns control totals read back from the written files: the row count and column sum for each request
    and metric column.
    """
    spark = views.sparkSession
    parsed = parse_requests(requests)
    write_table(parsed, f"{output}/requests")
    parsed = spark.read.schema(parsed.schema).parquet(f"{output}/requests")

    # Each result has its own schema, so each request needs a separate write.
    valid_requests = {}
    for row in parsed.toLocalIterator():
        result_path = f"{output}/results/request_id={row.request_id}"
        if row.status == "ok":
            valid_requests[result_path] = MetricRequest(
                row.page_types, row.metrics, row.windows, row.reference_date
            )
        else:
            log.info("Skipping request %s: %s", row.request_id, row.status)
            if HadoopPath(spark, result_path).exists():
                write_metrics_csv(
                    table_from_rows(spark, [], "user_id bigint"), result_path
                )
    if not valid_requests:
        return table_from_rows(spark, [], _TOTALS_SCHEMA)
    _write_results(valid_requests, views, lookup, concurrency)

    metric_columns = (
        parsed.filter(F.col("status") == "ok")
        .select(
            "request_id", F.posexplode("column_names").alias("position", "column_name")
        )
        .select("request_id", (F.col("position") + 1).alias("column_no"), "column_name")
    )
    totals = _column_totals(spark, f"{output}/results", list(valid_requests))
    return metric_columns.join(totals, ["request_id", "column_no"], "left").fillna(
        0, ["result_rows", "total"]
    )


def _write_results(
    requests: dict[str, MetricRequest],
    views: DataFrame,
    lookup: DataFrame,
    concurrency: int,
) -> None:
    page_types = sorted(
        {name for request in requests.values() for name in request.page_types}
    )
    cutoff = max(request.reference_date for request in requests.values())
    rollup = materialize_in_small_tasks(
        daily_counts(typed_views(views, lookup, page_types, cutoff)), "request-rollup"
    )

    def write_result(result_path: str) -> None:
        write_metrics_csv(
            metrics_from_rollup(rollup, requests[result_path]), result_path
        )

    # Threads share the session config, so apply the settings for wide requests once for the whole batch.
    with use_small_tasks(rollup):
        map_concurrently(views.sparkSession, write_result, requests, concurrency)


def _column_totals(
    spark: SparkSession, base_path: str, result_paths: list[str]
) -> DataFrame:
    """Return the row count and sum per request and column. Reading as text lets all schemas share one scan."""
    lines = (
        spark.read.schema("value string, request_id bigint")
        .option("basePath", base_path)
        .text(result_paths)
    )
    metric_value = F.nullif("field", F.lit("")).cast("bigint")
    return (
        lines.filter(F.col("value").rlike(r"\A-?\d*,"))
        .select(
            "request_id",
            F.posexplode(F.split("value", ",")).alias("column_no", "field"),
        )
        .filter(F.col("column_no") > 0)
        .groupBy("request_id", "column_no")
        .agg(F.count("*").alias("result_rows"), F.sum(metric_value).alias("total"))
    )
