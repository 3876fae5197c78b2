"""The shape of the plans: what is pushed down, broadcast and shuffled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall import MetricRequest, metrics_from_log, typed_views
from footfall.jobs.user_store import UserStore
from footfall.models import propagation
from footfall.operators.history import metrics_from_rollup
from footfall.operators.lookup_edits import typed_views_as_of
from footfall.plans.lineage import materialize
from footfall.plans.partitioning import compute_partition_balance, use_user_partitions
from footfall.plans.settings import session_settings
from footfall.plans.sizing import (
    broadcast_if_small,
    estimate_size_bytes,
    estimate_task_count,
)
from footfall.queries import discover_queries
from footfall.queries.profiles import heavy_users, user_partition_balance
from footfall.sources.csv import read_event_csv
from footfall.sources.tables import read_log, read_table
from footfall.storage.workspace import generate_temp_table_name
from tests.support import TODAY, to_multiset, physical_plan, table

REQUEST = MetricRequest(["news", "movies"], ["dur", "fre"], [30, 365], TODAY)
REPORT_MODULES = (".metrics", ".profiles", ".audience")


def test_the_log_is_filtered_in_the_scan_and_shuffled_once_as_partial_sums(
    spark, small_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(metrics_from_log(*read_log(spark, small_dir), REQUEST))
    log_side = plan.partition("BroadcastExchange")[0]
    steps = re.findall(r"HashAggregate|Exchange|BroadcastHashJoin|FileScan", log_side)
    assert steps == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "BroadcastHashJoin",
        "FileScan",
    ]
    assert "LessThan(event_date,2019-10-12T00:00)" in log_side


def find_log_scan_paths(step, above=()):
    """For each scan of the page views in a physical plan, the names of the steps after it."""
    if "page_views" in step.simpleString(100):
        yield above
    children = step.children()
    for position in range(children.size()):
        yield from find_log_scan_paths(
            children.apply(position), (step.nodeName(), *above)
        )


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query.__module__.endswith(REPORT_MODULES)
    ],
    ids=lambda query: query.__name__,
)
def test_views_are_summed_up_before_they_are_moved(
    spark, medium_dir, monkeypatch, query
):
    plans, write = [], DataFrameWriter.parquet

    def note_and_write(writer, path):
        plans.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    # The limit lets the lookup and its edits be broadcast, but not the log.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": 200_000,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, settings | {"spark.sql.adaptive.enabled": False}):
        plans.append(query(spark, medium_dir))
        for df in plans:
            for steps in find_log_scan_paths(df._jdf.queryExecution().executedPlan()):
                assert re.findall("Aggregate|Exchange", " ".join(steps))[:1] != [
                    "Exchange"
                ]


def test_a_lookup_over_the_limit_is_joined_by_shuffle_with_the_same_result(
    spark, small_dir
):
    log = read_log(spark, small_dir)
    expected = to_multiset(metrics_from_log(*log, REQUEST))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        result = metrics_from_log(*log, REQUEST)
        assert to_multiset(result) == expected
        assert "Broadcast" not in physical_plan(result)


def test_the_as_of_join_does_not_shuffle_the_log(spark, small_dir):
    edits = read_table(spark, small_dir, "lookup_edits")
    plan = physical_plan(
        typed_views_as_of(*read_log(spark, small_dir), edits, REQUEST.page_types, TODAY)
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


def test_a_store_split_by_user_answers_without_a_shuffle(spark, small_dir, tmp_path):
    log = read_log(spark, small_dir)
    store = UserStore(spark, generate_temp_table_name("test"), str(tmp_path / "store"))
    for buckets in (2, 3):
        store.rebuild(typed_views(*log), buckets)
    result = metrics_from_rollup(store.read(), REQUEST)
    assert to_multiset(result) == to_multiset(metrics_from_log(*log, REQUEST))
    assert "Exchange" not in physical_plan(result)
    assert len(result.inputFiles()) == 3


def test_only_data_of_known_size_is_marked_for_broadcast(spark):
    unsized = spark.sparkContext.parallelize([(1, "a")]).toDF(
        "web_pageid bigint, webpage_type string"
    )
    pages = unsized.select("web_pageid")
    assert estimate_size_bytes(pages) is None
    assert broadcast_if_small(pages) is pages
    inline = table(spark, "page_lookup", [(1, "a")])
    assert broadcast_if_small(inline) is not inline


def test_partitions_grow_with_the_input(spark):
    eight_tebibytes = spark.range(2**40)
    assert estimate_task_count(spark.range(10)) == 1
    assert estimate_task_count(eight_tebibytes) == 2**17


@pytest.mark.parametrize("partitions", [8, 64])
def test_the_requested_partitions_are_used_whatever_the_size_of_the_log(
    spark, awkward_dir, caplog, partitions
):
    with use_user_partitions(spark.range(2**40), partitions):
        assert (
            metrics_from_log(
                *read_log(spark, awkward_dir), REQUEST
            ).rdd.getNumPartitions()
            == partitions
        )
    assert "consider 8192" in caplog.text


def walk_final_plan(step):
    """The steps that an adaptive plan really ran, those of its subqueries too, but not those it reused."""
    name = step.getClass().getSimpleName()
    yield step.simpleString(100)
    if name == "AdaptiveSparkPlanExec":
        yield from walk_final_plan(step.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from walk_final_plan(step.plan())
    for below in (step.children(), step.subqueries()):
        for position in range(below.size()):
            yield from walk_final_plan(below.apply(position))


def get_executed_nodes(df):
    df.collect()
    return list(walk_final_plan(df._jdf.queryExecution().executedPlan()))


def test_heavy_users_reads_the_log_twice(spark, small_dir):
    steps = get_executed_nodes(heavy_users(spark, small_dir))
    assert sum(step.startswith("FileScan") for step in steps) == 2


def test_a_step_of_type_propagation_reads_the_edges_once_and_moves_only_page_sums(
    spark, small_dir, monkeypatch
):
    last_steps = []

    def watch(df, purpose):
        last_steps[:] = get_executed_nodes(df) if purpose == "page-scores" else []
        return materialize(df, purpose)

    monkeypatch.setattr(propagation, "materialize", watch)
    propagation.propagate_types(*read_log(spark, small_dir), iterations=3)
    assert sum(step.startswith("InMemoryTableScan") for step in last_steps) == 1
    (exchange,) = (step for step in last_steps if step.startswith("Exchange"))
    assert "hashpartitioning(web_pageid" in exchange


def test_csv_times_are_parsed_once_per_line(spark, tmp_path):
    (tmp_path / "events.csv").write_text("header\n")
    lookup = table(spark, "page_lookup", [(1, "news")])
    result = metrics_from_log(read_event_csv(spark, str(tmp_path)), lookup, REQUEST)
    assert physical_plan(result).count("RLIKE") == 1


@pytest.mark.parametrize("partitions", [3, 100])
def test_the_balance_report_describes_a_real_split_by_user(
    spark, awkward_dir, partitions
):
    views = read_table(spark, awkward_dir, "page_views")
    users_in = {number: [] for number in range(partitions)}
    split = views.repartition(partitions, "user_id")
    for number, user in split.select(F.spark_partition_id(), "user_id").collect():
        users_in[number].append(user)
    expected = [
        (number, len(set(users)), len(users)) for number, users in users_in.items()
    ]
    assert to_multiset(compute_partition_balance(views, partitions)) == to_multiset(
        expected
    )


def test_users_are_spread_evenly(spark, medium_dir):
    users = [row.users for row in user_partition_balance(spark, medium_dir).collect()]
    mean = sum(users) / 16
    assert len(users) == 16
    assert all(abs(count - mean) <= 5 * mean**0.5 for count in users)
