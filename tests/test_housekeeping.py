"""Tests for erasure, retention and compaction: partition rewrites, file cleanup and failure recovery."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from footfall import MetricRequest
from footfall.cli import main
from footfall.jobs.erasure import UserData
from footfall.jobs.event_store import FeedStore
from footfall.jobs.retention import RetainedLog
from footfall.plans.settings import session_settings
from footfall.storage.partitioned import PartitionedTable
from footfall.storage.versioned import VersionedTable
from tests.support import TODAY, Stopped, to_multiset, counted_work, days_ago, table


@pytest.fixture
def lookup(spark):
    return table(spark, "page_lookup", [(1, "news")])


def list_data_files(directory, age=None):
    partition = "*" if age is None else f"*={days_ago(age).date()}"
    return set(directory.glob(f"**/{partition}/write=*/part-*"))


def test_erasure_resumes_after_failure_and_deletes_user_data_from_disk(
    spark, lookup, tmp_path, stop_before_marker
):
    views = [
        (0, days_ago(1), 1),
        (0, None, 1),
        (0, days_ago(2), 1),
        (None, days_ago(2), 1),
        (3, days_ago(3), 1),
    ]
    requests = [
        (1, 0, days_ago(9)),
        (2, 0, days_ago(9)),
        (3, None, days_ago(9)),
        (4, 404, days_ago(9)),
    ]
    requests = table(
        spark, "erasure_requests", [*requests, (5, 3, days_ago(-1, "00:00"))]
    )
    user_data = UserData(
        spark, str(tmp_path), MetricRequest(["news"], ["dur"], [], TODAY)
    )
    user_data.build(table(spark, "page_views", views), lookup)
    unaffected_files = list_data_files(tmp_path, age=3)

    stop_before_marker("by_day/_commits")
    with pytest.raises(Stopped):
        user_data.erase(requests, TODAY)
    assert user_data.erase(requests, TODAY) == []

    files = list_data_files(tmp_path)
    assert to_multiset(user_data.holdings()) == to_multiset(
        [(None, 1, 1, 1, 2), (3, 1, 1, 1, 3)]
    )
    assert {
        user
        for file in files
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    } == {None, 3}
    assert len(unaffected_files) == 2 and unaffected_files < files
    assert not list(tmp_path.glob(f"**/*={days_ago(1).date()}"))
    user_data.erase(requests, TODAY)
    assert list_data_files(tmp_path) == files


def test_erasure_runs_share_one_search_scan_and_do_not_shuffle_stored_rows(
    spark, lookup, tmp_path
):
    views = [(user, days_ago(1 + user % 2), 1) for user in range(1000)]
    requests = table(
        spark,
        "erasure_requests",
        [(user, user, days_ago(user // 2)) for user in range(4)],
    )
    user_data = UserData(
        spark, str(tmp_path), MetricRequest(["news"], ["dur"], [], TODAY)
    )
    user_data.build(table(spark, "page_views", views), lookup)
    stored_row_count = 3 * len(views)

    with counted_work(spark) as task_metrics:
        user_data.erase(requests, [days_ago(1).date(), TODAY])
    # One scan to find the affected partitions, plus one per run to rewrite them.
    assert 2 * stored_row_count < task_metrics["rows_read"] < 3.1 * stored_row_count
    assert task_metrics["rows_shuffled"] < 0.1 * stored_row_count
    assert to_multiset(user_data.holdings().select("user_id")) == to_multiset(
        (user,) for user in range(4, 1000)
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_erasure_run_rewrites_only_affected_partitions(
    spark, lookup, tmp_path, stop_before_marker, broadcast_limit
):
    retained_views = [
        (user, days_ago(age), 1) for user in (None, 5, 5, 6, 7) for age in (1, 2)
    ]
    views = [*retained_views, (1, days_ago(1), 1), (2, days_ago(2), None), (2, None, 1)]
    requests = [
        (1, 1, days_ago(0)),
        (2, 1, days_ago(9)),
        (3, 2, days_ago(0)),
        (3, 2, days_ago(0)),
    ]
    requests = table(
        spark,
        "erasure_requests",
        [*requests, (4, None, days_ago(9)), (5, 5, None), (6, 6, days_ago(-1))],
    )
    user_data = UserData(
        spark, str(tmp_path), MetricRequest(["news"], ["dur"], [], TODAY)
    )
    user_data.build(table(spark, "page_views", views), lookup)
    run_dates = [TODAY, days_ago(9).date()]
    unaffected_files = list_data_files(tmp_path / "rollup", age=2)
    assert user_data.erase(requests, []) == []

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        stop_before_marker("log/_commits/00000003")
        with pytest.raises(Stopped):
            user_data.erase(requests, run_dates)
        assert {row.user_id for row in user_data.holdings().collect()} == {
            None,
            2,
            5,
            6,
            7,
        }
        files_after_first_run = list_data_files(tmp_path, age=1)
        assert user_data.erase(requests, run_dates) == []

    assert (
        len(files_after_first_run) == 2
        and list_data_files(tmp_path, age=1) == files_after_first_run
    )
    assert list_data_files(tmp_path / "rollup", age=2) == unaffected_files
    assert len(list_data_files(tmp_path / "log")) == 2
    assert to_multiset(user_data.holdings()) == to_multiset(
        [(None, 2, 2, 2, 1), (5, 4, 2, 4, 1), (6, 2, 2, 2, 1), (7, 2, 2, 2, 1)]
    )


@pytest.mark.parametrize("stopped_table", ["summary", "log"])
def test_expiry_counts_each_view_exactly_once(
    spark, lookup, tmp_path, stop_before_marker, stopped_table
):
    views = [(1, days_ago(age), 1) for age in (9, 10, 10, 30)] + [
        (2, days_ago(20), 1),
        (3, None, 1),
    ]
    store = RetainedLog(spark, str(tmp_path))
    store.build(table(spark, "page_views", views))
    unexpired_files = list_data_files(tmp_path, age=9)
    store.expire(TODAY, keep_days=25)

    stop_before_marker(f"{stopped_table}/_commits")
    with pytest.raises(Stopped):
        store.expire(TODAY, keep_days=10)
    assert to_multiset(
        store.metrics(lookup, TODAY, [10]).drop("expired_views")
    ) == to_multiset([(1, "news", 9, 1), (2, "news", 20, 0)])

    store.expire(TODAY, keep_days=10)
    files = list_data_files(tmp_path)
    store.expire(TODAY, keep_days=10)
    assert list_data_files(tmp_path) == files > unexpired_files
    assert (
        len(list(tmp_path.glob("log/event_date=*")))
        == store.summary.read().count()
        == 2
    )
    assert to_multiset(store.metrics(lookup, TODAY, [10])) == to_multiset(
        [(1, "news", 9, 1, 3), (2, "news", 20, 0, 1)]
    )
    with pytest.raises(ValueError, match="expired"):
        store.metrics(lookup, TODAY, [11])


def test_compaction_minimizes_file_count_and_respects_retention_period(
    spark, tmp_path, stop_before_marker
):
    ages = (
        [(9, load_age) for load_age in (1, 1, 2, 3, 4, 5, 6)]
        + [(8, 1)] * 4
        + [(7, 1), (7, 2), (7, 2), (7, 2)]
    )
    feed = [
        (n, days_ago(load_age), n, f"{days_ago(event_age):%Y-%m-%d %H:%M}", 1)
        for n, (event_age, load_age) in enumerate(ages)
    ]
    store = FeedStore(spark, str(tmp_path))
    store.add_loads(table(spark, "view_feed", feed), TODAY, files_per_load=True)
    expected_rows = to_multiset(store.read())
    already_compact_files = list_data_files(tmp_path, age=7)

    stop_before_marker("_commits")
    with pytest.raises(Stopped):
        store.compact(rows_per_file=3)
    assert to_multiset(store.read()) == expected_rows
    assert store.compact(rows_per_file=3) == ["2019-10-03", "2019-10-04"]

    # Files from the loads, the interrupted run and the completed run are all within the retention period.
    store.table.purge(dt.timedelta(days=1))
    assert list(store.table.files_on_disk().values()) == [6 + 3 + 3, 1 + 2 + 2, 2]
    store.table.purge()
    assert sorted(
        pq.read_metadata(file).num_rows for file in list_data_files(tmp_path, age=9)
    ) == [1, 3, 3]
    assert list_data_files(tmp_path, age=7) == already_compact_files
    assert (store.compact(rows_per_file=3), to_multiset(store.read())) == (
        [],
        expected_rows,
    )


def test_expire_command_lists_files_from_previous_runs_without_deleting_them(
    spark, tmp_path, capsys
):
    table(
        spark, "page_views", [(1, days_ago(age), 1) for age in (5, 50)]
    ).write.parquet(f"{tmp_path}/views")
    command = f"expire-views --events {tmp_path}/views --events-format parquet --store {tmp_path}/store"
    for retention_days in (30, 3):
        main(
            f"{command} --today 12/10/2019 --keep-days {retention_days}".split(), spark
        )

    (expired_file,) = list_data_files(tmp_path / "store/log")
    listed_paths = capsys.readouterr().out.splitlines()
    assert len(listed_paths) == 2 and listed_paths[0] == str(expired_file.parent)
    assert RetainedLog(spark, f"{tmp_path}/store").log.read().count() == 0


def test_erasure_and_compaction_commands_run(spark, awkward_dir, tmp_path, capsys):
    event_args = f"--events {awkward_dir}/page_views.parquet --events-format parquet"
    lookup_args = f"--lookup {awkward_dir}/page_lookup.parquet --lookup-format parquet"
    erasure_args = (
        f"--erasures {awkward_dir}/erasure_requests.parquet --through 1/1/2020"
    )
    main(
        f"erase-users -p news -m dur -t 1 -d 12/10/2019 {event_args} {lookup_args} {erasure_args} --store {tmp_path}/a".split(),
        spark,
    )
    main(f"compact-feed --store {tmp_path}/b".split(), spark)
    assert capsys.readouterr().out == ""
    requests = spark.read.parquet(f"{awkward_dir}/erasure_requests.parquet")
    assert spark.read.parquet(f"{tmp_path}/a/log").join(requests, "user_id").isEmpty()


def test_lists_superseded_versions_and_partitions_after_retention_period(
    spark, tmp_path, capsys
):
    df = spark.range(2).selectExpr("id", "7L AS bucket")
    versioned = VersionedTable(spark, str(tmp_path), df.schema)
    partitioned = PartitionedTable(spark, f"{tmp_path}/a/b", df.schema, "bucket")
    for progress in (1, 2):
        versioned.replace(df, progress)
        partitioned.replace(["7"], df, progress)

    main(f"list-superseded --store {tmp_path}".split(), spark)
    assert capsys.readouterr().out == ""
    main(f"list-superseded --store {tmp_path} --keep-hours 0".split(), spark)
    (superseded_dir,) = partitioned.superseded_folders()
    assert capsys.readouterr().out.splitlines() == [
        f"{tmp_path}/version=1",
        superseded_dir,
    ]
