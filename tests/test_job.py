"""Tests for the CSV metrics job, its outputs, and the related batch, ingestion and benchmark jobs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall import MetricRequest, metrics_from_log
from footfall.cli import main
from footfall.jobs import metrics_job
from footfall.jobs.ingest import ValidatedEvents
from footfall.jobs.metrics_job import read_result
from footfall.jobs.request_batch import run_requests
from footfall.jobs.tuning import (
    compare_layouts,
    compare_partitionings,
    write_amplified_log,
)
from footfall.operators.amplify import build_user_copier
from footfall.queries.files import (
    amplify_event_log,
    layout_comparison,
    partitioning_comparison,
)
from footfall.sinks import csv as sinks
from footfall.sources.tables import read_log, read_table
from tests.support import TODAY, to_multiset, counted_work, days_ago, table

HEADER = "USER_ID,pageview_a_dur,pageview_a_fre_7,pageview_b_dur,pageview_b_fre_7"


@pytest.fixture
def files(tmp_path):
    events = [
        "user,time,page",
        '1,"10/10/2019 08:00",1',
        '1,"01/10/2019 08:00",1',
        ',"11/10/2019 23:59",2',
    ]
    (tmp_path / "events.csv").write_bytes("\r\n".join(events).encode())
    (tmp_path / "lookup.csv").write_text("page,type\n1,a\n2,b\n")
    return str(tmp_path / "events.csv"), str(tmp_path / "lookup.csv")


@pytest.fixture
def run(spark, files, tmp_path):
    def run_job(*extra_args):
        request_args = ["-p", "a, b,", "-m", "fre,dur", "-t", "7", "-d", "12/10/2019"]
        path_args = [
            "--events",
            files[0],
            "--lookup",
            files[1],
            "-o",
            str(tmp_path / "out"),
        ]
        main([*request_args, *path_args, *extra_args], spark)

    return run_job


def read_sorted_lines(path):
    header, *rows = path.read_text(encoding="utf-8").splitlines()
    return [header, *sorted(rows)]


def test_job_writes_part_files_and_merged_csv(run, tmp_path):
    run()
    parts = [read_sorted_lines(part) for part in (tmp_path / "out").glob("part-*")]
    assert {part[0] for part in parts} == {HEADER}
    assert sorted(row for part in parts for row in part[1:]) == [",,0,1,1", "1,2,1,,0"]
    assert read_sorted_lines(tmp_path / "out.csv") == [HEADER, ",,0,1,1", "1,2,1,,0"]
    assert not list(tmp_path.glob(".staging-*"))


def test_rerun_after_failure_overwrites_output(run, tmp_path):
    run()
    (tmp_path / "out" / "_temporary").mkdir()
    run("-d", "1/1/2000", "--adaptive")
    assert [read_sorted_lines(part) for part in (tmp_path / "out").glob("part-*")] == [
        [HEADER]
    ]
    assert read_sorted_lines(tmp_path / "out.csv") == [HEADER]


def test_job_applies_partition_count_and_restores_session_config(spark, run, tmp_path):
    run("-np", "1", "--folder-only")
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert not (tmp_path / "out.csv").exists()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_invalid_request_is_rejected_before_reading_data(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("-t", "a week", "--events", "no such file")
    assert "bad_window" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("target", [".", "events.csv"])
def test_job_does_not_overwrite_unrelated_paths(run, tmp_path, target):
    with pytest.raises(FileExistsError):
        run("-o", str(tmp_path / target))
    assert (tmp_path / "events.csv").is_file()


@pytest.mark.parametrize("rows", [0, 1000])
def test_merges_part_files_with_single_header(spark, tmp_path, rows):
    target = tmp_path / "joined file.csv"
    target.write_text("an earlier export\n" * 2000)

    users = spark.range(rows, numPartitions=7).toDF("user_id")
    metrics = users.withColumn('é, "x"\ny', F.lit(1))
    sinks.write_metrics_csv(metrics, str(tmp_path / "parts"))
    sinks.merge_csv_parts(spark, str(tmp_path / "parts"), str(target))

    header = 'USER_ID,"é, ""x""\ny"\n'
    text = target.read_text(encoding="utf-8")
    assert text.startswith(header)
    assert sorted(text.removeprefix(header).splitlines()) == sorted(
        f"{user},1" for user in range(rows)
    )


def test_partitioning_benchmark_reports_timings_and_equal_row_counts(
    spark, files, tmp_path
):
    request = MetricRequest(["a", "b"], ["dur"], [], TODAY)
    rows = compare_partitionings(
        spark, *files, request, str(tmp_path / "out"), [None, 3], runs=2
    ).collect()
    assert {(row.n_partitions, row.runs, row.result_rows) for row in rows} == {
        (None, 2, 2),
        (3, 2, 2),
    }
    assert all(
        0 < row.min_seconds <= row.median_seconds <= row.max_seconds for row in rows
    )
    assert min(row.slowdown for row in rows) == 1


def test_partitioning_comparison_runs_every_reported_setting(
    spark, awkward_dir, monkeypatch
):
    write_counts = Counter()

    def write_and_count(metrics, path):
        write_counts[
            spark.conf.get("spark.sql.shuffle.partitions"), path.rpartition("/")[2]
        ] += 1
        sinks.write_metrics_csv(metrics, path)

    monkeypatch.setattr(metrics_job, "write_metrics_csv", write_and_count)
    rows = partitioning_comparison(spark, awkward_dir).collect()
    assert {(row.n_partitions, row.runs) for row in rows} == {
        (count, 5) for count in (None, 8, 16, 32, 64)
    }
    assert len({row.result_rows for row in rows}) == 1
    assert write_counts == {("8", "adaptive"): 5} | {
        (count, count): 5 for count in ("8", "16", "32", "64")
    }


def test_layout_comparison_reports_same_row_count_for_every_layout(spark, awkward_dir):
    rows = layout_comparison(spark, awkward_dir).collect()
    assert [row.runs for row in rows] == [3] * 5
    assert len({row.result_rows for row in rows} - {0}) == 1


def test_rerun_removes_stale_rows_when_request_becomes_invalid(spark, tmp_path):
    log = table(spark, "page_views", [(1, days_ago(1), 1)]), table(
        spark, "page_lookup", [(1, "a")]
    )
    for date, expected in (("12/10/2019", 1), ("32/10/2019", 0)):
        requests = table(
            spark, "metric_requests", [(7, "a", "dur", "1", date, None, None)]
        )
        run_requests(requests, *log, str(tmp_path))
        assert spark.read.csv(f"{tmp_path}/results", header=True).count() == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_layout_benchmark_reports_timings_and_equal_results(
    spark, request, tmp_path, tables
):
    log = read_log(spark, request.getfixturevalue(tables))
    metric_request = MetricRequest(["news", "movies"], ["dur", "fre"], [30], TODAY)
    expected = to_multiset(metrics_from_log(*log, metric_request))
    rows = compare_layouts(*log, metric_request, str(tmp_path), runs=1).collect()
    assert {row.layout for row in rows} == {
        "as_given",
        "parquet",
        "by_date",
        "rollup",
        "by_user",
    }
    for row in rows:
        assert (row.result_rows, row.build_seconds > 0) == (
            len(expected),
            row.layout != "as_given",
        )
        assert (
            to_multiset(
                read_result(
                    spark, str(tmp_path / "results" / row.layout), metric_request
                )
            )
            == expected
        )


def test_batch_partitions_results_by_request_and_reports_invalid_requests(
    spark, tmp_path
):
    requests = [
        (1, "tv.guide, théâtre", "dur", "", "12/10/2019", None, None),
        (2, "a", "dur", "", "", None, None),
    ]
    requests = table(spark, "metric_requests", requests)
    lookup = table(spark, "page_lookup", [(1, "théâtre")])
    for age in (3, 4):
        views = table(spark, "page_views", [(9, days_ago(age), 1)])
        totals = run_requests(requests, views, lookup, str(tmp_path))

    (part,) = (tmp_path / "results").glob("*/part-*")
    assert part.parent.name == "request_id=1"
    assert read_sorted_lines(part) == [
        "USER_ID,pageview_tv.guide_dur,pageview_théâtre_dur",
        "9,,4",
    ]
    assert to_multiset(
        totals.select("column_no", "result_rows", "total")
    ) == to_multiset([(1, 1, 0), (2, 1, 4)])
    report = spark.read.parquet(str(tmp_path / "requests")).select(
        "request_id", "status"
    )
    assert to_multiset(report) == to_multiset([(1, "ok"), (2, "bad_date")])


def test_every_validated_line_is_accepted_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    raw_lines = [
        "header",
        '1,"02/01/2019 10:00",3',
        " ",
        '1,"02/01/2019 10:00",3,',
        "x,y,z",
        "1,y,z",
    ]
    lines = table(
        spark, "fact_csv_lines", [("f", *line) for line in enumerate(raw_lines, 1)]
    )
    validated = ValidatedEvents(spark, str(tmp_path))
    for _ in range(2):
        validated.replace(lines)
    assert to_multiset(validated.events()) == to_multiset([(1, dt.date(2019, 1, 2), 3)])
    reasons = validated.quarantine().select("line_no", "reason")
    assert to_multiset(reasons) == to_multiset(
        [(4, "field_count"), (5, "bad_user"), (6, "bad_date")]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_amplified_log_copies_have_disjoint_user_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_counts = Counter(
        row.user_id for row in read_table(spark, data_dir, "page_views").collect()
    )
    rows = amplify_event_log(spark, data_dir).collect()
    assert to_multiset(
        (row.copy_no, row.source_user_id, row.views) for row in rows
    ) == to_multiset(
        (copy_no, *user_and_count)
        for copy_no in range(4)
        for user_and_count in source_counts.items()
    )
    unchanged = [row for row in rows if row.copy_no == 0 or row.source_user_id is None]
    assert all(row.user_id == row.source_user_id for row in unchanged)
    assert len({row.user_id for row in rows} - {None}) == 4 * len(
        source_counts.keys() - {None}
    )
    assert to_multiset(amplify_event_log(spark, data_dir)) == to_multiset(rows)


def test_amplification_scans_source_twice_and_output_once(spark, small_dir, tmp_path):
    views = read_table(spark, small_dir, "page_views")
    with counted_work(spark) as task_metrics:
        rows = write_amplified_log(views, str(tmp_path), copies=3).collect()
    assert sum(row.views for row in rows) == 3 * views.count()
    header_count = len(list(tmp_path.glob("copy_no=*/part-*")))
    assert task_metrics["rows_read"] == (2 + 3) * views.count() + header_count


@pytest.mark.parametrize(
    "users",
    [[], [None, None], [-5, -5, -1, 0, 2**40, None], [-(2**63), 0, 0, 2**63 - 1, None]],
)
def test_generated_user_ids_map_back_to_source_ids(spark, tmp_path, users):
    views = table(spark, "page_views", [(user, None, None) for user in users])
    id_counts = to_multiset(
        build_user_copier(views, 3)(views).select(
            "copy_no", "source_user_id", "user_id"
        )
    )
    assert to_multiset(
        write_amplified_log(views, str(tmp_path), copies=3)
    ) == to_multiset((*ids, n) for ids, n in id_counts.items())


def test_hashed_user_id_is_regenerated_on_collision(spark):
    def build_id_mapping(users):
        views = table(spark, "page_views", [(user, None, None) for user in users])
        rows = build_user_copier(views, 2)(views).collect()
        return {(row.copy_no, row.source_user_id): row.user_id for row in rows}

    users = [-(2**63), 2**63 - 1, 5]
    colliding_id = build_id_mapping(users)[1, 5]
    id_mapping = build_id_mapping([*users, colliding_id])
    assert id_mapping[0, colliding_id] == colliding_id
    assert len(set(id_mapping.values())) == 8
