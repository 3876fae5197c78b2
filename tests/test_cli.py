"""End-to-end CLI tests: run commands as a scheduler would and compare their output with the reference SQL."""

import shutil

import pytest

from footfall.cli import COMMANDS, main
from footfall.jobs.ingest import ValidatedEvents
from footfall.jobs.metrics_job import read_result
from footfall.jobs.restate import LateViewRestatement, LookupEditRestatement
from footfall.queries import files, profiles, stores, streams
from footfall.queries.presets import MAIN_TYPES, SHORT_WINDOWS, build_rf_request
from footfall.queries.sql_parts import MESSAGES_SQL
from footfall.sources.csv import read_event_csv
from footfall.sources.tables import read_table
from tests.support import TODAY, assert_matches_sql

RF_ARGS = "-p news,movies -m dur,fre"


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def run(spark, awkward_dir, store):
    """Return a CLI runner that expands placeholders such as ``{events}`` and ``{store}`` into options."""
    options = {
        "events": f"--events {awkward_dir}/page_views.parquet --events-format parquet",
        "lookup": f"--lookup {awkward_dir}/page_lookup.parquet --lookup-format parquet",
        "feed": f"--feed {awkward_dir}/view_feed.parquet",
        "store": f"--store {store}",
    }
    return lambda *args: main(
        " ".join(args).format(tables=awkward_dir, **options).split(), spark
    )


@pytest.fixture
def exported(spark, run, tmp_path):
    """Return a function that runs a command and reads the table it exports."""

    def run_and_read(*args):
        run(*args, f"--export {tmp_path}/export")
        return spark.read.parquet(f"{tmp_path}/export")

    return run_and_read


@pytest.fixture
def check(awkward_dir):
    return lambda df, sql: assert_matches_sql(df, awkward_dir, sql)


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load-feed {feed} {store} --through 31/02/2019", "not in the calendar"),
        ("stream-alerts --window 1 --inbox nowhere {store}", "under two days"),
        ("amplify --copies 0", "not a positive integer"),
        ("report no_such_query --tables {tables}", "invalid choice"),
        ("-p a -m dur -t 1 -d 1/1/2019 -np 4 --adaptive", "exclude each other"),
        ("ask-rollup -p a -m dur -t 1 -d 1/1/2019 {store}", "holds no rollup"),
    ],
)
def test_rejects_invalid_options(run, tmp_path, capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_report_writes_parquet_table(spark, run, check, store):
    run("report lookup_audit --tables {tables} -o", store)
    check(spark.read.parquet(store), profiles.LOOKUP_AUDIT_SQL)


def test_request_batch_writes_control_totals(spark, run, check, store):
    run(
        "requests --requests {tables}/metric_requests.parquet {events} {lookup} -o",
        store,
    )
    check(spark.read.parquet(f"{store}/totals"), files.RF_REQUEST_BATCH_SQL)


def test_stream_csv_ingests_amplified_log(spark, run, exported, awkward_dir, tmp_path):
    run("amplify {events} --copies 3 -o", f"{tmp_path}/large")
    n_views = read_table(spark, awkward_dir, "page_views").count()
    assert read_event_csv(spark, f"{tmp_path}/large").count() == 3 * n_views
    assert (
        exported("stream-csv {store} --inbox", f"{tmp_path}/large/copy_no=2").count()
        == n_views
    )


def test_check_lines_quarantines_invalid_lines(spark, run, check, store):
    run("check-lines --lines {tables}/fact_csv_lines.parquet {store}")
    check(ValidatedEvents(spark, store).quarantine(), files.EVENT_CSV_QUARANTINE_SQL)


def test_load_feed_ingests_messages(exported, check):
    messages_df = exported("load-feed {feed} {store} --through 1/1/2020")
    check(messages_df.select("message_id"), f"SELECT message_id FROM {MESSAGES_SQL}")


def test_builds_queries_and_merges_rollup(spark, run, exported, check, tmp_path):
    check(exported("build-rollup {events} {lookup} {store}"), stores.DAILY_ROLLUP_SQL)
    run("ask-rollup {store}", RF_ARGS, f"-t 365,730 -d 12/10/2017 -o {tmp_path}/answer")
    result_df = read_result(
        spark, f"{tmp_path}/answer", build_rf_request(SHORT_WINDOWS)
    )
    check(result_df, stores.RF_METRICS_FROM_DATE_STORE_SQL)
    check(
        exported("merge-feed {feed} {lookup} {store} --through 1/1/2020"),
        stores.DAILY_ROLLUP_MERGE_SQL,
    )


def test_nightly_refresh_reads_date_store_and_rejects_changed_settings(
    run, exported, check, tmp_path, capsys
):
    run("store-events {events} --store", f"{tmp_path}/log")
    refresh_args = (
        "refresh {lookup} {store}",
        RF_ARGS,
        f"--events {tmp_path}/log --events-format date-store",
    )
    for day in (11, 12):
        run(*refresh_args, f"-t 365,730 -d {day}/10/2019")
    with pytest.raises(SystemExit):
        run(*refresh_args, "-t 365,731 -d 13/10/2019")
    assert "other settings" in capsys.readouterr().err
    check(
        exported(*refresh_args, "-t 365,730 -d 12/10/2019"), stores.RF_DAILY_REFRESH_SQL
    )


def test_backfill_covers_months_in_date_range(exported, check):
    request_args = f"{RF_ARGS} -t 30,365 --since 2/10/2018 -d 1/10/2019"
    check(
        exported("backfill {events} {lookup} {store}", request_args),
        stores.RF_BACKFILL_MONTHLY_SQL,
    )


def test_late_views_are_restated(spark, run, check, store):
    for cutoff_date in ("11/10/2019", "1/1/2020"):
        request_args = f"{RF_ARGS} -t 365 -d 12/10/2019 --through {cutoff_date}"
        run("restate-late-views {events} {lookup} {feed} {store}", request_args)
    restatement = LateViewRestatement(spark, store, MAIN_TYPES, TODAY, [365])
    check(restatement.corrections(), stores.RF_RESTATE_LATE_VIEWS_SQL)


def test_lookup_edits_are_restated(spark, run, check, store):
    edits_option = "--edits {tables}/lookup_edits.parquet"
    for _ in range(2):
        run(
            "restate-edits {events} {lookup} {store}",
            edits_option,
            RF_ARGS,
            "-t 365 -d 12/10/2019",
        )
    restatement = LookupEditRestatement(spark, store, MAIN_TYPES, TODAY, [365])
    check(restatement.corrections(), stores.RF_RESTATE_LOOKUP_EDITS_SQL)


STREAMS = {
    f"stream-metrics {{lookup}} {RF_ARGS} -t 365,730,1460,2920 -d 12/10/2019": streams.STREAM_RF_METRICS_SQL,
    "stream-rollup {lookup}": streams.STREAM_DAILY_ROLLUP_SQL,
    "stream-sliding {lookup} -p news,movies": streams.STREAM_SLIDING_RF_SQL,
    "stream-visits": streams.STREAM_VISITS_SQL,
    "stream-alerts": streams.STREAM_LAPSE_ALERTS_SQL,
    "stream-health {lookup}": streams.STREAM_FEED_HEALTH_SQL,
}


@pytest.mark.parametrize("line", STREAMS, ids=lambda line: line.split()[0])
def test_stream_processes_available_input_files(
    exported, check, awkward_dir, tmp_path, line
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert exported(line, "{store} --inbox", str(input_dir)).isEmpty()
    source_table = "page_views" if line.startswith("stream-metrics") else "view_feed"
    shutil.copy(f"{awkward_dir}/{source_table}.parquet", input_dir)
    check(exported(line, "{store} --inbox", str(input_dir)), STREAMS[line])
