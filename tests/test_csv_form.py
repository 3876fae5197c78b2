"""Compare the CSV readers with a reference parser on every combination of synthetic valid and malformed fields."""

import datetime as dt
import re
from itertools import product

import pytest

from footfall.operators.quality import check_event_lines
from footfall.plans.settings import session_settings
from footfall.sources.csv import read_event_csv, read_lookup_csv, stream_event_csv
from footfall.streaming.ingest import CsvIngestion
from footfall.streaming.runner import StreamOptions, await_all
from tests.support import to_multiset, table

TIME = "29/02/2016 23:59"
IDS = [
    "7",
    '"7"',
    "-07",
    "",
    '""',
    " 7",
    '"7 "',
    '7"',
    '"7,7"',
    "7\\",
    "#7",
    "７",
    "\t",
]
TIMES = [
    TIME,
    f'"{TIME}"',
    f' "{TIME}"',
    f'"{TIME} "',
    '"29/02/2016, 23:59"',
    '"29/02/2017 23:59"',
    "",
]
TYPES = ["news", '"a, b"', '" a "', ' "a"', 'a"b', "é\u0301", "\\N", "null"]
TYPES += [" ", "\t", '""', "\u2028", "\x85"]


def generate_malformed_lines(*columns):
    """Build a line for each field combination, append an extra field, and return all distinct prefixes."""
    full_lines = (",".join(fields) + ',"x,y"' for fields in product(*columns))
    return sorted({line[:end] for line in full_lines for end in range(len(line) + 1)})


def split_fields(line):
    return [
        quoted or unquoted
        for quoted, unquoted in re.findall(r',(?:"([^"]*)"?|([^,]*))', f",{line}")
    ]


def parse_id(text):
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) else None


def parse_event(line):
    user_id, timestamp, page_id, *_ = *split_fields(line), "", ""
    return (
        parse_id(user_id),
        dt.date(2016, 2, 29) if timestamp == TIME else None,
        parse_id(page_id),
    )


def write_file(path, *lines):
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())


def make_line_archive(spark, lines):
    return table(spark, "lookup_csv_lines", list(enumerate(["header", *lines], 1)))


@pytest.fixture(scope="module")
def event_lines():
    return generate_malformed_lines(IDS, TIMES, IDS)


def test_read_event_csv_matches_reference_parser(spark, tmp_path, event_lines):
    write_file(tmp_path / "events.csv", "header", *event_lines)
    expected = [parse_event(line) for line in event_lines if line.strip(" ")]
    assert to_multiset(read_event_csv(spark, str(tmp_path))) == to_multiset(expected)


def test_check_event_lines_reports_rejection_reasons(spark, event_lines):
    def get_rejection_reason(line):
        if len(split_fields(line)) != 3:
            return "field_count"
        field_checks = zip(
            ("bad_user", "bad_date", "bad_page"), parse_event(line), strict=True
        )
        return next((reason for reason, value in field_checks if value is None), None)

    checked_df = check_event_lines(make_line_archive(spark, event_lines)).select(
        "line_text", "reason"
    )
    assert dict(checked_df.collect()) == {
        line: get_rejection_reason(line) for line in event_lines if line.strip(" ")
    }


def test_read_lookup_csv_matches_reference_parser(spark, tmp_path):
    lines = generate_malformed_lines(IDS, TYPES)
    write_file(tmp_path / "lookup.csv", "header", *lines)
    rows = ([*split_fields(line), ""] for line in lines if line.strip(" "))
    expected = [
        (parse_id(page_id), page_type or None) for page_id, page_type, *_ in rows
    ]
    assert to_multiset(read_lookup_csv(spark, str(tmp_path))) == to_multiset(expected)


def test_skips_header_by_position_without_losing_data_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    day = dt.date(2016, 2, 29)
    input_dir.mkdir()
    for i, header in enumerate(["", "  ", "\t", f"3,{TIME},3", "a,b,c"]):
        write_file(input_dir / f"{i}.csv", header, f"{i},{TIME},{i}")
    wide_lines = [f'8,"{TIME}",8' + "," * 200_000, '9,"a,b",9' + ",x" * 200_000]
    write_file(input_dir / "odd.csv", "header", "\t", "", " ", *wide_lines)
    write_file(input_dir / "empty.csv")
    expected_events = [(i, day, i) for i in (0, 1, 2, 3, 4, 8)] + [
        (None, None, None),
        (9, None, 9),
    ]
    expected_lookup = [(i, TIME) for i in (0, 1, 2, 3, 4, 8)] + [
        (None, None),
        (9, "a,b"),
    ]

    # These settings ask Spark to read all files in one task.
    with session_settings(
        spark,
        {"spark.sql.files.openCostInBytes": 0, "spark.sql.files.maxPartitionNum": 1},
    ):
        assert to_multiset(read_event_csv(spark, str(input_dir))) == to_multiset(
            expected_events
        )
        assert to_multiset(
            read_event_csv(spark, str(input_dir)).coalesce(1).filter("user_id = 3")
        ) == to_multiset([(3, day, 3)])
        assert to_multiset(read_lookup_csv(spark, str(input_dir))) == to_multiset(
            expected_lookup
        )
        ingestion = CsvIngestion(spark, str(tmp_path / "log"))
        await_all(
            ingestion.start(stream_event_csv(spark, str(input_dir)), StreamOptions())
        )
    assert to_multiset(ingestion.read().drop("file_name")) == to_multiset(
        expected_events
    )
