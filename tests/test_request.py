import datetime as dt
import itertools
import random

import pytest

from footfall import InvalidRequest, JobOptions, MetricRequest
from footfall.operators.requests import validate_requests
from footfall.request import split_list
from tests.support import TODAY, to_multiset, table


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        ("sport , live blog", ["sport", "live blog"]),
        (" 7,,90 ,", ["7", "90"]),
        (" , ", []),
        ("", []),
    ],
)
def test_split_list_trims_whitespace_and_drops_empty_tokens(text, tokens):
    assert split_list(text) == tokens


def test_columns_are_grouped_by_type_with_recency_first_and_windows_in_request_order():
    request = MetricRequest(["b", "a"], ["fre", "unknown", "dur"], [90, 7], TODAY)
    assert [column.name.removeprefix("pageview_") for column in request.columns] == [
        *("b_dur", "b_fre_90", "b_fre_7"),
        *("a_dur", "a_fre_90", "a_fre_7"),
    ]


def test_windows_are_ignored_without_frequency_metric():
    assert len(MetricRequest(["a"], ["dur"], [7, 7], TODAY).columns) == 1


def test_reference_date_accepts_iso_string():
    assert MetricRequest(["a"], ["dur"], [], "2019-10-12").reference_date == dt.date(
        2019, 10, 12
    )


def test_rejects_string_in_place_of_list():
    with pytest.raises(TypeError):
        MetricRequest("news", ["dur"], [], TODAY)


def test_parse_converts_types_and_applies_defaults():
    request = MetricRequest(["a"], ["fre"], [30, -5], dt.date(2018, 3, 1))
    assert JobOptions.parse("a", "fre", "030, -5", "1/3/2018") == JobOptions(
        request, 16, "output"
    )
    assert JobOptions.parse(
        "a", "fre", "30,-5", "01/03/2018", "8", "out"
    ) == JobOptions(request, 8, "out")


@pytest.mark.parametrize(
    ("options", "status"),
    [
        (("a", "dur", "x", None), "missing_option"),
        (("a", "dur", "1_0", "bad"), "bad_window"),
        (("a", "dur", "2147483648", "1/1/2019"), "bad_window"),
        (("a", "dur", "1", "29/02/2019", "0"), "bad_date"),
        (("a", "dur", "1", "1/1/19"), "bad_date"),
        (("", "dur", "1", "1/1/2019", "0"), "bad_partitions"),
        (("a", "FRE", "1", "1/1/2019"), "no_columns"),
        (("a, A", "dur", "1", "1/1/2019"), "repeated_column"),
        (("a", "fre", "30, 030", "1/1/2019"), "repeated_column"),
    ],
)
def test_parse_reports_first_validation_error(options, status):
    with pytest.raises(InvalidRequest) as exc_info:
        JobOptions.parse(*options)
    assert exc_info.value.status == status


def test_dataframe_validation_matches_single_request_validation(spark):
    combinations = itertools.product(
        [
            None,
            ",",
            "a",
            "\x1c a\N{NO-BREAK SPACE}, b.c\N{EM SPACE}\n",
            "é, É",
            "a b, a",
        ],
        [None, "dur", "fre", " fre,dur,dur", "Dur"],
        [
            None,
            "",
            "7, +30",
            "-2147483648",
            "-2147483649",
            "0, -0",
            "1.0",
            "٧",
            "000000000000007",
        ],
        [
            None,
            "1/2/2019",
            "29/02/2016",
            "31/04/2019",
            "1/2/2019\n",
            "01/01/0000",
            "13/13/2019",
        ],
        [None, "3", " 3", "0", ""],
        [None, "", "out"],
    )
    sample = random.Random(1).sample(list(combinations), 4000)
    requests = [(request_id, *options) for request_id, options in enumerate(sample)]

    def validate(request_id, *options):
        try:
            job = JobOptions.parse(*options)
        except InvalidRequest as error:
            return request_id, error.status, None, None, None, None
        header = ",".join(["USER_ID", *(column.name for column in job.request.columns)])
        return (
            request_id,
            "ok",
            job.request.reference_date,
            job.partitions,
            job.output,
            header,
        )

    expected = [validate(*request) for request in requests]
    assert len({row[1] for row in expected}) == 7
    assert to_multiset(
        validate_requests(table(spark, "metric_requests", requests))
    ) == to_multiset(expected)
