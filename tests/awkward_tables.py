"""Small synthetic tables covering boundary conditions, including deliberately malformed CSV lines."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_type string",
}

_USERS = [None, 0, -1, 2**63 - 1, -(2**63), *range(1, 40), *[7] * 20]
_PAGES = [None, 0, -5, 2**40, *range(1, 26)]
_TYPES = [*["news"] * 6, *["movies"] * 4, "sport", "News", " movies", "", " ", None]
_TYPES += ["théâtre", "a.b c", "𝒳", "ｚ"]
_TIMES_OF_DAY = [
    "00:00",
    "00:30",
    "01:00:00.000001",
    "01:29:59",
    "12:00",
    "23:30",
    "23:59:59.999999",
]

_MALFORMED_EVENT_LINES = [
    "",
    "   ",
    ",,",
    '"',
    '3,"',
    "USER_ID,EVENT_DATE,WEB_PAGEID",
    '#3,"01/02/2019 10:00",4',
    '+3,"01/02/2019 10:00",004',
    '"3","01/02/2019 10:00","4',
    '"3,5","01/02/2019 10:00",4',
    '3,"01/02/2019, 10:00",4',
    '3,"01/02/2019 10:00,4',
    '3,"01/02/2019 10:00",4,',
    '3,"01/02/2019 10:00",4' + ",x" * 30_000,
    '3,"01/02/2019 10:00\\",4',
    '3, "01/02/2019 10:00",4',
    '3 ,"01/02/2019 10:00", 4',
    '\t3,"01/02/2019 10:00",4\t',
    '٣,"01/02/2019 10:00",４',
    '3.0,"01/02/2019 10:00",4e0',
    '-,"01/02/2019 10:00",+',
    '9223372036854775808,"01/02/2019 10:00",-9223372036854775809',
    '3,"29/02/2019 10:00",4',
    '3,"29/02/2016 23:59",4',
    '3,"01/02/2019 24:00",4',
    '3,"01/02/2019 10:60",4',
    '3,"1/2/2019 10:00",4',
    '3,"01/02/2019",4',
    '3,"01/02/2019 10:00:00",4',
    '3,"01/02/0000 10:00",4',
    "3;01/02/2019 10:00;4",
]
_MALFORMED_LOOKUP_LINES = [
    "",
    "5",
    "5,",
    '5,"',
    '5,""',
    ",news",
    "6 ,news",
    '007,"food, drink",x',
    '8,"movies',
]

_REQUESTS = [
    ("news, movies", "fre, dur", "730, 30", "12/10/2019", None, None),
    (
        "\ta.b c ,, théâtre\n",
        "dur,fre,FRE",
        "+030, -5, 0, 2147483647",
        "1/1/2019",
        "+4",
        "somewhere",
    ),
    ("nothing", "dur", "", "01/01/2019", None, ""),
    ("news", "dur", "2147483648", "01/01/2019", None, None),
    ("news", "dur", "1", " 01/01/2019", None, None),
    ("news", "dur", "1", "29/02/2019", "0", None),
    ("news", "dur", "1", "01/01/2019", "-1", None),
    ("news", "fre", " , ", "01/01/2019", None, None),
    ("Théâtre, théâtre", "dur", "1", "01/01/2019", None, None),
    ("news", "fre", "0, -0", "01/01/2019", None, None),
    (None, "fre", "x", "01/01/2019", None, None),
]


def write_tables(output_dir, empty=False, seed=5):
    """Write all query input tables as Parquet and return the output directory."""
    tables = _generate_tables(random.Random(seed))
    for name, ddl in _ALL_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = (
            []
            if empty
            else [dict(zip(schema.names, row, strict=True)) for row in tables[name]]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng):
    pick = rng.choice
    timestamps = _window_boundary_times(
        ["2019-10-12", "2019-01-01", "2017-10-12"], [0, 30, 365, 730, 1460]
    )
    timestamps += _window_boundary_times(
        ["2019-07-01", "2016-01-01", "1970-01-01", "2011-10-14"], [0]
    )
    views = [
        (pick(_USERS), pick([None, *timestamps]), pick(_PAGES)) for _ in range(1500)
    ]
    views += [(100 + i, pick(timestamps), pick(_PAGES)) for i in range(300)]
    views += [(99, None, page_id) for page_id in _PAGES]
    lookup = (
        [(pick(_PAGES[:-3]), pick(_TYPES)) for _ in range(36)]
        + [(1, "news")] * 3
        + [(77, "News")]
    )

    event_lines = [
        _format_event_line(*view) for view in views[:200]
    ] + _MALFORMED_EVENT_LINES
    files = {
        "plain.csv": ["USER_ID,EVENT_DATE,WEB_PAGEID", *event_lines[::2]],
        "no header+50%.csv": ['1,"01/01/2019 00:00",1', *event_lines[1::2]],
        "007": ["", *event_lines[:9]],
        "only_header.csv": ["a,b,c"],
    }
    lookup_lines = [
        "1,movies",
        *(f"{page_id},{page_type or ''}" for page_id, page_type in lookup),
        *_MALFORMED_LOOKUP_LINES,
    ]

    edit_times = rng.sample(timestamps, 8)
    event_times = _window_boundary_times(["2024-01-25"], [0, 7, 14, 21])
    order_times = _window_boundary_times(["2000-01-01"], [0, 365, 730, 1460])
    event_types = ["click", "view", "purchase", "signup", "error", "Click", None]
    return {
        "page_views": views + views[:200],
        "page_lookup": lookup,
        "view_feed": _generate_feed(rng),
        "lookup_edits": [
            (
                edit_id,
                pick([1, 2, 3, 4, 5, 25]),
                pick(_TYPES),
                pick(edit_times),
                rng.random() < 0.2,
            )
            for edit_id in range(-3, 27)
        ],
        "fact_csv_lines": [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
        "lookup_csv_lines": list(enumerate(lookup_lines, 1)),
        "metric_requests": [
            (request_id, *request) for request_id, request in enumerate(_REQUESTS, -1)
        ],
        "events": [
            (1, pick([None, *event_times]), pick(_USERS), pick(event_types))
            for _ in range(300)
        ],
        "orders": [
            (order_key, pick(_USERS), pick([None, *order_times]))
            for order_key in range(100)
        ],
        "lineitem": [(rng.randrange(110), pick([None, *range(7)])) for _ in range(400)],
        "part": list(enumerate(["ECONOMY", "PROMO", "promo", "SMALL", None, "PROMO"])),
        "erasure_requests": [
            (request_id, user_id, dt.datetime(2019, 9, 9 - request_id))
            for request_id, user_id in enumerate([None, 404, *_USERS[1:4], _USERS[1]])
        ],
    }


def _window_boundary_times(dates, windows):
    """Return timestamps on the boundary day of each lookback window and on the adjacent days."""
    return [
        dt.datetime.fromisoformat(f"{date} {time_of_day}")
        - dt.timedelta(days=window + offset)
        for date in dates
        for window in windows
        for offset in (-1, 0, 1)
        for time_of_day in _TIMES_OF_DAY
    ]


def _format_event_line(user_id, event_time, page_id):
    time_str = f'"{event_time:%d/%m/%Y %H:%M}"' if event_time else None
    return ",".join(
        "" if field is None else str(field) for field in (user_id, time_str, page_id)
    )


def _generate_feed(rng):
    offsets = (0, 1, 6, 7, 8, 14, 21, 35, 36, 40, 41, 43)
    days = [dt.date(2019, 9, 1) + dt.timedelta(days=offset) for offset in offsets]
    times_of_day = ["00:00", "00:30", "01:01", "01:31", "12:00", "23:30", "23:59"]
    delays = [
        0,
        0,
        1,
        60,
        3600,
        86_399,
        86_400,
        86_400,
        86_400.000001,
        -0.000001,
        86_400 * 40,
    ]
    invalid_times = [None, "", "unknown"]
    invalid_times += [
        "2019-09-31 10:00",
        "2019-9-8 10:00",
        "2019-09-08T10:00",
        "2019-09-08 24:00",
    ]
    messages = []
    for message_id in range(900):
        event_time = dt.datetime.fromisoformat(
            f"{rng.choice(days)} {rng.choice(times_of_day)}"
        )
        time_str = (
            rng.choice(invalid_times)
            if message_id % 20 == 0
            else f"{event_time:%Y-%m-%d %H:%M}"
        )
        received_at = event_time + dt.timedelta(seconds=rng.choice(delays))
        messages.append(
            (message_id, received_at, rng.choice(_USERS), time_str, rng.choice(_PAGES))
        )
    return messages + messages[:150] + [messages[1]] * 100
