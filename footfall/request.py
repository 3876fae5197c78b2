"""Metric request definitions, validation and job option parsing."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

RECENCY = "dur"
FREQUENCY = "fre"
COLUMN_PREFIX = "pageview"
USER_HEADER = "USER_ID"
DEFAULT_PARTITIONS = 16
DEFAULT_OUTPUT = "output"

INTEGER_PATTERN = r"[+-]?0*[0-9]{1,10}"
DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"


class InvalidRequest(ValueError):
    """Raised when a request fails validation. ``status`` identifies the violated rule."""

    def __init__(self, status: str, detail: str) -> None:
        super().__init__(f"{status}: {detail}")
        self.status = status


def measure_name(window: int | None) -> str:
    """Return ``fre_<window>`` for frequency, or ``dur`` for recency when ``window`` is None."""
    return RECENCY if window is None else f"{FREQUENCY}_{window}"


@dataclass(frozen=True)
class MetricColumn:
    """An output column: a page type's frequency in a window, or its recency when ``window`` is None."""

    page_type: str
    window: int | None = None

    @property
    def is_recency(self) -> bool:
        return self.window is None

    @property
    def name(self) -> str:
        return f"{COLUMN_PREFIX}_{self.page_type}_{measure_name(self.window)}"


@dataclass(frozen=True)
class MetricRequest:
    """The page types, metrics and lookback windows (in days) to compute as of a reference date.

    Supported metrics are ``dur`` (recency) and ``fre`` (frequency); other names are ignored. Windows
    apply only to frequency. The reference date may also be an ISO date string.
    """

    page_types: Sequence[str]
    metrics: Sequence[str]
    windows: Sequence[int]
    reference_date: dt.date

    def __post_init__(self) -> None:
        for field in ("page_types", "metrics", "windows"):
            values = getattr(self, field)
            if isinstance(values, str):
                raise TypeError(
                    f"{field} must be a list; JobOptions.parse reads comma-separated text"
                )
            object.__setattr__(self, field, tuple(values))
        if isinstance(self.reference_date, str):
            object.__setattr__(
                self, "reference_date", dt.date.fromisoformat(self.reference_date)
            )

        # Spark resolves column names case-insensitively.
        name_counts = Counter(column.name.lower() for column in self.columns)
        if not name_counts:
            raise InvalidRequest(
                "no_columns", "name a page type, and 'dur' or 'fre' with a window"
            )
        name, count = name_counts.most_common(1)[0]
        if count > 1:
            raise InvalidRequest(
                "repeated_column", f"{name!r} would appear {count} times"
            )

    @property
    def frequency_windows(self) -> Sequence[int]:
        """The windows that produce frequency columns; empty if frequency was not requested."""
        return self.windows if FREQUENCY in self.metrics else ()

    @property
    def columns(self) -> list[MetricColumn]:
        """The output metric columns: for each page type, recency first, then the frequency windows in order."""
        windows = [None] if RECENCY in self.metrics else []
        windows += self.frequency_windows
        return [
            MetricColumn(page_type, window)
            for page_type in self.page_types
            for window in windows
        ]


@dataclass(frozen=True)
class JobOptions:
    """A metric request with its output path and the number of partitions to distribute users across.

    With ``partitions=None``, Spark chooses the partition count at runtime.
    """

    request: MetricRequest
    partitions: int | None = DEFAULT_PARTITIONS
    output: str = DEFAULT_OUTPUT

    @classmethod
    def parse(
        cls,
        page_types: str | None,
        metrics: str | None,
        windows: str | None,
        reference_date: str | None,
        partitions: str | None = None,
        output: str | None = None,
    ) -> JobOptions:
        """Parse raw option strings, raising ``InvalidRequest`` on the first validation failure."""
        if (
            page_types is None
            or metrics is None
            or windows is None
            or reference_date is None
        ):
            raise InvalidRequest(
                "missing_option", "page types, metrics, windows and date are required"
            )
        window_days = [_parse_int(token, "bad_window") for token in split_list(windows)]
        date = parse_date(reference_date)
        num_partitions = (
            DEFAULT_PARTITIONS
            if partitions is None
            else _parse_int(partitions, "bad_partitions", 1)
        )
        request = MetricRequest(
            split_list(page_types), split_list(metrics), window_days, date
        )
        return cls(
            request, num_partitions, DEFAULT_OUTPUT if output is None else output
        )


def split_list(text: str) -> list[str]:
    """Split a comma-separated string into trimmed, non-empty tokens."""
    return list(filter(None, map(str.strip, text.split(","))))


def _parse_int(text: str, status: str, min_value: int = -(2**31)) -> int:
    if re.fullmatch(INTEGER_PATTERN, text) and min_value <= int(text) < 2**31:
        return int(text)
    raise InvalidRequest(
        status, f"{text!r} is not an integer from {min_value} to {2**31 - 1}"
    )


def parse_date(text: str) -> dt.date:
    """Parse a date in day/month/year format."""
    match = re.fullmatch(DATE_PATTERN, text)
    if not match:
        raise InvalidRequest("bad_date", f"{text!r} is not written as day/month/year")
    day, month, year = map(int, match.groups())
    try:
        return dt.date(year, month, day)
    except ValueError as error:
        raise InvalidRequest("bad_date", f"{text!r} is not in the calendar") from error
