"""Shared settings for the predefined queries."""

import datetime as dt
from collections.abc import Sequence

from footfall.request import FREQUENCY, RECENCY, MetricRequest

MAIN_TYPES = ("news", "movies")
LONG_WINDOWS = (365, 730, 1460, 2920)
SHORT_WINDOWS = (365, 730)

REPORT_DATE = dt.date(2019, 10, 12)
PAST_REPORT_DATE = dt.date(2017, 10, 12)

# Predictions are made at the start of the year and evaluated against its first six months.
NEW_YEAR = dt.date(2019, 1, 1)
HALF_YEAR_DAYS = 181


def build_rf_request(
    windows: Sequence[int],
    reference_date: dt.date = REPORT_DATE,
    page_types: Sequence[str] = MAIN_TYPES,
) -> MetricRequest:
    """Build a request for recency and frequency metrics."""
    return MetricRequest(page_types, (FREQUENCY, RECENCY), windows, reference_date)
