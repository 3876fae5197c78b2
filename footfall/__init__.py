"""Recency and frequency analytics for web logs, built on PySpark."""

from footfall.operators.enrich import enrich_events, typed_views
from footfall.operators.metrics import metrics_from_log, rf_metrics, user_type_metrics
from footfall.request import InvalidRequest, JobOptions, MetricRequest

__all__ = [
    "InvalidRequest",
    "JobOptions",
    "MetricRequest",
    "enrich_events",
    "metrics_from_log",
    "rf_metrics",
    "typed_views",
    "user_type_metrics",
]
