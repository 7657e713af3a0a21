"""Structured Streaming jobs: ingest, closed-period totals, running totals and reports."""

from fareline.streaming.streams import (
    DEFAULT_STATE_PARTITIONS,
    DEFAULT_TRIGGER,
    closed_period_totals,
    instant_as_wall_clock,
    read_stream,
    start_append,
    start_ingest,
    start_period_totals,
    start_replacing,
    start_report_suite,
    start_window_totals,
    wall_clock_as_instant,
)

__all__ = [
    "DEFAULT_STATE_PARTITIONS",
    "DEFAULT_TRIGGER",
    "closed_period_totals",
    "instant_as_wall_clock",
    "read_stream",
    "start_append",
    "start_ingest",
    "start_period_totals",
    "start_replacing",
    "start_report_suite",
    "start_window_totals",
    "wall_clock_as_instant",
]
