"""Aggregation over tumbling and sliding time periods.

Periods are half-open ``[start, end)`` and aligned to 1970-01-01 00:00:00, so
28-day periods start on Thursdays and 90 days is not a calendar quarter. For
``timestamp_ntz`` times the alignment is on the stored wall-clock value.
Empty periods give no row and rows with a NULL time count nowhere.

Catalyst rewrites a tumbling ``window`` into a projection followed by a
partial aggregate in the same stage, so only one partial row per period and
input partition crosses the shuffle. Sliding periods whose slide divides the
length are computed from per-slide bucket partials: each row is aggregated
once, and only the small bucket results are copied into the ``length /
slide`` periods covering them (Spark's own sliding ``window`` would copy
every row that many times first). Streams keep the plain ``window``, since
they cannot chain aggregations.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.names import ColumnLike, column
from fareline.operators.measures import GroupedMeasure, MeasureLike, as_measure, result_type

_UNIT_MICROS = {
    "week": 7 * 86_400_000_000,
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}


def duration_micros(text: str) -> int | None:
    """Microseconds in a fixed-length duration such as ``'28 days'``; None if not understood."""
    m = re.fullmatch(r"\s*(\d+)\s+([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNIT_MICROS:
        return None
    return int(m.group(1)) * _UNIT_MICROS[m.group(2)]


def by_period(
    df: DataFrame,
    time: ColumnLike,
    value: ColumnLike,
    length: str = "28 days",
    slide: str | None = None,
    measure: MeasureLike | GroupedMeasure = "sum",
    name: str = "total",
    keys: Sequence[ColumnLike] = (),
    ordered: bool = True,
) -> DataFrame:
    """``keys..., window_start, window_end, measure(value)`` per period of ``length``.

    ``slide`` shorter than ``length`` gives overlapping (sliding) periods, each
    row counting in every period that covers it. Month lengths are rejected by
    Spark, as is a slide longer than the length. With ``ordered`` the result
    is sorted by ``window_start`` (skipped for streams, where sorting is
    not allowed). Custom measures that do not decompose use Spark's sliding
    ``window`` directly, and so do measures with a plan of their own, such as
    ``EXACT_MEDIAN``.
    """
    key_cols = [column(k) for k in keys]
    if isinstance(measure, GroupedMeasure):
        window = F.window(column(time), length, slide) if slide else F.window(column(time), length)
        timed = df.select(*key_cols, window.alias("w"), column(value).alias("_value"))
        timed = timed.select(*timed.columns[:-2], "w.start", "w.end", "_value")
        timed = timed.toDF(*timed.columns[:-3], "window_start", "window_end", "_value")
        out = measure.plan(timed, timed.columns[:-1], "_value", name)
        return out.orderBy(*timed.columns[:-3], "window_start") if ordered else out
    m = as_measure(measure)
    if slide and m.decomposable and not df.isStreaming:
        n_micros, s_micros = duration_micros(length), duration_micros(slide)
        if n_micros and s_micros and n_micros % s_micros == 0 and n_micros > s_micros:
            out = _sliding_from_buckets(df, time, value, m, name, key_cols, n_micros // s_micros, slide, s_micros)
            return out.orderBy(*key_cols, "window_start") if ordered and not df.isStreaming else out
    window = F.window(column(time), length, slide) if slide else F.window(column(time), length)
    out = (
        df.groupBy(*key_cols, window.alias("w"))
        .agg(m.direct(column(value)).alias(name))
        .select(*key_cols, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name)
    )
    if ordered and not df.isStreaming:
        out = out.orderBy(*key_cols, "window_start")
    return out


def _sliding_from_buckets(df, time, value, m, name, key_cols, copies, slide, slide_micros) -> DataFrame:
    """Sliding periods from per-slide partial aggregates.

    Each row is aggregated once into its slide-long bucket; every bucket lies
    wholly inside exactly ``copies`` periods, so only the bucket partials,
    not the rows, are copied before the final merge.
    """
    v = column(value)
    out_type = result_type(df, v, m)
    parts = [p.alias(f"_p{i}") for i, p in enumerate(m.partials(v))]
    buckets = df.groupBy(*key_cols, F.window(column(time), slide).start.alias("_bucket")).agg(*parts)
    slide_seconds = slide_micros / 1_000_000
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("_k") * slide_seconds).cast("decimal(18,6)"))
    shifted = buckets.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_k")).select(
        *key_cols,
        (F.col("_bucket") - shift).alias("window_start"),
        *[F.col(f"_p{i}") for i in range(len(parts))],
    )
    length = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(copies * slide_seconds).cast("decimal(18,6)"))
    return shifted.groupBy(*key_cols, "window_start").agg(
        m.merge([F.col(f"_p{i}") for i in range(len(parts))]).cast(out_type).alias(name)
    ).select(*key_cols, "window_start", (F.col("window_start") + length).alias("window_end"), name)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a zoned ``timestamp`` (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def _period_first_day(day: Column, days: int) -> Column:
    n = F.unix_date(day)
    return n - F.pmod(n, F.lit(days))


def _day_bound(first_day: Column, instant: bool) -> Column:
    if instant:
        return F.timestamp_micros(first_day.cast("long") * 86_400_000_000)
    return F.date_from_unix_date(first_day).cast("timestamp_ntz")


def day_period_start(day: Column, days: int, instant: bool = False) -> Column:
    """Start of the ``days``-long period holding calendar date ``day``.

    Equal to ``window(t, f'{days} days').start`` for any time ``t`` on that
    date, which lets daily partial aggregates be rolled up into periods. For
    zone-less times ``day`` is the wall-clock date and the start is a
    ``timestamp_ntz``; with ``instant`` it is the UTC date (see
    :func:`utc_day`) and the start a zoned ``timestamp``, as ``window``
    aligns zoned times to UTC.
    """
    return _day_bound(_period_first_day(day, days), instant)


def day_period_end(day: Column, days: int, instant: bool = False) -> Column:
    """End (exclusive) of the period given by :func:`day_period_start`."""
    return _day_bound(_period_first_day(day, days) + days, instant)
