"""Calendar and clock parts of a sale time.

All parts are computed on the stored value. For ``timestamp_ntz`` input that
is the wall-clock time, with no shift to or from any time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.names import ColumnLike, column


def quarter_hour_slot(ts: Column) -> Column:
    """Quarter-hour slot of the day, 0 to 95: ``4 * hour + floor(minute / 15)``."""
    return (F.hour(ts) * 4 + F.floor(F.minute(ts) / 15)).cast("int")


# Named parts: hour 0-23, day of month 1-31, day of week (Sunday 1 .. Saturday 7),
# ISO-8601 week number, month 1-12, calendar year (not the ISO week-year), date.
TIME_PARTS: dict[str, Callable[[Column], Column]] = {
    "hour": F.hour,
    "day_of_month": F.dayofmonth,
    "day_of_week": F.dayofweek,
    "week_of_year": F.weekofyear,
    "month": F.month,
    "year": F.year,
    "date": F.to_date,
    "quarter_hour_slot": quarter_hour_slot,
}


def time_part(ts: ColumnLike, part: str | Callable[[Column], Column] = "hour") -> Column:
    """Apply a named part from ``TIME_PARTS`` or any ``Column -> Column`` function to ``ts``.

    A NULL time gives NULL.
    """
    fn = TIME_PARTS[part] if isinstance(part, str) else part
    return fn(column(ts))


def whole_seconds(ts: ColumnLike) -> Column:
    """A wall-clock time without the fraction of its second, whatever the session's time zone."""
    second = F.date_part(F.lit("SECOND"), column(ts))
    return column(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second - F.floor(second))
