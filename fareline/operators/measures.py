"""Aggregate measures of one value column.

A measure is a name such as ``"sum"`` or ``"mean"``, or any function from a
Column to an aggregate Column (for example ``F.median`` or a grouped-aggregate
``pandas_udf``). Built-in measures also know how to split into partial
aggregates and a merge step, which lets the band and suite operators
pre-aggregate to a small table before joining or rolling it up.

NULL values are skipped by every built-in measure. With no non-NULL value,
``count`` gives 0 and the others give NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fareline.functions.names import ColumnLike, column


def _mean(value: Column) -> Column:
    # Sum over number, in double. Summing decimals exactly before the one
    # division keeps the result independent of row order.
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def _merge_mean(parts: list[Column]) -> Column:
    return F.try_divide(F.sum(parts[0]).cast("double"), F.sum(parts[1]))


@dataclass(frozen=True)
class Measure:
    """One aggregate, optionally decomposed into partial aggregates and a merge."""

    name: str
    direct: Callable[[Column], Column]
    partials: Callable[[Column], list[Column]] | None = None
    merge: Callable[[list[Column]], Column] | None = None

    @property
    def decomposable(self) -> bool:
        return self.partials is not None and self.merge is not None


MEASURES: dict[str, Measure] = {
    "sum": Measure("sum", F.sum, lambda v: [F.sum(v)], lambda p: F.sum(p[0])),
    "count": Measure(
        "count",
        F.count,
        lambda v: [F.count(v)],
        lambda p: F.coalesce(F.sum(p[0]), F.lit(0)).cast("bigint"),
    ),
    "mean": Measure("mean", _mean, lambda v: [F.sum(v), F.count(v)], _merge_mean),
    "min": Measure("min", F.min, lambda v: [F.min(v)], lambda p: F.min(p[0])),
    "max": Measure("max", F.max, lambda v: [F.max(v)], lambda p: F.max(p[0])),
    # Spark's exact median keeps a map of distinct values to counts per group
    # and merges each group's map in one task; for groups that may be huge use
    # fareline.operators.ranks.EXACT_MEDIAN, which never gathers a group.
    "median": Measure("median", F.median),
}
MEASURES["avg"] = MEASURES["mean"]

MeasureLike = str | Measure | Callable[[Column], Column]


def as_measure(measure: MeasureLike) -> Measure:
    """Resolve a measure name, ``Measure`` or aggregate function to a ``Measure``."""
    if isinstance(measure, Measure):
        return measure
    if isinstance(measure, GroupedMeasure):
        raise ValueError(f"{measure.name!r} is computed by its own plan; use it with by_keys")
    if isinstance(measure, str):
        try:
            return MEASURES[measure]
        except KeyError:
            raise ValueError(f"unknown measure {measure!r}; known: {sorted(MEASURES)}") from None
    return Measure(getattr(measure, "__name__", "custom"), measure)


def result_type(df: DataFrame, value: ColumnLike, measure: Measure) -> DataType:
    """Type the direct aggregate would have over ``df`` (analysis only, no job)."""
    return df.select(measure.direct(column(value))).schema.fields[0].dataType


@dataclass(frozen=True)
class GroupedMeasure:
    """A holistic measure computed by a whole plan rather than one aggregate expression.

    ``plan(df, keys, value, name)`` returns one row per group with ``name``.
    Use it for statistics such as an exact median, whose state cannot be a
    fixed-size buffer merged map-side.
    """

    name: str
    plan: Callable[[DataFrame, list, ColumnLike, str], DataFrame]
