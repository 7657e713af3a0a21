"""Aggregation by key and over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fareline.functions.names import ColumnLike, column
from fareline.operators.measures import GroupedMeasure, MeasureLike, as_measure


def by_keys(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    value: ColumnLike,
    measure: MeasureLike = "mean",
    name: str | None = None,
) -> DataFrame:
    """One row per distinct combination of ``keys`` with ``measure(value)`` as ``name``.

    ``measure`` is a name from ``MEASURES``, an aggregate function of a
    Column, or a :class:`GroupedMeasure` such as ``EXACT_MEDIAN``. Keys
    compare exactly and a NULL key is a group of its own. Spark plans a
    partial aggregate before the shuffle, so a hot key costs one partial row
    per input partition rather than its whole row count.
    """
    if isinstance(measure, GroupedMeasure):
        return measure.plan(df, list(keys), value, name or f"{measure.name}_value")
    m = as_measure(measure)
    out = name or f"{m.name}_{value if isinstance(value, str) else 'value'}"
    return df.groupBy(*[column(k) for k in keys]).agg(m.direct(column(value)).alias(out))


def total(df: DataFrame, value: ColumnLike, measure: MeasureLike = "sum", name: str = "total") -> DataFrame:
    """Exactly one row holding ``measure(value)`` over all rows, even for an empty table."""
    m = as_measure(measure)
    return df.agg(m.direct(column(value)).alias(name))
