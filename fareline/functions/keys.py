"""Composite string keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.names import ColumnLike, column


def composite_key(first: ColumnLike, second: ColumnLike, sep: str = "-") -> Column:
    """``first``, ``sep``, ``second`` exactly as stored; NULL when either side is NULL.

    Direction matters (``A-B`` differs from ``B-A``). ``concat`` is used rather
    than ``concat_ws`` because the latter would silently skip a NULL side.
    """
    return F.concat(column(first), F.lit(sep), column(second))


def qualified_name(schema: ColumnLike, table: ColumnLike) -> Column:
    """``schema.table`` with both parts exactly as stored (no quoting or case change)."""
    return composite_key(schema, table, ".")
