"""Safe references to caller-supplied column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(name: ColumnLike) -> Column:
    """Return a Column for ``name``, quoting it so dots and spaces stay literal.

    ``F.col('a.b')`` would read a struct field; sales exports carry names such
    as ``Satış`` or ``hour df`` that must be taken as they are.
    """
    if isinstance(name, Column):
        return name
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming every column of ``names`` that ``df`` lacks.

    Only the schema is consulted, so no job runs.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")
