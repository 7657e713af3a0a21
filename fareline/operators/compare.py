"""Comparing two tables, with NULL as a value like any other.

Both tables are stacked and grouped once, instead of joined: keys then match
NULL with NULL, rows of either side alone stay, and one shuffle of partial
aggregates is enough however often a key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.names import column

_SIDE = "_side"


def _stacked(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    sides = [
        df.select(*[column(c) for c in names], F.lit(side).alias(_SIDE)) for side, df in enumerate((left, right))
    ]
    return sides[0].unionByName(sides[1])


def count_differences(
    left: DataFrame, right: DataFrame, keys: Sequence[str], counts: tuple[str, str] = ("n_left", "n_right")
) -> DataFrame:
    """``keys..., n_left, n_right``: key combinations that the two tables don't hold equally often."""
    tallies = [F.count_if(F.col(_SIDE) == side).alias(name) for side, name in enumerate(counts)]
    found = _stacked(left, right, keys).groupBy(*[column(k) for k in keys]).agg(*tallies)
    return found.where(F.col(counts[0]) != F.col(counts[1]))


def side_by_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str], values: Sequence[str], names: tuple[str, str]
) -> DataFrame:
    """Rows of two tables next to each other, matched by ``keys``, which no table may hold twice.

    Returns the keys, ``in_<name>`` for either side, and every value as
    ``<name>_<value>``, NULL where the side lacks the row.
    """
    sides = list(enumerate(names))
    present = [F.max(F.col(_SIDE) == side).alias(f"in_{name}") for side, name in sides]
    both = [
        F.max(F.when(F.col(_SIDE) == side, column(value))).alias(f"{name}_{value}") for value in values for side, name in sides
    ]
    return _stacked(left, right, [*keys, *values]).groupBy(*[column(k) for k in keys]).agg(*present, *both)
