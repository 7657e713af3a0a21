"""Look-ups that hold however many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 10_000


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Join rows to the entries of a stored table that has one entry per key.

    ``count`` is the table's column that says how many rows have the key.
    Keys with more than one in ``SHARE`` rows are broadcast, of which there are
    fewer than ``SHARE``, so their rows stay where they are. All others are shuffled.
    """
    most = (table.agg(F.sum(count)).first()[0] or 0) // SHARE + 1
    frequent = F.broadcast(table.filter(F.col(count) > most))
    others = rows.join(frequent.select(*keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(others.join(table.filter(F.col(count) <= most), keys))
