"""Exact order statistics per group without gathering any group in one task.

The median of a group needs the values at given ranks. Instead of sorting
each group inside one task (a hot group would hold a third of all rows),
the values are first reduced to ``(group, value, multiplicity)``, then
range-partitioned on ``(group, value)`` so a large group spreads over many
partitions. Each partition ranks its own slice; per-partition subtotals
(one small row per partition and group) turn the slice ranks into global
ranks. Only the rows holding the wanted ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.names import ColumnLike, column
from fareline.operators.measures import GroupedMeasure
from fareline.operators.positions import numbered_ranges


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL key is a group of its own)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [column(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, keys: Sequence[str], value: ColumnLike) -> DataFrame:
    """``keys..., _v, _c``: each group's distinct values (NULL included) with their multiplicity."""
    return df.groupBy(*[column(k) for k in keys], column(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def ranked_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., _v, _first, _last, _n``: each distinct non-NULL value with its rank range.

    ``counts`` comes from :func:`value_counts`. ``_first``..``_last`` are the
    1-based ranks the value's copies occupy in its group's ascending order;
    ``_n`` is the group's number of non-NULL values.
    """
    key_cols = [column(k) for k in keys]
    # NULL values weigh nothing instead of being filtered out, so every
    # branch below shares one (group, value) aggregate and its shuffle.
    counts = counts.withColumn("_c", F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(F.lit(0)))
    ranged = numbered_ranges(counts, [*key_cols, F.col("_v")])
    local = ranged.withColumn(
        "_cum",
        F.sum("_c").over(
            Window.partitionBy("_part", *key_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    # One row per partition and group: bounded by partitions x groups, not by rows.
    slices = ranged.groupBy("_part", *key_cols).agg(F.sum("_c").alias("_s"))
    offsets = slices.select(
        "_part",
        *key_cols,
        F.coalesce(
            F.sum("_s").over(Window.partitionBy(*key_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_s").over(Window.partitionBy(*key_cols)).alias("_n"),
    )
    joined = _join_on_keys(local, offsets, ["_part", *keys], "inner")
    last = F.col("_off") + F.col("_cum")
    return joined.select(*key_cols, "_v", (last - F.col("_c") + 1).alias("_first"), last.alias("_last"), "_n")


def exact_median(df: DataFrame, keys: Sequence[str], value: ColumnLike, name: str = "median") -> DataFrame:
    """One row per group of ``keys``: the exact median of its non-NULL ``value`` as double.

    The middle value when the count is odd, the mean of the two middle values
    when even, NULL for a group without values. Groups compare exactly and a
    NULL key is a group of its own.
    """
    key_cols = [column(k) for k in keys]
    # Every group has at least one counted row (all-NULL groups too, with
    # weight 0), so one aggregate over the ranked rows yields every group.
    ranked = ranked_values(value_counts(df, keys, value), keys)
    n = F.col("_n")
    lower_rank = F.floor((n + 1) / 2)
    upper_rank = F.ceil((n + 1) / 2)

    def covers(rank):
        return (F.col("_first") <= rank) & (rank <= F.col("_last"))

    v = F.col("_v").cast("double")
    middle = ranked.groupBy(*key_cols).agg(
        F.max(F.when(covers(lower_rank), v)).alias("_lo"), F.max(F.when(covers(upper_rank), v)).alias("_hi")
    )
    return middle.select(*key_cols, (F.col("_lo") * 0.5 + F.col("_hi") * 0.5).alias(name))


# The exact median as a measure for ``by_keys``.
EXACT_MEDIAN = GroupedMeasure("median", exact_median)
