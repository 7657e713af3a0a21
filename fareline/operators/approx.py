"""Sketch-based aggregates, cheap enough for the full sales history.

Both keep a fixed-size sketch per group (HyperLogLog++ and a
Greenwald-Khanna quantile summary) that Spark merges map-side, so memory per
group does not grow with the number of rows and a hot group is no harder
than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.names import ColumnLike, column


def approx_distinct(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    value: ColumnLike,
    name: str = "n_distinct",
    rsd: float = 0.01,
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group (relative std. dev. ``rsd``)."""
    return df.groupBy(*[column(k) for k in keys]).agg(
        F.approx_count_distinct(column(value), rsd).alias(name)
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    value: ColumnLike,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q25", "q50", "q75"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of non-NULL ``value`` per group, each an actual value of the group.

    The rank of each result is within ``n / accuracy`` of the exact rank, and
    the results are non-decreasing in probability. Groups whose values are
    all NULL give no row.
    """
    if len(probabilities) != len(names):
        raise ValueError("one output name is needed per probability")
    key_cols = [column(k) for k in keys]
    v = column(value)
    q = F.percentile_approx(v, list(probabilities), accuracy)
    return (
        df.where(v.isNotNull())
        .groupBy(*key_cols)
        .agg(q.alias("_q"))
        .select(*key_cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
