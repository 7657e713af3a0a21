"""Exact 0-based positions of rows in a global order, computed without one task.

A plain ``row_number()`` over an unpartitioned window moves the whole table
into a single task. Here the table is range-partitioned on the order, each
partition numbers its own rows, and per-partition row counts (one small row
per partition) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.names import column
from fareline.sources.scratch import checkpoint_root


#: Rows a task can sort or hash by their whole content within a few hundred MB.
TASK_ROWS = 200_000


def tasks_for(rows: int) -> int:
    """How many tasks to deal ``rows`` out to, so that the memory of one doesn't grow with the table."""
    return rows // TASK_ROWS + 1


def numbered_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows dealt out in ranges of ``order``, with the range's number in ``_part``.

    The result is checkpointed, which runs the plan now. Range bounds are
    sampled anew whenever a range shuffle is planned, so two branches of one
    plan could otherwise number the same row differently.
    """
    checkpoint_root(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def with_positions(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Add ``name``: the row's 0-based rank by ``order`` (ties broken arbitrarily, ranks unique)."""
    order_cols = [column(c) for c in order]
    ranged = numbered_ranges(df, order_cols)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)) - 1
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_off")
    )
