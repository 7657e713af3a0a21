"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.sources.scratch import checkpoint_root, stored

__all__ = ["checkpointed", "stored"]


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a small table now and cut its lineage, for loops."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
