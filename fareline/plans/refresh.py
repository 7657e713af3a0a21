"""Keeping the six reports up to date with new sales, without reading old ones again.

The reports are roll-ups of sums and counts, which can be added up. So a store
keeps these sums and counts for the history and for every batch of new sales,
each in a folder of its own. Reports read the store alone. Adding a batch again
replaces its folder by the same content, so a run that failed or was started
twice does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans.columns import SalesColumns
from fareline.plans.reports import stacked_from_partials, suite_partials
from fareline.sources import files

BATCH = "batch_no"


def _folders(store: str) -> tuple[str, str]:
    return f"{store.rstrip('/')}/history", f"{store.rstrip('/')}/batches"


def start_store(history: DataFrame, store: str, cols: SalesColumns = SalesColumns()) -> None:
    """Store the sums and counts of all sales so far, replacing those of an earlier history; batches stay."""
    folder, batches = _folders(store)
    partials = suite_partials(history, cols)
    files.write(partials, folder, mode="overwrite")
    files.write(partials.limit(0), batches, mode="ignore")


def add_batches(new: DataFrame, store: str, cols: SalesColumns = SalesColumns(), batch: str = BATCH) -> None:
    """Store the sums and counts of each batch in ``new``, replacing those of the same batches.

    ``new`` must hold its batches whole. Other batches stay untouched.
    """
    partials = suite_partials(new, cols, apart=[batch]).withColumnRenamed(batch, BATCH)
    # One file for each batch, as its groups are few however many sales it has.
    options = {"partitionOverwriteMode": "dynamic"}
    files.write(partials.repartition(BATCH), _folders(store)[1], mode="overwrite", options=options, partition_by=[BATCH])


def refreshed_suite(spark: SparkSession, store: str) -> DataFrame:
    """The six reports over the history and all batches added, stacked as by ``stacked_suite``."""
    history, batches = _folders(store)
    partials = files.read(spark, history)
    added = files.read(spark, batches, schema=partials.schema).drop(BATCH)
    total = partials.schema["_p0"].dataType
    return stacked_from_partials(partials.unionByName(added), total)
