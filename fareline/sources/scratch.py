"""Scratch folders for intermediate results, under the cluster's checkpoint folder.

Intermediate tables (checkpoints, round-trip copies, stream checkpoints) go
under the shared folder the session names in ``spark.checkpoint.dir``, so
any executor can read them after another is lost. Only in local mode, where
driver and executors share one machine, is a temporary folder created when
that setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up in local mode if none is configured.

    The folder in effect for ``DataFrame.checkpoint`` wins (it follows both
    ``spark.checkpoint.dir`` and an explicit ``setCheckpointDir``).
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="fareline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder for this run's ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    The files stay after the job, since its lazy result reads them; clear the
    checkpoint folder as for any other checkpoints.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh local file-system path, for tools that cannot take a URI (an embedded database).

    Only meaningful in local mode, where driver and executors share one
    machine; on a cluster this raises.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("a machine-local scratch path is only available in local mode")
    path = scratch_path(spark, label)
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    return f"{tempfile.mkdtemp(prefix='fareline-')}/{label}"
