"""Small literal tables (band lists, target names) as exact, size-known relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _schema(spark: SparkSession, schema: str | StructType) -> StructType:
    # An empty local frame parses the DDL string; it runs no job.
    return schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str | StructType) -> DataFrame:
    """A table of ``rows`` typed by ``schema``, planned as a local relation.

    Values are bound as SQL parameters (no quoting by hand), and the result is
    a ``LocalRelation`` whose row count and size the optimizer knows exactly,
    so joins against it can be planned as broadcasts of a known-small side.
    """
    struct = _schema(spark, schema)
    if not rows:
        return spark.createDataFrame([], struct)
    names = [f.name for f in struct.fields]
    args, tuples = {}, []
    for i, row in enumerate(rows):
        if len(row) != len(names):
            raise ValueError(f"row {i} has {len(row)} values for {len(names)} columns")
        marks = []
        for j, value in enumerate(row):
            args[f"v{i}_{j}"] = value
            marks.append(f":v{i}_{j}")
        tuples.append("(" + ", ".join(marks) + ")")
    aliases = ", ".join(f"c{j}" for j in range(len(names)))
    values = spark.sql(f"SELECT * FROM VALUES {', '.join(tuples)} AS t({aliases})", args=args)
    return values.selectExpr(
        *[
            f"CAST(c{j} AS {f.dataType.simpleString()}) AS `{f.name.replace('`', '``')}`"
            for j, f in enumerate(struct.fields)
        ]
    )
