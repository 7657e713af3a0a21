"""One stored sales history, split by month, that holds every sale once and in its last version.

New rows change few months. A run rewrites those into a folder of its own and
then records which months it holds; readers take each month from the last
recorded run. So readers never see a half-written month, a run that failed is
as if it had not been, and a sale corrected to another month leaves its old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.positions import tasks_for
from fareline.sources import files
from fareline.sources.literal import literal_table
from fareline.sources.scratch import stored

SALE = ("sold_at", "sales", "route", "travel_class", "service_type", "outbound", "inbound")
# What decides between versions of a sale: the table it came from, then its batch and time of arrival.
VERSION = "source int, batch_no int, received_at timestamp_ntz"
_STORED = (
    f"sale_id bigint, {VERSION}, sold_at timestamp_ntz, sales decimal(10,2), route string, travel_class string, "
    "service_type string, outbound string, inbound string"
)
_RECORD = "run int, month int"


def last_versions(rows: DataFrame) -> DataFrame:
    """Each sale's last version, whole; of equal versions the row with the greatest values, NULL lowest."""
    names = ["source", "batch_no", "received_at", *SALE]
    # A sale has few versions. Looking for them in each file's part first would sort it whole.
    rows = rows.repartition(tasks_for(rows.count()), "sale_id")
    return rows.groupBy("sale_id").agg(F.max(F.struct(*names)).alias("last")).select("sale_id", "last.*")


def _with_month(rows: DataFrame) -> DataFrame:
    """Add the month of sale as a number such as 202401; 0 for sales without a time."""
    return rows.withColumn("month", F.coalesce(F.year("sold_at") * 100 + F.month("sold_at"), F.lit(0)))


def _record(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store.rstrip('/')}/recorded"
    files.write(literal_table(spark, [], _RECORD), path, mode="ignore")
    return files.read(spark, path, schema=_RECORD)


def _stored(spark: SparkSession, store: str) -> DataFrame:
    """All sales with their versions and months; only the files of current months are read."""
    last = _record(spark, store).groupBy("month").agg(F.max("run").alias("run"))
    current = [f"{store.rstrip('/')}/run={r.run}/month={r.month}" for r in last.where("month >= 0").collect()]
    kept = [path for path in current if _exists(spark, path)]
    if not kept:
        return _with_month(spark.createDataFrame([], _STORED))
    return _with_month(spark.read.schema(_STORED).parquet(*kept))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a month has a folder; one that lost its last sale has none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def add_sales(rows: DataFrame, store: str, source: int) -> None:
    """Bring the history up to date with ``rows``; adding them again changes nothing.

    Rows of a higher ``source`` go before those of a lower one, then a higher
    ``batch_no`` and a later ``received_at`` if the rows have them.
    """
    spark = rows.sparkSession
    arrival = [
        (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in (("batch_no", "int"), ("received_at", "timestamp_ntz"))
    ]
    new = last_versions(rows.select("sale_id", F.lit(source).alias("source"), *arrival, *SALE))
    new = _with_month(stored(new, "new-sales"))
    old = _stored(spark, store)
    moved = old.join(new.select("sale_id"), "sale_id", "left_semi").select("month")
    months = sorted(r.month for r in new.select("month").union(moved).distinct().collect())
    if not months:
        return
    run = (_record(spark, store).agg(F.max("run")).first()[0] or 0) + 1
    both = old.where(F.col("month").isin(months)).unionByName(new).drop("month")
    tasks = tasks_for(both.count())
    parts = F.pmod("sale_id", F.lit(tasks // len(months) + 1))
    result = _with_month(last_versions(both)).repartition(tasks, "month", parts)
    files.write(result, f"{store.rstrip('/')}/run={run}", mode="overwrite", partition_by=["month"])
    recorded = literal_table(spark, [(run, month) for month in months], _RECORD)
    files.write(recorded.coalesce(1), f"{store.rstrip('/')}/recorded", mode="append")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """``sale_id`` and the sale's values, one row per sale."""
    return _stored(spark, store).select("sale_id", *SALE)
