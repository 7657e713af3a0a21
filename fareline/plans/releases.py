"""Publishing the six reports as numbered releases that readers get whole or not at all.

Each release has a folder of its own. It is announced by one more file once all
reports are written, and readers only look at announced releases. So a run that
fails leaves the last release as it was, and earlier ones stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import jobs
from fareline.plans.columns import SalesColumns
from fareline.sources import files
from fareline.sources.literal import literal_table

ANNOUNCED = "release int"


def _folder(root: str, release: int) -> str:
    return f"{root.rstrip('/')}/release-{release}"


def _announced(root: str) -> str:
    return f"{root.rstrip('/')}/announced"


def releases(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all complete releases, in order."""
    files.write(literal_table(spark, [], ANNOUNCED), _announced(root), mode="ignore")
    found = files.read(spark, _announced(root), schema=ANNOUNCED).distinct()
    return sorted(row.release for row in found.collect())


def publish(sales: DataFrame, root: str, cols: SalesColumns = SalesColumns()) -> int:
    """Write the six reports over ``sales`` as the next release; return its number.

    What a failed run left behind under that number is replaced.
    """
    spark = sales.sparkSession
    release = max(releases(spark, root), default=0) + 1
    jobs.write_reports(sales, _folder(root, release), cols)
    files.write(literal_table(spark, [(release,)], ANNOUNCED).coalesce(1), _announced(root), mode="append")
    return release


def read_release(spark: SparkSession, root: str, release: int | None = None) -> dict[str, DataFrame]:
    """The six reports of a complete release, by name; the last one unless told otherwise."""
    known = releases(spark, root)
    if release is None and known:
        release = known[-1]
    if release not in known:
        raise ValueError(f"no complete release {release or ''} under {root}")
    return jobs.read_written(spark, _folder(root, release))
