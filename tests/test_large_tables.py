"""Work that must not grow faster than the sales tables: where rows go, and what each is put through."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.operators import positions
from fareline.plans import cleanup, history, review


def made_up_sales(spark, n: int):
    """Sales made up for the test, with two spellings of one class."""
    return spark.range(n).selectExpr(
        "id AS sale_id",
        "timestamp_ntz'2023-05-01 10:00:00' + make_dt_interval(0, 0, 0, id) AS sold_at",
        "CAST(10 + id % 7 AS decimal(10,2)) AS sales",
        "'A-B' AS route",
        "IF(id % 3 = 0, 'EKONOMI', 'Ekonomi') AS travel_class",
        "'Hat' AS service_type",
        "'A' AS outbound",
        "'B' AS inbound",
    )


def test_python_sees_spellings_not_sales(spark):
    clean = cleanup.cleaned(made_up_sales(spark, 90))
    assert "EvalPython" not in clean._jdf.queryExecution().executedPlan().toString()
    assert [r.travel_class for r in clean.select("travel_class").distinct().collect()] == ["Ekonomi"]
    assert clean.count() == 90


def test_cleaning_deals_sales_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 10)
    sales = made_up_sales(spark, 90)
    clean = cleanup.cleaned(sales.unionByName(sales))
    assert clean.rdd.getNumPartitions() == 19
    assert clean.count() == 90


def test_versions_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 10)
    arrival = [F.lit(1).alias("source"), F.lit(None).cast("timestamp_ntz").alias("received_at")]
    rows = made_up_sales(spark, 90).select("*", *arrival, F.explode(F.array(F.lit(1), F.lit(2))).alias("batch_no"))
    last = history.last_versions(rows)
    assert last.rdd.getNumPartitions() == 19
    assert last.where("batch_no = 2").count() == last.count() == 90


def test_profile_counts_values_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 10)
    profile = review.column_profile({"sales": made_up_sales(spark, 90)})
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert ", 10), REPARTITION_BY_NUM" in plan and ", 40), REPARTITION_BY_NUM" in plan
    found = {r.column_name: r for r in profile.collect()}
    assert (found["sale_id"].n_distinct, found["sale_id"].n_unified, found["sale_id"].top_rows) == (90, None, 1)
    assert (found["travel_class"].n_distinct, found["travel_class"].n_unified, found["travel_class"].top_rows) == (2, 1, 60)
