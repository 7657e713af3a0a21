"""Positions, sketches and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.operators import EXACT_MEDIAN, approx_distinct, approx_quantiles, by_keys, with_positions
from fareline.plans import folder, reports


def test_positions_are_exact_and_dense(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = with_positions(df, ["k"], "pos")
    assert sorted((r.k, r.pos) for r in out.collect()) == [(k, k) for k in range(5000)]


def test_approx_distinct_within_tolerance(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 1000).cast("string").alias("v"))
    for r in approx_distinct(df, ["g"], "v", "n").collect():
        assert abs(r.n - 1000) <= 50


def test_approx_quantiles_rank_error(spark):
    df = spark.range(1, 10001).select(F.lit("a").alias("g"), F.col("id").alias("v"))
    r = approx_quantiles(df, ["g"], "v").first()
    for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
        assert abs(q - p * 10000) <= 100
    assert r.q25 <= r.q50 <= r.q75


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_suite_scans_the_sales_table_once(spark, data_root):
    plan = _plan(folder.report_suite(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "ticket_sales.parquet" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_band_report_plans_no_cross_or_range_join(spark, data_root):
    for name in ["band_sum", "band_overlap", "hour_band_sales", "band_class_sales"]:
        plan = _plan(getattr(folder, name)(spark, str(data_root / "sf0.001")))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
        assert plan.count("ticket_sales.parquet") == 1, name


def test_period_filter_reaches_the_scan(spark, data_root):
    plan = _plan(folder.period_route_class_sales(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at" in plan


def test_membership_filter_reaches_the_scan(spark, data_root):
    plan = _plan(folder.filter_in(spark, str(data_root / "sf0.001")))
    assert "In(travel_class" in plan


@pytest.mark.parametrize("name", sorted(reports.SEPARATE_REPORTS))
def test_building_a_report_runs_no_job(spark, data_root, name):
    sales = spark.read.parquet(str(data_root / "sf0.001" / "ticket_sales.parquet"))
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    reports.SEPARATE_REPORTS[name](sales)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_exact_median_matches_sorting(spark):
    import random

    from fareline.operators import EXACT_MEDIAN, by_keys

    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-50, 500)) for _ in range(3000)]
    rows += [("odd", v) for v in (5, 1, 3)] + [("even", v) for v in (4, 1, 3, 10)]
    rows += [(None, 7), (None, 9), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = {r.k: r.m for r in by_keys(df, ["k"], "v", EXACT_MEDIAN, "m").collect()}

    def median(vs):
        vs = sorted(vs)
        n = len(vs)
        return float(vs[n // 2]) if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2

    want = {}
    for k, v in rows:
        want.setdefault(k, [])
        if v is not None:
            want[k].append(v)
    assert got == {k: (median(vs) if vs else None) for k, vs in want.items()}


def test_median_plan_has_no_single_partition_step(spark, data_root):
    plan = _plan(folder.custom_measure(spark, str(data_root / "sf0.001")))
    assert "SinglePartition" not in plan


def test_positions_survive_adaptive_coalescing(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        df = spark.range(0, 20000, 1, 9).select(
            (F.col("id") * 7919 % 20000).alias("k"), F.repeat(F.lit("x"), 50).alias("payload")
        )
        out = with_positions(df, ["k"], "pos").select("k", "pos", "payload")
        rows = out.collect()
        assert sorted((r.k, r.pos) for r in rows) == [(k, k) for k in range(20000)]
    finally:
        spark.conf.set(key, old)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_and_medians_with_a_varying_payload(spark, reuse):
    key = "spark.sql.exchange.reuse"
    old = spark.conf.get(key)
    spark.conf.set(key, reuse)
    try:
        df = spark.range(0, 30000, 1, 9).select(
            (F.col("id") * 7919 % 30000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("payload")
        )
        rows = with_positions(df, ["k"], "pos").collect()
        assert sorted((r.k, r.pos) for r in rows) == [(k, k) for k in range(30000)]
        found = by_keys(df.withColumn("g", F.col("k") % 3), ["g"], "k", EXACT_MEDIAN, "m").collect()
        assert {r.g: r.m for r in found} == {0: 14998.5, 1: 14999.5, 2: 15000.5}
    finally:
        spark.conf.set(key, old)
