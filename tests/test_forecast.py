"""The route forecast, held against sales it has not seen."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fareline.plans.folder import route_sales_forecast
from fareline.plans.forecast import YEAR, daily_counts, route_forecast
from fareline.sources import files

START = date(2024, 1, 1)


def test_forecast_beats_last_years_sales(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = route_sales_forecast(spark, folder).checkpoint()
    days = found.groupBy("route").count()
    assert days.where(f"count <> {YEAR}").isEmpty()
    assert found.where("forecast is null or forecast < 0").isEmpty()

    sums = found.agg(F.sum("forecast"), F.sum("n_sales"), F.sum((F.col("forecast") - F.col("n_sales")) ** 2)).first()
    assert sums[0] == pytest.approx(sums[1], rel=0.25)
    before = daily_counts(files.read(spark, f"{folder}/ticket_sales.parquet")).select(
        "route", F.date_add("sale_date", YEAR).alias("sale_date"), F.col("n_sales").alias("last_year")
    )
    error = found.join(before, ["route", "sale_date"], "left").agg(
        F.sum((F.coalesce("last_year", F.lit(0)) - F.col("n_sales")) ** 2)
    )
    assert sums[2] <= 0.95 * error.first()[0]
