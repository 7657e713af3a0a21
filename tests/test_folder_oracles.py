"""Every folder job against its reference SQL, on the smallest scale and the odd tables."""

from __future__ import annotations

import pytest

from fareline.plans import folder
from fareline.plans import folder_sql as q
from tests.compare import assert_same_rows

CASES = {
    "scan_parquet": (folder.scan_parquet, q.ALL_SALES_SQL),
    "filter_in": (folder.filter_in, q.FILTER_IN_SQL),
    "filter_between": (folder.filter_between, q.FILTER_BETWEEN_SQL),
    "project": (folder.project, q.PROJECT_SQL),
    "rename_columns": (folder.rename_columns, q.RENAME_COLUMNS_SQL),
    "composite_key": (folder.composite_key_query, q.COMPOSITE_KEY_SQL),
    "qualified_name": (folder.qualified_name_query, q.QUALIFIED_NAME_SQL),
    "jdbc_catalog": (folder.jdbc_catalog, q.JDBC_CATALOG_SQL),
    "publish_plan": (folder.publish_plan, q.PUBLISH_PLAN_SQL),
    "time_hour": (folder.time_hour, q.TIME_HOUR_SQL),
    "time_day_of_month": (folder.time_day_of_month, q.TIME_DAY_OF_MONTH_SQL),
    "time_day_of_week": (folder.time_day_of_week, q.TIME_DAY_OF_WEEK_SQL),
    "time_week_of_year": (folder.time_week_of_year, q.TIME_WEEK_OF_YEAR_SQL),
    "time_month": (folder.time_month, q.TIME_MONTH_SQL),
    "time_year": (folder.time_year, q.TIME_YEAR_SQL),
    "time_date": (folder.time_date, q.TIME_DATE_SQL),
    "custom_time_part": (folder.custom_time_part, q.QUARTER_HOUR_SLOT_SQL),
    "group_sum": (folder.group_sum, q.GROUP_SUM_SQL),
    "group_mean": (folder.group_mean, q.GROUP_MEAN_SQL),
    "group_max": (folder.group_max, q.GROUP_MAX_SQL),
    "group_min": (folder.group_min, q.GROUP_MIN_SQL),
    "group_count": (folder.group_count, q.GROUP_COUNT_SQL),
    "global_sum": (folder.global_sum, q.GLOBAL_SUM_SQL),
    "custom_measure": (folder.custom_measure, q.MEDIAN_BY_CLASS_SQL),
    "band_sum": (folder.band_sum, q.BAND_SUM_SQL),
    "band_mean": (folder.band_mean, q.BAND_MEAN_SQL),
    "band_count": (folder.band_count, q.BAND_COUNT_SQL),
    "band_overlap": (folder.band_overlap, q.BAND_OVERLAP_SQL),
    "amount_band_sales": (folder.amount_band_sales, q.AMOUNT_BAND_SALES_SQL),
    "four_week_median_sales": (folder.four_week_median_sales, q.FOUR_WEEK_MEDIAN_SALES_SQL),
    "hour_band_sales": (folder.hour_band_sales, q.HOUR_BAND_SALES_SQL),
    "band_class_sales": (folder.band_class_sales, q.BAND_CLASS_SALES_SQL),
    "window_tumbling": (folder.window_tumbling, q.WINDOW_TUMBLING_SQL),
    "window_mean": (folder.window_mean, q.WINDOW_MEAN_SQL),
    "window_count": (folder.window_count, q.WINDOW_COUNT_SQL),
    "window_sliding": (folder.window_sliding, q.WINDOW_SLIDING_SQL),
    "four_week_sales": (folder.four_week_sales, q.FOUR_WEEK_SALES_SQL),
    "ninety_day_sales": (folder.ninety_day_sales, q.NINETY_DAY_SALES_SQL),
    "route_class_sales": (folder.route_class_sales, q.ROUTE_CLASS_SALES_SQL),
    "service_class_sales": (folder.service_class_sales, q.SERVICE_CLASS_SALES_SQL),
    "hour_class_sales": (folder.hour_class_sales, q.HOUR_CLASS_SALES_SQL),
    "route_window_sales": (folder.route_window_sales, q.ROUTE_WINDOW_SALES_SQL),
    "class_ninety_day_means": (folder.class_ninety_day_means, q.CLASS_NINETY_DAY_MEANS_SQL),
    "daily_sales": (folder.daily_sales, q.DAILY_SALES_SQL),
    "stale_hour_monthly": (folder.stale_hour_monthly, q.STALE_HOUR_MONTHLY_SQL),
    "station_route_class_sales": (folder.station_route_class_sales, q.STATION_ROUTE_CLASS_SALES_SQL),
    "monthly_route_sales": (folder.monthly_route_sales, q.MONTHLY_ROUTE_SALES_SQL),
    "weekday_hour_sales": (folder.weekday_hour_sales, q.WEEKDAY_HOUR_SALES_SQL),
    "period_route_class_sales": (folder.period_route_class_sales, q.PERIOD_ROUTE_CLASS_SALES_SQL),
    "scan_many": (folder.scan_many, q.SCAN_MANY_SQL),
    "sink_many": (folder.sink_many, q.SINK_MANY_SQL),
    "sink_file": (folder.sink_file, q.ALL_SALES_SQL),
    "export_ingest": (folder.export_ingest, q.TYPED_EXPORT_SQL),
    "report_suite": (folder.report_suite, q.REPORT_SUITE_SQL),
    "route_yearly_change": (folder.route_yearly_change, q.ROUTE_YEARLY_CHANGE_SQL),
    "backfill_missing_sales": (folder.backfill_missing_sales, q.BACKFILL_MISSING_SALES_SQL),
    "export_report_suite_compare": (folder.export_report_suite_compare, q.EXPORT_REPORT_SUITE_COMPARE_SQL),
    "incremental_report_job": (folder.incremental_report_job, q.INCREMENTAL_REPORTS_SQL),
    "sales_cleanup_job": (folder.sales_cleanup_job, q.SALES_CLEANUP_SQL),
    "sales_history_job": (folder.sales_history_job, q.SALES_HISTORY_SQL),
    "report_release_job": (folder.report_release_job, q.REPORT_RELEASES_SQL),
    "unusual_sales": (folder.unusual_sales, q.UNUSUAL_SALES_SQL),
    "watermark_review": (folder.watermark_review, q.WATERMARK_REVIEW_SQL),
    "sales_profile": (folder.sales_profile, q.SALES_PROFILE_SQL),
    "file_report_job": (folder.file_report_job, q.REPORT_SUITE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    fn, sql = CASES[name]
    folder_path = data_root / scale
    assert_same_rows(fn(spark, str(folder_path)), folder_path, sql)
