"""Reference SQL for the folder jobs, in DuckDB's dialect.

Each constant states, over views named after the stored tables
(``ticket_sales``, ``sales_feed``, ``sales_export``, ``hour_bands``,
``db_tables``), what the job of the same name in :mod:`fareline.plans.folder`
returns. The tests run both and compare the rows. Windows use an explicit
1970-01-01 origin, integer results are cast to Spark's types, and means are
computed as sum over count in double.
"""

from fareline.sources.schemas import SALES_EXPORT, SALES_FEED, TICKET_SALES

ALL_SALES_SQL = "SELECT * FROM ticket_sales"

FILTER_IN_SQL = "SELECT * FROM ticket_sales WHERE travel_class IN ('Business', 'Yataklı')"

FILTER_BETWEEN_SQL = "SELECT * FROM ticket_sales WHERE sales BETWEEN 100.00 AND 500.00"

PROJECT_SQL = "SELECT route, sold_at, sales FROM ticket_sales"

RENAME_COLUMNS_SQL = """
SELECT tarih AS sold_at, satis AS sales, hat AS route, sinif AS travel_class,
       servis_tipi AS service_type, gidis AS outbound, donus AS inbound, saat
FROM sales_export
"""

COMPOSITE_KEY_SQL = "SELECT sale_id, outbound, inbound, outbound || '-' || inbound AS route_key FROM ticket_sales"

QUALIFIED_NAME_SQL = "SELECT schemaname, tablename, schemaname || '.' || tablename AS qualified FROM db_tables"

JDBC_CATALOG_SQL = "SELECT schemaname || '.' || tablename AS qualified FROM db_tables WHERE schemaname = 'public'"

PUBLISH_PLAN_SQL = """
SELECT target, found, CASE WHEN found THEN 'replace' ELSE 'create' END AS action
FROM (
  SELECT t.target,
         EXISTS (SELECT 1 FROM db_tables c WHERE c.schemaname = 'public' AND c.tablename = lower(t.target)) AS found
  FROM (VALUES ('hourDf'), ('fourWeekSalesSum'), ('ninetyDaysSalesSum'), ('destinationGroupDf'),
               ('serviceTypeGroupDf'), ('accordingtoHoursGroupDf')) t(target)
)
"""

TIME_HOUR_SQL = "SELECT sale_id, sold_at, CAST(hour(sold_at) AS INTEGER) AS sale_hour FROM ticket_sales"
TIME_DAY_OF_MONTH_SQL = "SELECT sale_id, sold_at, CAST(day(sold_at) AS INTEGER) AS sale_day FROM ticket_sales"
TIME_DAY_OF_WEEK_SQL = (
    "SELECT sale_id, sold_at, CAST(dayofweek(sold_at) + 1 AS INTEGER) AS sale_weekday FROM ticket_sales"
)
TIME_WEEK_OF_YEAR_SQL = "SELECT sale_id, sold_at, CAST(weekofyear(sold_at) AS INTEGER) AS sale_week FROM ticket_sales"
TIME_MONTH_SQL = "SELECT sale_id, sold_at, CAST(month(sold_at) AS INTEGER) AS sale_month FROM ticket_sales"
TIME_YEAR_SQL = "SELECT sale_id, sold_at, CAST(year(sold_at) AS INTEGER) AS sale_year FROM ticket_sales"
TIME_DATE_SQL = "SELECT sale_id, sold_at, CAST(sold_at AS DATE) AS sale_date FROM ticket_sales"
QUARTER_HOUR_SLOT_SQL = """
SELECT sale_id, sold_at, CAST(hour(sold_at) * 4 + minute(sold_at) // 15 AS INTEGER) AS slot FROM ticket_sales
"""

GROUP_SUM_SQL = """
SELECT travel_class, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales FROM ticket_sales GROUP BY travel_class
"""
GROUP_MEAN_SQL = """
SELECT service_type, CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales FROM ticket_sales GROUP BY service_type
"""
GROUP_MAX_SQL = "SELECT route, max(sales) AS max_sales FROM ticket_sales GROUP BY route"
GROUP_MIN_SQL = "SELECT route, min(sales) AS min_sales FROM ticket_sales GROUP BY route"
GROUP_COUNT_SQL = """
SELECT travel_class, service_type, count(sales) AS n_sales FROM ticket_sales GROUP BY travel_class, service_type
"""
GLOBAL_SUM_SQL = "SELECT CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales FROM ticket_sales"
MEDIAN_BY_CLASS_SQL = """
SELECT travel_class, CAST(quantile_cont(CAST(sales AS DOUBLE), 0.5) AS DOUBLE) AS median_sales
FROM ticket_sales GROUP BY travel_class
"""

BAND_SUM_SQL = """
SELECT b.band_id, b.band_set, b.lo, b.hi, CAST(sum(t.sales) AS DECIMAL(20,2)) AS total_sales
FROM hour_bands b LEFT JOIN ticket_sales t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.band_id, b.band_set, b.lo, b.hi
"""
BAND_MEAN_SQL = """
SELECT b.band_id, CAST(sum(t.sales) AS DOUBLE) / count(t.sales) AS avg_sales
FROM hour_bands b LEFT JOIN ticket_sales t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.band_id
"""
BAND_COUNT_SQL = """
SELECT b.band_id, count(t.sales) AS n_sales
FROM hour_bands b LEFT JOIN ticket_sales t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.band_id
"""
BAND_OVERLAP_SQL = """
WITH b AS (
  SELECT CAST(row_number() OVER (ORDER BY band_id) - 1 AS INTEGER) AS pos, lo || '-' || hi AS hour_band, lo, hi
  FROM hour_bands WHERE band_set = 'peaks'
)
SELECT b.pos, b.hour_band, CAST(sum(t.sales) AS DECIMAL(20,2)) AS total_sales
FROM b LEFT JOIN ticket_sales t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.pos, b.hour_band
"""
HOUR_BAND_SALES_SQL = """
SELECT b.hour_band, CAST(sum(t.sales) AS DECIMAL(20,2)) AS total_sales
FROM (VALUES (0, '3-7', 3, 7), (1, '8-12', 8, 12), (2, '15-19', 15, 19)) b(pos, hour_band, lo, hi)
LEFT JOIN ticket_sales t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.pos, b.hour_band
"""
BAND_CLASS_SALES_SQL = """
SELECT b.hour_band, t.travel_class, CAST(sum(t.sales) AS DECIMAL(20,2)) AS total_sales
FROM (VALUES (0, '3-7', 3, 7), (1, '8-12', 8, 12), (2, '15-19', 15, 19)) b(pos, hour_band, lo, hi)
JOIN ticket_sales t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.hour_band, t.travel_class
"""


def _tumbling(days: int, agg: str, name: str, table: str = "ticket_sales", keys: str = "") -> str:
    k = keys + ", " if keys else ""
    return f"""
SELECT {k}w AS window_start, w + INTERVAL {days} DAY AS window_end, {agg} AS {name}
FROM (SELECT {k}time_bucket(INTERVAL {days} DAY, sold_at, TIMESTAMP '1970-01-01') AS w, sales
      FROM {table} WHERE sold_at IS NOT NULL)
GROUP BY {k}w
"""


SUM_AGG = "CAST(sum(sales) AS DECIMAL(20,2))"
MEAN_AGG = "CAST(sum(sales) AS DOUBLE) / count(sales)"

WINDOW_TUMBLING_SQL = _tumbling(7, SUM_AGG, "total_sales")
WINDOW_MEAN_SQL = _tumbling(28, MEAN_AGG, "avg_sales")
WINDOW_COUNT_SQL = _tumbling(90, "count(sales)", "n_sales")
FOUR_WEEK_SALES_SQL = _tumbling(28, SUM_AGG, "total_sales")
NINETY_DAY_SALES_SQL = _tumbling(90, SUM_AGG, "total_sales")
ROUTE_WINDOW_SALES_SQL = _tumbling(28, SUM_AGG, "total_sales", keys="route")
CLASS_NINETY_DAY_MEANS_SQL = _tumbling(90, MEAN_AGG, "avg_sales", keys="travel_class")


def _sliding(table: str) -> str:
    return f"""
SELECT w AS window_start, w + INTERVAL 28 DAY AS window_end, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
FROM (SELECT time_bucket(INTERVAL 7 DAY, sold_at, TIMESTAMP '1970-01-01') - k * INTERVAL 7 DAY AS w, sales
      FROM {table}, range(4) r(k) WHERE sold_at IS NOT NULL)
GROUP BY w
"""


WINDOW_SLIDING_SQL = _sliding("ticket_sales")

ROUTE_CLASS_SALES_SQL = f"SELECT route, travel_class, {MEAN_AGG} AS avg_sales FROM ticket_sales GROUP BY ALL"
SERVICE_CLASS_SALES_SQL = f"SELECT service_type, travel_class, {MEAN_AGG} AS avg_sales FROM ticket_sales GROUP BY ALL"
HOUR_CLASS_SALES_SQL = f"""
SELECT CAST(hour(sold_at) AS INTEGER) AS sale_hour, travel_class, {MEAN_AGG} AS avg_sales
FROM ticket_sales GROUP BY ALL
"""

STATION_ROUTE_CLASS_SALES_SQL = f"""
SELECT outbound || '-' || inbound AS route, travel_class, {MEAN_AGG} AS avg_sales FROM ticket_sales GROUP BY ALL
"""
STALE_HOUR_MONTHLY_SQL = """
SELECT CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month,
       count(*) AS n_checked, count(*) FILTER (WHERE sale_hour <> hour(sold_at)) AS n_stale
FROM ticket_sales WHERE sold_at IS NOT NULL AND sale_hour IS NOT NULL GROUP BY ALL
"""
DAILY_SALES_SQL = f"""
SELECT CAST(sold_at AS DATE) AS sale_date, count(*) AS n_rows, {SUM_AGG} AS total_sales
FROM ticket_sales WHERE sold_at IS NOT NULL GROUP BY ALL
"""
MONTHLY_ROUTE_SALES_SQL = f"""
SELECT CAST(year(sold_at) AS INTEGER) AS sale_year, CAST(month(sold_at) AS INTEGER) AS sale_month, route,
       count(*) AS n_rows, {SUM_AGG} AS total_sales
FROM ticket_sales WHERE sold_at IS NOT NULL GROUP BY ALL
"""
WEEKDAY_HOUR_SALES_SQL = f"""
SELECT CAST(dayofweek(sold_at) + 1 AS INTEGER) AS sale_weekday, CAST(hour(sold_at) AS INTEGER) AS sale_hour,
       {MEAN_AGG} AS avg_sales
FROM ticket_sales WHERE sold_at IS NOT NULL GROUP BY ALL
"""
PERIOD_ROUTE_CLASS_SALES_SQL = f"""
SELECT route, travel_class, {MEAN_AGG} AS avg_sales FROM ticket_sales
WHERE sold_at >= TIMESTAMP '2024-01-01 00:00:00' AND sold_at < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY ALL
"""

SCAN_MANY_SQL = """
SELECT 'ticket_sales' AS name, count(*) AS n_rows, 9 AS n_columns FROM ticket_sales
UNION ALL SELECT 'sales_feed', count(*), 10 FROM sales_feed
UNION ALL SELECT 'sales_export', count(*), 8 FROM sales_export
"""
SINK_MANY_SQL = """
SELECT 'ticket_sales' AS name, count(*) AS n_rows FROM ticket_sales
UNION ALL SELECT 'sales_feed', count(*) FROM sales_feed
UNION ALL SELECT 'hour_bands', count(*) FROM hour_bands
"""

TYPED_EXPORT_SQL = r"""
WITH s AS (
  SELECT trim(tarih) AS t, trim(satis) AS v, hat, sinif, servis_tipi, gidis, donus FROM sales_export
), typed AS (
  SELECT CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS sold_at,
         CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v AS DECIMAL(10,2)) END AS sales,
         hat AS route, sinif AS travel_class, servis_tipi AS service_type, gidis AS outbound, donus AS inbound
  FROM s
)
SELECT *, CAST(hour(sold_at) AS INTEGER) AS sale_hour FROM typed
"""


def stacked_reports(table: str = "ticket_sales", reports=None) -> str:
    """The six standard reports over ``table`` stacked as ``report, key1, key2, total, mean``."""

    def ts(c: str) -> str:
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"

    parts = {
        "hour_band_sales": f"""
SELECT 'hour_band_sales' AS report, b.hour_band AS key1, CAST(NULL AS VARCHAR) AS key2,
       CAST(sum(t.sales) AS DECIMAL(20,2)) AS total, CAST(NULL AS DOUBLE) AS mean
FROM (VALUES (0, '3-7', 3, 7), (1, '8-12', 8, 12), (2, '15-19', 15, 19)) b(pos, hour_band, lo, hi)
LEFT JOIN {table} t ON hour(t.sold_at) BETWEEN b.lo AND b.hi
GROUP BY b.pos, b.hour_band""",
        "four_week_sales": f"""
SELECT 'four_week_sales', {ts('w')}, {ts('w + INTERVAL 28 DAY')}, CAST(sum(sales) AS DECIMAL(20,2)), NULL
FROM (SELECT time_bucket(INTERVAL 28 DAY, sold_at, TIMESTAMP '1970-01-01') AS w, sales
      FROM {table} WHERE sold_at IS NOT NULL) GROUP BY w""",
        "ninety_day_sales": f"""
SELECT 'ninety_day_sales', {ts('w')}, {ts('w + INTERVAL 90 DAY')}, CAST(sum(sales) AS DECIMAL(20,2)), NULL
FROM (SELECT time_bucket(INTERVAL 90 DAY, sold_at, TIMESTAMP '1970-01-01') AS w, sales
      FROM {table} WHERE sold_at IS NOT NULL) GROUP BY w""",
        "route_class_sales": f"""
SELECT 'route_class_sales', route, travel_class, NULL, {MEAN_AGG} FROM {table} GROUP BY route, travel_class""",
        "service_class_sales": f"""
SELECT 'service_class_sales', service_type, travel_class, NULL, {MEAN_AGG}
FROM {table} GROUP BY service_type, travel_class""",
        "hour_class_sales": f"""
SELECT 'hour_class_sales', CAST(hour(sold_at) AS VARCHAR), travel_class, NULL, {MEAN_AGG}
FROM {table} GROUP BY hour(sold_at), travel_class""",
    }
    chosen = reports or list(parts)
    return "\nUNION ALL\n".join(parts[r] for r in chosen)


REPORT_SUITE_SQL = stacked_reports("ticket_sales")

AMOUNT_BAND_SALES_SQL = """
WITH bands(amount_band, lo, hi) AS (VALUES
    ('0-99.99', 0, 99.99), ('100-249.99', 100, 249.99), ('250-499.99', 250, 499.99),
    ('500-999.99', 500, 999.99), ('1000-99999999.99', 1000, 99999999.99))
SELECT amount_band, count(sales) AS n_sales, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
       median(CAST(sales AS DOUBLE)) AS median_sales
FROM bands LEFT JOIN ticket_sales ON sales BETWEEN lo AND hi
GROUP BY amount_band
"""

FOUR_WEEK_MEDIAN_SALES_SQL = """
SELECT window_start, window_start + INTERVAL 28 DAY AS window_end, median(CAST(sales AS DOUBLE)) AS median_sales
FROM (SELECT time_bucket(INTERVAL 28 DAY, sold_at, TIMESTAMP '1970-01-01') AS window_start, sales
      FROM ticket_sales WHERE sold_at IS NOT NULL)
GROUP BY window_start
"""

ROUTE_YEARLY_CHANGE_SQL = """
WITH now AS (
  SELECT route, time_bucket(INTERVAL 28 DAY, sold_at, TIMESTAMP '1970-01-01') AS w, sum(sales) AS s
  FROM ticket_sales WHERE sold_at IS NOT NULL GROUP BY ALL
), both_years AS (
  SELECT route, w, s AS total_sales, NULL AS earlier_sales FROM now
  UNION ALL SELECT route, w + INTERVAL 364 DAY, NULL, s FROM now
)
SELECT route, w AS window_start, CAST(sum(total_sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(earlier_sales) AS DECIMAL(20,2)) AS earlier_sales,
       CAST(coalesce(sum(total_sales), 0) - coalesce(sum(earlier_sales), 0) AS DECIMAL(20,2)) AS sales_change
FROM both_years WHERE w IN (SELECT w FROM now) GROUP BY route, w
"""

_EXPORT_ONCE = TYPED_EXPORT_SQL.replace("FROM sales_export", "FROM (SELECT DISTINCT * FROM sales_export)")
BACKFILL_MISSING_SALES_SQL = f"""
WITH export_side AS ({_EXPORT_ONCE}), both_sides AS (
  SELECT date_trunc('second', sold_at) AS sold_at, sales, 1 AS e, 0 AS s FROM export_side
  UNION ALL
  SELECT date_trunc('second', sold_at), sales, 0, 1 FROM (SELECT DISTINCT * FROM ticket_sales_2021)
)
SELECT sold_at, sales, CAST(sum(e) AS BIGINT) AS n_export, CAST(sum(s) AS BIGINT) AS n_sales
FROM both_sides GROUP BY sold_at, sales HAVING sum(e) <> sum(s)
"""

EXPORT_REPORT_SUITE_COMPARE_SQL = f"""
WITH typed_export AS ({TYPED_EXPORT_SQL}), e AS ({stacked_reports("typed_export")}),
     s AS ({stacked_reports("ticket_sales_2021")})
SELECT coalesce(e.report, s.report) AS report, coalesce(e.key1, s.key1) AS key1, coalesce(e.key2, s.key2) AS key2,
       e.report IS NOT NULL AS in_export, s.report IS NOT NULL AS in_sales,
       e.total AS export_total, s.total AS sales_total, e.mean AS export_mean, s.mean AS sales_mean
FROM e FULL JOIN s
  ON e.report = s.report AND e.key1 IS NOT DISTINCT FROM s.key1 AND e.key2 IS NOT DISTINCT FROM s.key2
"""

INCREMENTAL_REPORTS_SQL = f"""
WITH all_sales AS (
  SELECT sold_at, sales, route, travel_class, service_type FROM ticket_sales
  UNION ALL SELECT sold_at, sales, route, travel_class, service_type FROM sales_feed
)
SELECT * FROM ({stacked_reports("all_sales")})
"""


def _alike(name: str) -> str:
    return f"lower(translate(regexp_replace(nfc_normalize({name}), '\\s', '', 'g'), 'İIı', 'iii'))"


def _unified(name: str) -> str:
    """The most frequent of the spellings alike to a value."""
    alike = _alike(name)
    return f"""
SELECT stored, first_value(stored) OVER (PARTITION BY alike ORDER BY n DESC, encode(stored)) AS unified
FROM (SELECT {name} AS stored, {alike} AS alike, count(*) AS n FROM ticket_sales WHERE {name} IS NOT NULL GROUP BY ALL)"""


SALES_CLEANUP_SQL = f"""
SELECT DISTINCT sale_id, sold_at, sales, r.unified AS route, c.unified AS travel_class, v.unified AS service_type,
       o.unified AS outbound, i.unified AS inbound, CAST(hour(sold_at) AS INTEGER) AS sale_hour
FROM ticket_sales t
LEFT JOIN ({_unified("route")}) r ON t.route = r.stored
LEFT JOIN ({_unified("travel_class")}) c ON t.travel_class = c.stored
LEFT JOIN ({_unified("service_type")}) v ON t.service_type = v.stored
LEFT JOIN ({_unified("outbound")}) o ON t.outbound = o.stored
LEFT JOIN ({_unified("inbound")}) i ON t.inbound = i.stored
WHERE sales IS NOT NULL AND year(sold_at) BETWEEN 2022 AND 2024
"""

SALES_HISTORY_SQL = """
WITH versions AS (
  SELECT *, 2 AS source FROM sales_feed
  UNION ALL BY NAME SELECT * EXCLUDE (sale_hour), 1 AS source FROM ticket_sales
  UNION ALL BY NAME SELECT * EXCLUDE (sale_hour), 0 AS source FROM ticket_sales_2021
)
SELECT sale_id, sold_at, sales, route, travel_class, service_type, outbound, inbound FROM versions
QUALIFY row_number() OVER (
  PARTITION BY sale_id
  ORDER BY source DESC, batch_no DESC, received_at DESC, sold_at DESC NULLS LAST, sales DESC NULLS LAST,
           encode(route) DESC NULLS LAST, encode(travel_class) DESC NULLS LAST, encode(service_type) DESC NULLS LAST,
           encode(outbound) DESC NULLS LAST, encode(inbound) DESC NULLS LAST) = 1
"""

REPORT_RELEASES_SQL = f"""
SELECT 1 AS release, * FROM ({REPORT_SUITE_SQL}) UNION ALL SELECT 2, * FROM ({INCREMENTAL_REPORTS_SQL})
"""

UNUSUAL_SALES_SQL = f"""
WITH clean AS ({SALES_CLEANUP_SQL}), grouped AS (
  SELECT *, CAST(median(CAST(abs(sales) AS DECIMAL(12,3))) OVER (PARTITION BY route, travel_class, service_type) AS DOUBLE)
            AS usual_amount
  FROM clean WHERE sales <> 0
)
SELECT sale_id, sold_at, sales, route, travel_class, service_type, usual_amount
FROM grouped WHERE abs(sales) >= CAST(round(usual_amount, 3) AS DECIMAL(13,3)) * 10
"""

WATERMARK_REVIEW_SQL = """
WITH batch_max AS (
  SELECT batch_no, max(sold_at) AS m FROM sales_feed GROUP BY batch_no
), marks AS (
  SELECT batch_no, max(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM batch_max
), late AS (
  SELECT d.delay_hours, CAST(f.sold_at AS DATE) AS sale_day, f.sales
  FROM sales_feed f JOIN marks USING (batch_no), (VALUES (1), (6), (24), (48), (72), (96)) d(delay_hours)
  WHERE CAST(CAST(f.sold_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY <= seen - to_hours(d.delay_hours)
)
SELECT delay_hours, count(sale_day) AS n_late, count(DISTINCT sale_day) AS n_days,
       CAST(sum(sales) AS DECIMAL(20,2)) AS late_sales
FROM (VALUES (1), (6), (24), (48), (72), (96)) d(delay_hours) LEFT JOIN late USING (delay_hours)
GROUP BY delay_hours
"""


def _profile(table: str, name: str, is_text: bool) -> str:
    alike = _alike(name) if is_text else "NULL"
    unified = f"count(DISTINCT {alike})" if is_text else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(DISTINCT {name}) AS n_distinct, {unified} AS n_unified,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})), 0) AS top_rows
FROM {table}"""


_PROFILED = {
    "ticket_sales": TICKET_SALES,
    "sales_feed": SALES_FEED,
    "sales_export": SALES_EXPORT,
    "ticket_sales_2021": TICKET_SALES,
}
SALES_PROFILE_SQL = "\nUNION ALL".join(
    _profile(table, *(field.split()[0], field.endswith("string")))
    for table, schema in _PROFILED.items()
    for field in schema.split(", ")
)
