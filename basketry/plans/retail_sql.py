"""DuckDB statements that state what the retail panel jobs return.

Each constant is a query over the source tables registered as views under their table
names; the tests run it beside the Spark job and compare the rows.
"""

# Week-date parsing and the panel rows: the latest record per (store, parsed date).
PANEL_ROWS_CTE = r"""
parsed AS (
  SELECT _id, "timestamp", _tenant.date AS date_text, _tenant.store AS store,
         _tenant.storeType AS storeType, _tenant.weeklySales AS weeklySales,
         _tenant.storeSize AS storeSize, _tenant.temperature AS temperature,
         _tenant.regionalFuelPrice AS regionalFuelPrice, _tenant.markdown AS markdown,
         _tenant.cpi AS cpi, _tenant.unemployment AS unemployment, _tenant.isHoliday AS isHoliday,
         CASE
           WHEN regexp_full_match(trim(_tenant.date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
             try_cast(printf('%04d-%02d-%02d', split_part(trim(_tenant.date), '/', 3)::INT,
                             split_part(trim(_tenant.date), '/', 1)::INT,
                             split_part(trim(_tenant.date), '/', 2)::INT) AS DATE)
           WHEN regexp_full_match(trim(_tenant.date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
             try_cast(printf('%04d-%02d-%02d', 2000 + split_part(trim(_tenant.date), '/', 3)::INT,
                             split_part(trim(_tenant.date), '/', 1)::INT,
                             split_part(trim(_tenant.date), '/', 2)::INT) AS DATE)
           WHEN regexp_full_match(trim(_tenant.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
             try_cast(trim(_tenant.date) AS DATE)
         END AS parsed
  FROM store_weeks
),
panel AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store, parsed ORDER BY "timestamp" DESC, _id DESC) AS rn
    FROM parsed WHERE parsed IS NOT NULL)
  WHERE rn = 1
)
"""

# Panel rows with window features, trimmed to complete rows.
PANEL_FEATURES_SQL = "WITH " + PANEL_ROWS_CTE + r""",
dict AS (
  SELECT storeType, (row_number() OVER (ORDER BY count(*) DESC, storeType) - 1)::DOUBLE AS storeTypeIndex
  FROM panel WHERE storeType IS NOT NULL GROUP BY storeType
),
feat AS (
  SELECT p.store, strftime(p.parsed, '%Y-%m-%d') AS date, p.storeType, p.weeklySales, p.storeSize,
         p.temperature, p.regionalFuelPrice, p.markdown, p.cpi, p.unemployment,
         p.isHoliday::INT AS isHoliday, weekofyear(p.parsed)::INT AS week, year(p.parsed)::INT AS year,
         d.storeTypeIndex,
         lag(p.weeklySales, 1) OVER w AS weeklySalesLag,
         lead(p.weeklySales, 1) OVER w AS weeklySalesAhead,
         lead(p.weeklySales, 2) OVER w AS weeklySalesScaled
  FROM panel p LEFT JOIN dict d USING (storeType)
  WINDOW w AS (PARTITION BY p.store ORDER BY p.parsed)
),
full_rows AS (
  SELECT *, CASE WHEN weeklySalesLag = 0 THEN NULL
                 ELSE (weeklySales - weeklySalesLag) / weeklySalesLag END AS weeklySalesDiff
  FROM feat
)
SELECT * FROM full_rows
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(weeklySales) AND NOT isnan(temperature) AND NOT isnan(regionalFuelPrice)
  AND NOT isnan(markdown) AND NOT isnan(cpi) AND NOT isnan(unemployment)
  AND NOT isnan(weeklySalesLag) AND NOT isnan(weeklySalesAhead) AND NOT isnan(weeklySalesScaled)
  AND NOT isnan(weeklySalesDiff)
"""

# Chronological split of the feature rows at 2012-01-27.
TRAIN_TEST_SPLIT_SQL = "SELECT store, date, CASE WHEN date <= '2012-01-27' THEN 'train' ELSE 'test' END AS side FROM (" + PANEL_FEATURES_SQL + ")"

# Previous recorded week per store, the gap in weeks and the relative change.
SALES_CHANGE_SQL = "WITH " + PANEL_ROWS_CTE + r"""
SELECT store, parsed AS date, weeklySales,
       lag(weeklySales) OVER w AS prev_sales,
       floor(date_diff('day', lag(parsed) OVER w, parsed) / 7)::INT AS gap_weeks,
       CASE WHEN lag(weeklySales) OVER w = 0 THEN NULL
            ELSE (weeklySales - lag(weeklySales) OVER w) / lag(weeklySales) OVER w END AS change
FROM panel WINDOW w AS (PARTITION BY store ORDER BY parsed)
"""

# Fridays without a panel row between each store's first and last week.
WEEK_GAPS_SQL = "WITH " + PANEL_ROWS_CTE + r""",
span AS (SELECT store, min(parsed) AS lo, max(parsed) AS hi FROM panel GROUP BY store),
weeks AS (SELECT store, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS date FROM span)
SELECT w.store, w.date FROM weeks w
WHERE dayofweek(w.date) = 5
  AND NOT EXISTS (SELECT 1 FROM panel p WHERE p.store = w.store AND p.parsed = w.date)
"""

# Positional shift by 45 rows over the panel in (date, store) order.
POSITIONAL_SHIFT_SQL = "WITH " + PANEL_ROWS_CTE + r""",
numbered AS (SELECT row_number() OVER (ORDER BY parsed, store) AS rn, store, parsed AS date, weeklySales FROM panel)
SELECT rn, store, date, weeklySales,
       lag(weeklySales, 45) OVER (ORDER BY rn) AS shifted_back,
       lead(weeklySales, 45) OVER (ORDER BY rn) AS shifted_ahead
FROM numbered
"""

# Records sharing (store, raw date), numbered by (timestamp, _id).
DUPLICATE_STORE_WEEKS_SQL = r"""
SELECT * FROM (
  SELECT _tenant.store AS store, _tenant.date AS date, _id, "timestamp", _tenant.weeklySales AS weeklySales,
         row_number() OVER (PARTITION BY _tenant.store, _tenant.date ORDER BY "timestamp", _id)::INT AS seq,
         count(*) OVER (PARTITION BY _tenant.store, _tenant.date)::INT AS group_size
  FROM store_weeks WHERE _tenant.store IS NOT NULL)
WHERE group_size > 1
"""

# Distinct raw date texts with their parsed date.
DATE_PARSE_SQL = "WITH " + PANEL_ROWS_CTE.split("panel AS")[0].rstrip().rstrip(",") + r"""
SELECT date_text AS raw, any_value(parsed) AS parsed, strftime(any_value(parsed), '%Y-%m-%d') AS iso, count(*) AS rows
FROM parsed GROUP BY date_text
"""

# Week numbers and years of every parsed date under the three conventions.
CALENDAR_WEEKS_SQL = "WITH " + PANEL_ROWS_CTE.split("panel AS")[0].rstrip().rstrip(",") + r""",
d AS (SELECT DISTINCT parsed AS date FROM parsed WHERE parsed IS NOT NULL),
s AS (SELECT date, date + ((6 - dayofweek(date) + 7) % 7)::INT AS sat FROM d)
SELECT date, weekofyear(date)::INT AS iso_week, year(date)::INT AS year_calendar,
       ((dayofyear(sat) - 1) // 7 + 1)::INT AS us_week, year(sat)::INT AS us_year,
       ((dayofyear(date) - 1) // 7 + 1)::INT AS ordinal_week
FROM s
"""

# Records whose parsed week lies within 288,000 minutes before 2012-10-27 UTC.
TRAILING_WINDOW_SQL = "WITH " + PANEL_ROWS_CTE.split("panel AS")[0].rstrip().rstrip(",") + r"""
SELECT _id, store, date_text AS date, parsed, weeklySales FROM parsed
WHERE parsed IS NOT NULL AND parsed::TIMESTAMP >= TIMESTAMP '2012-10-27 00:00:00' - INTERVAL 288000 MINUTE
"""

# Store-type frequency dictionary over all records.
STORE_TYPE_DICTIONARY_SQL = r"""
SELECT storeType, rows, (row_number() OVER (ORDER BY rows DESC, storeType) - 1)::DOUBLE AS idx
FROM (SELECT _tenant.storeType AS storeType, count(*) AS rows FROM store_weeks
      WHERE _tenant.storeType IS NOT NULL GROUP BY 1)
"""

# One 0/1 column per declared store type.
STORE_TYPE_ONE_HOT_SQL = r"""
SELECT _id, _tenant.store AS store, _tenant.storeType AS storeType,
       coalesce((_tenant.storeType = 'A')::INT, 0) AS storeType_A,
       coalesce((_tenant.storeType = 'B')::INT, 0) AS storeType_B,
       coalesce((_tenant.storeType = 'C')::INT, 0) AS storeType_C
FROM store_weeks
"""

STORE_WEEKS_DISTINCT_SQL = "SELECT DISTINCT * FROM store_weeks"
STORE_WEEKS_FLATTEN_SQL = "SELECT UNNEST(_tenant) FROM store_weeks"
STORE_WEEKS_RENAME_SQL = 'SELECT _id, eventType, "timestamp", _tenant AS _retail_v2 FROM store_weeks'
STORE_WEEKS_SHAPE_SQL = "SELECT count(*) AS rows, 4 AS columns FROM store_weeks"
STORE_WEEKS_SCAN_WHERE_SQL = r"""
SELECT * FROM store_weeks
WHERE _tenant.store > 10 AND _tenant.store < 60
  AND "timestamp" > TIMESTAMPTZ '2011-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2012-01-01 00:00:00+00'
"""

# Late and restated records per parsed week.
LATE_ARRIVALS_SQL = "WITH " + PANEL_ROWS_CTE.split("panel AS")[0].rstrip().rstrip(",").replace("FROM store_weeks", "FROM (SELECT DISTINCT * FROM store_weeks)") + r""",
pairs AS (
  SELECT store, parsed, count(*) AS n,
         count(*) FILTER (WHERE epoch_us("timestamp") > epoch_us(parsed::TIMESTAMP) + 7 * 86400000000) AS late,
         (count(DISTINCT coalesce(weeklySales::VARCHAR, 'null')) > 1) AS changed
  FROM parsed WHERE parsed IS NOT NULL GROUP BY store, parsed
)
SELECT parsed AS date, sum(n)::BIGINT AS records, sum(late)::BIGINT AS late,
       count(*) FILTER (WHERE n > 1) AS restated, count(*) FILTER (WHERE changed) AS changed
FROM pairs GROUP BY parsed
"""

# Numeric payload description with exact interpolated quartiles.
STORE_WEEKS_DESCRIBE_SQL = r"""
WITH v AS (
  SELECT f.field, f.v FROM store_weeks,
  LATERAL (VALUES ('store', _tenant.store::DOUBLE), ('weeklySales', _tenant.weeklySales),
                  ('storeSize', _tenant.storeSize::DOUBLE), ('temperature', _tenant.temperature),
                  ('regionalFuelPrice', _tenant.regionalFuelPrice), ('markdown', _tenant.markdown),
                  ('cpi', _tenant.cpi), ('unemployment', _tenant.unemployment)) AS f(field, v)
  WHERE f.v IS NOT NULL AND NOT isnan(f.v)
)
SELECT field, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM v GROUP BY field
"""

# Full store × week grid with weekly sales (null where a Friday has no panel row).
STORE_WEEK_FILL_SQL = "WITH " + PANEL_ROWS_CTE + r""",
span AS (SELECT store, min(parsed) AS lo, max(parsed) AS hi FROM panel GROUP BY store),
weeks AS (SELECT store, unnest(generate_series(lo + ((5 - dayofweek(lo) + 7) % 7)::INT, hi, INTERVAL 7 DAY))::DATE AS date FROM span)
SELECT coalesce(w.store, p.store) AS store, coalesce(w.date, p.parsed) AS date, p.weeklySales,
       p.store IS NOT NULL AS present
FROM weeks w FULL JOIN panel p ON p.store = w.store AND p.parsed = w.date
"""
