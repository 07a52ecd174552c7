"""DuckDB statements that state what the stored-forecast jobs return."""

from basketry.plans.retail_sql import PANEL_FEATURES_SQL, PANEL_ROWS_CTE

# Current score per (store, date): latest run wins, ties by largest _id.
LATEST_SCORES_CTE = r"""
runs AS (SELECT DISTINCT _tenant.store AS store, _tenant.date AS date, _tenant.prediction AS prediction, _id, "timestamp"
         FROM store_forecasts),
latest AS (
  SELECT store, date, prediction, runs, scored_at FROM (
    SELECT store, date, prediction, "timestamp" AS scored_at,
           count(*) OVER (PARTITION BY store, date) AS runs,
           row_number() OVER (PARTITION BY store, date ORDER BY "timestamp" DESC, _id DESC) AS r
    FROM runs)
  WHERE r = 1
)
"""

FORECAST_SCORES_LATEST_SQL = "WITH " + LATEST_SCORES_CTE + "SELECT * FROM latest"

VS_ACTUAL_CTE = "WITH " + PANEL_ROWS_CTE + "," + LATEST_SCORES_CTE + r""",
va AS (
  SELECT l.store, l.date, l.prediction, nx.weeklySales AS actual, nw.weeklySales AS naive
  FROM latest l
  LEFT JOIN panel nx ON nx.store = l.store AND nx.parsed = CAST(l.date AS DATE) + 7
  LEFT JOIN panel nw ON nw.store = l.store AND nw.parsed = CAST(l.date AS DATE)
)
"""

FORECAST_VS_ACTUAL_SQL = VS_ACTUAL_CTE + r"""
SELECT store, date, prediction, actual, naive, prediction - actual AS error,
       CASE WHEN actual IS NULL OR actual = 0 THEN NULL ELSE abs(prediction - actual) / abs(actual) END AS abs_pct
FROM va
"""

FORECAST_METRICS_SQL = VS_ACTUAL_CTE + r""",
pairs AS (SELECT * FROM va WHERE prediction IS NOT NULL AND actual IS NOT NULL),
agg AS (
  SELECT avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape,
         avg(abs(actual - prediction)) AS mae, sqrt(avg(pow(actual - prediction, 2))) AS rmse,
         avg(abs(actual - naive)) AS naive_mae
  FROM pairs
)
SELECT unnest(['MAPE', 'MAE', 'RMSE', 'MASE']) AS name,
       unnest([mape, mae, rmse, CASE WHEN naive_mae = 0 THEN NULL ELSE mae / naive_mae END]) AS value,
       'double' AS valueType
FROM agg
"""

FORECAST_ERROR_BY_STORE_SQL = VS_ACTUAL_CTE + r"""
SELECT store, count(*) AS n, avg(abs(actual - prediction)) AS mae, sqrt(avg(pow(actual - prediction, 2))) AS rmse,
       avg(prediction - actual) AS bias,
       avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape
FROM va WHERE prediction IS NOT NULL AND actual IS NOT NULL GROUP BY store
"""

NAIVE_FORECAST_SCORES_SQL = "WITH " + PANEL_ROWS_CTE + r"""
SELECT 'empty' AS _id, 'empty' AS eventType, TIMESTAMPTZ '2019-01-01 00:00:00+00' AS "timestamp",
       {'date': strftime(parsed, '%Y-%m-%d'), 'store': store, 'prediction': weeklySales} AS _tenant
FROM panel WHERE weeklySales IS NOT NULL AND parsed >= DATE '2012-02-03'
"""

FEATURES_MATERIALIZE_SQL = r"""
SELECT 'empty' AS _id, 'empty' AS eventType, TIMESTAMPTZ '2019-01-01 00:00:00+00' AS "timestamp",
       store, date, weeklySales, weeklySalesLag, weeklySalesAhead, weeklySalesScaled, weeklySalesDiff,
       storeTypeIndex, week, year, isHoliday
FROM (""" + PANEL_FEATURES_SQL + ")"

FORECAST_ERROR_BY_WEEK_SQL = VS_ACTUAL_CTE + r"""
SELECT CAST(date AS DATE) AS date, count(*) AS n, avg(abs(actual - prediction)) AS mae,
       sqrt(avg(pow(actual - prediction, 2))) AS rmse, avg(prediction - actual) AS bias,
       avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape
FROM va WHERE prediction IS NOT NULL AND actual IS NOT NULL GROUP BY 1
"""

# Sales of each scored week as known at the time of the run, and as known now.
FORECAST_INPUTS_AS_OF_SQL = "WITH " + PANEL_ROWS_CTE + r""",
runs AS (SELECT DISTINCT ON (_id) _id, _tenant.store AS store, _tenant.date AS date, "timestamp" AS run_at,
                CASE WHEN regexp_full_match(_tenant.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(_tenant.date AS DATE) END AS week
         FROM store_forecasts),
rec AS (SELECT store, parsed, weeklySales, "timestamp" AS t, _id FROM parsed WHERE parsed IS NOT NULL)
SELECT r._id, r.store, r.date, r.run_at,
       (SELECT {'v': weeklySales} FROM rec WHERE rec.store = r.store AND parsed = week AND t <= run_at ORDER BY t DESC, rec._id DESC LIMIT 1).v AS known_sales,
       (SELECT max(t) FROM rec WHERE rec.store = r.store AND parsed = week AND t <= run_at) AS known_at,
       (SELECT max(parsed) FROM rec WHERE rec.store = r.store AND t <= run_at) AS newest_week,
       (SELECT {'v': weeklySales} FROM rec WHERE rec.store = r.store AND parsed = week ORDER BY t DESC, rec._id DESC LIMIT 1).v AS final_sales
FROM runs r
"""
