"""DuckDB statement that states what the flat training and validation files hold."""

from basketry.plans.retail_sql import PANEL_ROWS_CTE

FLAT_HANDOVER_SQL = "WITH " + PANEL_ROWS_CTE + r""",
sided AS (SELECT *, CASE WHEN parsed BETWEEN '2010-02-12' AND '2012-01-27' THEN 'train' WHEN parsed >= '2012-02-03' THEN 'validate' END AS side
          FROM panel WHERE store IS NOT NULL)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY parsed, store) AS pos, strftime(parsed, '%Y-%m-%d') AS date, store, weeklySales,
       storeSize, temperature, regionalFuelPrice, markdown, cpi, unemployment, isHoliday::INT AS isHoliday,
       coalesce(storeType = 'A', false)::INT AS A, coalesce(storeType = 'B', false)::INT AS B, coalesce(storeType = 'C', false)::INT AS C
FROM sided WHERE side IS NOT NULL
"""
