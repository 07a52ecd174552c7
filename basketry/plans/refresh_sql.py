"""DuckDB statement that states what the stored panel features hold once all ready upload batches are in."""

from basketry.plans.ingest_sql import CHECKED_LINES_CTE
from basketry.plans.retail_sql import PANEL_FEATURES_SQL

# The panel features over ingested records and the valid lines of closed, successful batches.
FEATURES_REFRESH_SQL = "WITH " + CHECKED_LINES_CTE + r""",
all_records AS (
  SELECT _id, "timestamp", _tenant, -1 AS batch_id, -1 AS line_no FROM main.store_weeks
  UNION ALL
  SELECT v._id, v."timestamp"::TIMESTAMP, {
      'date': v.date, 'store': v.store, 'storeType': v.storeType, 'weeklySales': v.weeklySales, 'storeSize': v.storeSize,
      'temperature': v.temperature, 'regionalFuelPrice': v.regionalFuelPrice, 'markdown': v.markdown, 'cpi': v.cpi,
      'unemployment': v.unemployment, 'isHoliday': v.isHoliday}, v.batch_id, v.line_no
  FROM valid v JOIN upload_batches b ON b.batch_id = v.batch_id WHERE b.status = 'success' AND b.closed_at IS NOT NULL),
store_weeks AS (
  SELECT _id, "timestamp", _tenant FROM all_records
  QUALIFY row_number() OVER (PARTITION BY _id, "timestamp", _tenant.store, trim(_tenant.date) ORDER BY batch_id DESC, line_no DESC) = 1),
""" + PANEL_FEATURES_SQL.removeprefix("WITH ")
