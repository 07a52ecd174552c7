"""DuckDB statements that state the final results of the streaming jobs."""

from basketry.plans.clickstream_sql import CLICKSTREAM_INTERACTIONS_SQL
from basketry.plans.ingest_sql import CHECKED_LINES_CTE

UPLOADS_STREAM_SQL = "WITH " + CHECKED_LINES_CTE + 'SELECT batch_id, line_no, _id, "timestamp", store, date, weeklySales FROM valid'

HITS_STREAM_SQL = 'SELECT hit_id, pos, itemId, userId, interactionType, "timestamp" FROM (' + CLICKSTREAM_INTERACTIONS_SQL + ")"

INTERACTIONS_DEDUP_SQL = r"""
SELECT DISTINCT _id, "timestamp", _tenant.itemId AS itemId, _tenant.userId AS userId,
       _tenant.interactionType AS interactionType, _tenant."timestamp" AS event_time
FROM interactions
"""

ITEM_COUNTS_SQL = r"""
SELECT _tenant.itemId AS itemId, count(*) AS rows, max("timestamp") AS last_seen
FROM interactions WHERE _tenant.itemId IS NOT NULL GROUP BY 1
"""

HOURLY_WINDOWS_SQL = r"""
SELECT time_bucket(INTERVAL 1 HOUR, _tenant."timestamp") AS window_start, _tenant.interactionType AS interactionType,
       count(*) AS rows, count(DISTINCT _tenant.userId) AS users
FROM interactions WHERE _tenant."timestamp" IS NOT NULL GROUP BY 1, 2
"""
