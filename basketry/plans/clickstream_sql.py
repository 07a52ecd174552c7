"""DuckDB statements that state what the clickstream jobs return."""

# Each hit's item list split on every double pipe, with positions and piece counts.
HIT_ITEM_EXPLODE_SQL = r"""
SELECT hit_id, (p - 1)::INT AS pos, parts[p] AS item, len(parts)::INT AS pieces FROM (
  SELECT _id AS hit_id, string_split(_exp.analytics.custom.dims.v13, '||') AS parts
  FROM hits WHERE _exp.analytics.custom.dims.v13 IS NOT NULL),
  LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p)
"""

HITS_FLATTEN_SQL = r"""
SELECT _id, "timestamp", _exp.analytics.custom.dims.v1 AS v1, _exp.analytics.custom.dims.v13 AS v13,
       _exp.analytics.custom.dims.v15 AS v15, _exp.analytics.custom.dims.v22 AS v22,
       web.pageName AS pageName, web.url AS url, web.referrer AS referrer,
       device.kind AS kind, device.os AS os, commerce.revenue AS revenue, commerce.units AS units
FROM hits
"""

# Interaction records: one per (hit, listed item) of hits with user, list and type.
CLICKSTREAM_INTERACTIONS_SQL = r"""
SELECT hit_id, (p - 1)::INT AS pos, parts[p] AS itemId, userId, interactionType, "timestamp",
       {'itemId': parts[p], 'userId': userId, 'interactionType': interactionType, 'timestamp': "timestamp"} AS _tenant
FROM (
  SELECT _id AS hit_id, string_split(_exp.analytics.custom.dims.v13, '||') AS parts,
         _exp.analytics.custom.dims.v1 AS userId, _exp.analytics.custom.dims.v15 AS interactionType, "timestamp"
  FROM hits
  WHERE _exp.analytics.custom.dims.v1 IS NOT NULL AND _exp.analytics.custom.dims.v13 IS NOT NULL
    AND _exp.analytics.custom.dims.v15 IS NOT NULL),
  LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p)
"""

# Per campaign: distinct hits, users, purchases, revenue and units.
HITS_CAMPAIGN_SUMMARY_SQL = r"""
SELECT campaign, count(*) AS hits, count(DISTINCT userId) AS users, count(revenue) AS purchases,
       sum(revenue) AS revenue, sum(units)::BIGINT AS units
FROM (SELECT DISTINCT _id, _exp.analytics.custom.dims.v22 AS campaign, _exp.analytics.custom.dims.v1 AS userId,
             commerce.revenue AS revenue, commerce.units AS units FROM hits)
GROUP BY campaign
"""

# A user's hits without a pause over 30 minutes.
HIT_VISITS_SQL = r"""
WITH h AS (
  SELECT DISTINCT ON (_id) _id, "timestamp" AS t, _exp.analytics.custom.dims.v1 AS userId, web.pageName AS page,
         _exp.analytics.custom.dims.v22 AS campaign, _exp.analytics.custom.dims.v15 AS kind, commerce.revenue AS revenue
  FROM hits WHERE _exp.analytics.custom.dims.v1 IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY userId ORDER BY t, _id) > INTERVAL 30 MINUTE, true) AS begins FROM h),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY t, _id)::BIGINT AS visit FROM g)
SELECT userId, visit, min(t) AS started_at, max(t) AS ended_at, count(*) AS hits, first(page ORDER BY t, _id) AS landing_page,
       first(campaign ORDER BY t, _id) FILTER (WHERE campaign IS NOT NULL) AS campaign,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases, coalesce(sum(revenue), 0.0) AS revenue
FROM v GROUP BY userId, visit
"""
