"""DuckDB statements that state what the interaction-log jobs return."""

# Flat interaction rows.
LOG_CTE = r"""
log AS (
  SELECT _id, "timestamp", _tenant.itemId AS itemId, _tenant.userId AS userId,
         _tenant.interactionType AS interactionType, _tenant."timestamp" AS event_time
  FROM interactions
)
"""

TOP_ITEMS_SQL = "WITH " + LOG_CTE + r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, itemId)::INT AS rank, itemId, rows
  FROM (SELECT itemId, count(*) AS rows FROM log WHERE itemId IS NOT NULL GROUP BY itemId))
WHERE rank <= 5
"""

USER_HISTORY_SQL = "WITH " + LOG_CTE + r"""
SELECT userId, list(itemId ORDER BY "timestamp", _id) AS items,
       string_agg(itemId, '#' ORDER BY "timestamp", _id) AS history, count(*)::INT AS n
FROM log WHERE userId IS NOT NULL AND itemId IS NOT NULL GROUP BY userId
"""

USER_LAST_ITEM_SQL = "WITH " + LOG_CTE + r"""
SELECT userId, itemId, "timestamp" FROM (
  SELECT userId, itemId, "timestamp",
         row_number() OVER (PARTITION BY userId ORDER BY "timestamp" DESC, _id DESC) AS r
  FROM log WHERE userId IS NOT NULL AND itemId IS NOT NULL)
WHERE r = 1
"""

ITEM_USER_COUNTS_SQL = "WITH " + LOG_CTE + r"""
SELECT itemId, count(userId) AS events, count(DISTINCT userId) AS users
FROM log WHERE itemId IS NOT NULL GROUP BY itemId
"""

TYPE_COUNTS_SQL = "WITH " + LOG_CTE + r"""
SELECT interactionType, count(*) AS rows, count(DISTINCT userId) AS users, count(DISTINCT itemId) AS items
FROM log GROUP BY interactionType
"""

DESCRIBE_TEXT_SQL = "WITH " + LOG_CTE + r""",
v AS (
  SELECT 'itemId' AS field, itemId AS value FROM log UNION ALL
  SELECT 'userId', userId FROM log UNION ALL
  SELECT 'interactionType', interactionType FROM log
),
c AS (SELECT field, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, sum(n)::BIGINT AS count, count(*) AS unique,
       arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM c GROUP BY field
"""

PREVIEW_SQL = "WITH " + LOG_CTE + r"""SELECT * FROM log ORDER BY "timestamp", _id LIMIT 100"""

SAMPLE_FRACTION_SQL = "WITH " + LOG_CTE + r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY md5('1:' || _id), _id) AS rank, _id, "timestamp", itemId, userId, interactionType
  FROM log)
WHERE rank <= round_even(0.5 * (SELECT count(*) FROM log), 0)
"""

SAMPLE_PREFIX_SQL = "WITH " + LOG_CTE + r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY "timestamp", _id) AS pos, _id, "timestamp", itemId, userId
  FROM log WHERE itemId IS NOT NULL)
WHERE pos <= round_even(0.5 * (SELECT count(*) FROM log WHERE itemId IS NOT NULL), 0)
"""

# m(u, a) and pair counts over a given set of rows (CTE named rows_in must exist).
PAIRS_CTE = r"""
m AS (SELECT userId AS u, itemId AS a, count(*) AS m FROM rows_in
      WHERE userId IS NOT NULL AND itemId IS NOT NULL GROUP BY 1, 2),
pairs AS (
  SELECT x.a AS item, y.a AS other,
         sum(CASE WHEN x.a = y.a THEN x.m * (x.m - 1) ELSE x.m * y.m END)::BIGINT AS cnt
  FROM m x JOIN m y ON x.u = y.u GROUP BY 1, 2 HAVING cnt > 0
)
"""

COOCCURRENCE_SQL = "WITH " + LOG_CTE + ", rows_in AS (SELECT * FROM log), " + PAIRS_CTE + "SELECT * FROM pairs"

TOP_NEIGHBOURS_SQL = "WITH " + LOG_CTE + ", rows_in AS (SELECT * FROM log), " + PAIRS_CTE + r"""
SELECT item, rank, other, cnt FROM (
  SELECT item, row_number() OVER (PARTITION BY item ORDER BY cnt DESC, other)::INT AS rank, other, cnt FROM pairs)
WHERE rank <= 5
"""

POPULAR_LIST_CTE = r"""
nn AS (SELECT * FROM log WHERE itemId IS NOT NULL),
pre AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY "timestamp", _id) AS pos FROM nn)
        WHERE pos <= round_even(0.5 * (SELECT count(*) FROM nn), 0)),
top AS (SELECT itemId, count(*) AS c FROM pre GROUP BY itemId ORDER BY c DESC, itemId LIMIT 5),
lst AS (SELECT list(itemId ORDER BY c DESC, itemId) AS items FROM top),
users AS (SELECT DISTINCT userId FROM nn WHERE userId IS NOT NULL),
poplists AS (SELECT userId, items FROM users, lst)
"""

POPULARITY_SQL = "WITH " + LOG_CTE + "," + POPULAR_LIST_CTE + "SELECT userId, array_to_string(items, '#') AS recommendations FROM poplists"


def _cooc_lists_cte(order: str, name: str) -> str:
    return rf"""
smp_{name} AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY md5('1:' || _id), _id) AS r FROM log)
        WHERE r <= round_even(0.5 * (SELECT count(*) FROM log), 0) AND itemId IS NOT NULL),
m_{name} AS (SELECT userId AS u, itemId AS a, count(*) AS m FROM smp_{name} WHERE userId IS NOT NULL GROUP BY 1, 2),
pairs_{name} AS (
  SELECT x.a AS item, y.a AS other,
         sum(CASE WHEN x.a = y.a THEN x.m * (x.m - 1) ELSE x.m * y.m END)::BIGINT AS cnt
  FROM m_{name} x JOIN m_{name} y ON x.u = y.u GROUP BY 1, 2 HAVING cnt > 0),
fb_{name} AS (SELECT list(itemId ORDER BY c DESC, itemId) AS items FROM
        (SELECT itemId, count(*) AS c FROM smp_{name} GROUP BY itemId ORDER BY c DESC, itemId LIMIT 5)),
nb_{name} AS (SELECT item, list(other ORDER BY rk) AS items FROM
        (SELECT item, other, row_number() OVER (PARTITION BY item ORDER BY {order}) AS rk FROM pairs_{name})
        WHERE rk <= 5 GROUP BY item),
last_{name} AS (SELECT userId, itemId FROM (SELECT userId, itemId, row_number() OVER
        (PARTITION BY userId ORDER BY "timestamp" DESC, _id DESC) AS r FROM log
        WHERE userId IS NOT NULL AND itemId IS NOT NULL) WHERE r = 1),
lists_{name} AS (SELECT l.userId, coalesce(nb.items, fb.items) AS items
        FROM last_{name} l LEFT JOIN nb_{name} nb ON nb.item = l.itemId, fb_{name} fb)
"""


COOCCURRENCE_RECOMMENDER_SQL = ("WITH " + LOG_CTE + "," + _cooc_lists_cte("other DESC", "d")
                                + "SELECT userId, array_to_string(items, '#') AS recommendations FROM lists_d")
COOCCURRENCE_BY_COUNT_SQL = ("WITH " + LOG_CTE + "," + _cooc_lists_cte("cnt DESC, other", "c")
                             + "SELECT userId, array_to_string(items, '#') AS recommendations FROM lists_c")

# History sets and per-user overlap with a list table (CTE named the_lists must exist).
OVERLAP_CTE = r"""
hist AS (SELECT userId, list(DISTINCT itemId) AS h FROM log WHERE userId IS NOT NULL AND itemId IS NOT NULL GROUP BY userId),
ov AS (
  SELECT l.userId, list_filter(l.items, lambda x: list_contains(coalesce(h.h, []), x)) AS overlap,
         len(list_filter(l.items, lambda x: list_contains(coalesce(h.h, []), x)))::INT AS hits,
         coalesce(list_sum(list_transform(generate_series(1, len(l.items)),
             lambda i: CASE WHEN list_contains(coalesce(h.h, []), l.items[i]) THEN pow(2.0, -i) ELSE 0.0 END)), 0.0) AS precision
  FROM the_lists l LEFT JOIN hist h USING (userId)
)
"""

RECOMMENDATION_OVERLAP_SQL = ("WITH " + LOG_CTE + "," + POPULAR_LIST_CTE + ", the_lists AS (SELECT * FROM poplists),"
                              + OVERLAP_CTE + "SELECT userId, overlap, hits, precision FROM ov")


def _metric_block(model: str, lists: str) -> str:
    return (f"(WITH the_lists AS (SELECT * FROM {lists}), " + OVERLAP_CTE.strip()
            + f" SELECT '{model}' AS model, unnest(['Recall', 'Precision']) AS name,"
            + " unnest([avg((hits > 0)::DOUBLE), avg(precision)]) AS value, 'double' AS valueType FROM ov)")


RECOMMENDER_METRICS_SQL = (
    "WITH " + LOG_CTE + "," + POPULAR_LIST_CTE + "," + _cooc_lists_cte("other DESC", "d").rstrip()
    + "," + _cooc_lists_cte("cnt DESC, other", "c")
    + _metric_block("popularity", "poplists") + " UNION ALL " + _metric_block("cooccurrence", "lists_d")
    + " UNION ALL " + _metric_block("cooccurrence_count", "lists_c")
)

# Distinct users per item at each normalized funnel step, and viewers who purchased.
ITEM_CONVERSION_FUNNEL_SQL = "WITH " + LOG_CTE + r""",
t AS (SELECT DISTINCT itemId, lower(trim(interactionType)) AS step, userId FROM log
      WHERE itemId IS NOT NULL AND userId IS NOT NULL
        AND lower(trim(interactionType)) IN ('view', 'click', 'addtocart', 'purchase'))
SELECT itemId, count(*) FILTER (WHERE step = 'view') AS viewers, count(*) FILTER (WHERE step = 'click') AS clickers,
       count(*) FILTER (WHERE step = 'addtocart') AS carters, count(*) FILTER (WHERE step = 'purchase') AS purchasers,
       CASE WHEN count(*) FILTER (WHERE step = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE step = 'purchase'))::DOUBLE / count(*) FILTER (WHERE step = 'view') END AS view_to_purchase
FROM t GROUP BY itemId
"""

# Demand by day and second-level category; items match products regardless of case and surrounding spaces.
CATEGORY_DEMAND_SQL = "WITH " + LOG_CTE + r""",
seen AS (SELECT DISTINCT ON (_id) * FROM log WHERE itemId IS NOT NULL AND event_time IS NOT NULL),
products AS (
  SELECT DISTINCT ON (item) item, price, CASE WHEN len(levels) >= 2 THEN levels[1] || ' > ' || levels[2] END AS category
  FROM (SELECT lower(trim(product_id)) AS item, product_id, price,
               list_filter(list_transform(string_split(taxonomy, '>'), lambda x: lower(trim(x))), lambda x: x <> '') AS levels FROM catalog)
  ORDER BY item, product_id)
SELECT event_time::DATE AS day, category, count(*) AS events, count(DISTINCT userId) AS users,
       count(*) FILTER (WHERE lower(trim(interactionType)) = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE lower(trim(interactionType)) = 'purchase'), 0.0) AS value
FROM seen LEFT JOIN products ON item = lower(trim(itemId)) GROUP BY ALL
"""


def _later_metrics(model: str, lists: str) -> str:
    return rf"""
SELECT '{model}' AS model, unnest(['Recall', 'Precision']) AS name, unnest([avg((hits > 0)::DOUBLE), avg(precision)]) AS value, 'double' AS valueType
FROM (SELECT len(list_filter(items, lambda x: list_contains(h, x))) AS hits,
             coalesce(list_sum(list_transform(items, lambda x, i: CASE WHEN list_contains(h, x) THEN pow(2.0, -i) ELSE 0.0 END)), 0.0) AS precision
      FROM {lists} JOIN later_items USING (userId))"""


# Lists learned from the first half of the log, judged by the second half.
HOLDOUT_METRICS_SQL = "WITH " + LOG_CTE + r""",
placed AS (SELECT *, row_number() OVER (ORDER BY "timestamp", _id) AS pos, count(*) OVER () AS n
           FROM (SELECT DISTINCT ON (_id) * FROM log WHERE userId IS NOT NULL AND itemId IS NOT NULL)),
rows_in AS (SELECT * FROM placed WHERE pos <= round_even(0.5 * n, 0)),
later_items AS (SELECT userId, list(DISTINCT itemId) AS h FROM placed WHERE pos > round_even(0.5 * n, 0) GROUP BY userId),
popular AS (SELECT coalesce(list(itemId ORDER BY c DESC, itemId), []) AS items
            FROM (SELECT itemId, count(*) AS c FROM rows_in GROUP BY itemId ORDER BY c DESC, itemId LIMIT 5)),
""" + PAIRS_CTE + r""",
near AS (SELECT item, list(other ORDER BY r) AS items
         FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY cnt DESC, other) AS r FROM pairs) WHERE r <= 5 GROUP BY item),
last_items AS (SELECT userId, last(itemId ORDER BY "timestamp", _id) AS item FROM rows_in GROUP BY userId),
by_popularity AS (SELECT userId, items FROM later_items, popular),
by_count AS (SELECT userId, coalesce(near.items, popular.items) AS items FROM later_items LEFT JOIN last_items USING (userId) LEFT JOIN near USING (item), popular)
""" + _later_metrics("popularity", "by_popularity") + " UNION ALL " + _later_metrics("cooccurrence_count", "by_count")
