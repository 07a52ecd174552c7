"""DuckDB statements that state what the ratings jobs return."""

CATEGORIES_CTE = r"""
lv AS (SELECT product_id, taxonomy,
              list_filter(list_transform(string_split(taxonomy, '>'), lambda x: lower(trim(x))), lambda x: x <> '') AS levels
       FROM catalog),
cats AS (SELECT product_id, CASE WHEN len(levels) >= 2 THEN array_to_string(levels[1:2], ' > ') END AS category FROM lv),
catnum AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS catid
           FROM (SELECT DISTINCT category FROM cats WHERE category IS NOT NULL)),
pc AS (SELECT c.product_id, c.category, n.catid FROM cats c LEFT JOIN catnum n USING (category))
"""

VISITORS_CTE = r"""
vids AS (SELECT visitor_id, (row_number() OVER (ORDER BY visitor_id) - 1)::INT AS userid
         FROM (SELECT DISTINCT visitor_id FROM visitor_events))
"""

WEIGHTED_CTE = CATEGORIES_CTE + "," + VISITORS_CTE + r""",
ev AS (SELECT DISTINCT * FROM visitor_events),
w AS (SELECT e.*, CASE lower(trim(action)) WHEN 'view' THEN 1.0 WHEN 'add-to-cart' THEN 2.0
                  WHEN 'checkout' THEN 3.0 WHEN 'purchase' THEN 4.0 END AS weight,
             (epoch_us(event_time) // 86400000000)::INT AS dayn
      FROM ev e),
wr AS (SELECT w.*, pc.catid, v.userid FROM w JOIN pc USING (product_id) JOIN vids v USING (visitor_id)
       WHERE weight IS NOT NULL AND pc.catid IS NOT NULL),
sp AS (SELECT *, CASE WHEN dayn = (SELECT max(dayn) FROM wr) THEN 'test'
                      WHEN dayn >= (SELECT max(dayn) FROM wr) - 7 THEN 'train' END AS side FROM wr),
split AS (SELECT side, userid, catid, sum(weight)::DOUBLE AS ratings FROM sp WHERE side IS NOT NULL GROUP BY ALL)
"""

VISITOR_DENSE_IDS_SQL = "WITH " + VISITORS_CTE + r"""
SELECT v.visitor_id, v.userid, count(*) AS events FROM visitor_events e JOIN vids v USING (visitor_id) GROUP BY ALL
"""

CATEGORY_AT_LEVEL_SQL = "WITH " + CATEGORIES_CTE + "SELECT product_id, category, catid FROM pc"

IMPLICIT_RATINGS_SQL = "WITH " + WEIGHTED_CTE + r"""
SELECT userid, catid, sum(weight)::DOUBLE AS ratings, count(*) AS events FROM wr GROUP BY ALL
"""

RATINGS_TIME_SPLIT_SQL = "WITH " + WEIGHTED_CTE + "SELECT * FROM split"

RATINGS_VISITOR_SAMPLE_SQL = "WITH " + WEIGHTED_CTE + r""",
taken AS (SELECT visitor_id FROM (SELECT visitor_id, row_number() OVER (ORDER BY md5('1:' || visitor_id), visitor_id) AS r
          FROM vids) WHERE r <= greatest(1, round_even(0.01 * (SELECT count(*) FROM vids), 0)))
SELECT s.* FROM split s WHERE s.userid IN (SELECT userid FROM vids JOIN taken USING (visitor_id))
"""

VISITOR_ACTION_FUNNEL_SQL = r"""
SELECT make_date(1970, 1, 1) + (epoch_us(event_time) // 86400000000)::INT AS day, lower(trim(action)) AS action,
       count(*) AS events, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late
FROM (SELECT DISTINCT * FROM visitor_events) GROUP BY ALL
"""

# Every prefix of the products' taxonomy levels, with products and weighted events at or below it.
PRODUCT_TAXONOMY_SQL = "WITH " + CATEGORIES_CTE + r""",
placed AS (SELECT product_id, levels, unnest(generate_series(1, len(levels))) AS level FROM lv WHERE taxonomy IS NOT NULL AND len(levels) > 0),
nodes AS (SELECT array_to_string(levels[1:level], ' > ') AS path, level::INT AS level,
                 CASE WHEN level > 1 THEN array_to_string(levels[1:level - 1], ' > ') END AS parent,
                 count(*) AS products, count(*) FILTER (WHERE level = len(levels)) AS own_products FROM placed GROUP BY ALL),
ev AS (SELECT DISTINCT ON (hit_id) * FROM visitor_events),
seen AS (SELECT array_to_string(levels[1:level], ' > ') AS path, count(*) AS events, count(DISTINCT visitor_id) AS visitors
         FROM ev JOIN placed USING (product_id) WHERE lower(trim(action)) IN ('view', 'add-to-cart', 'checkout', 'purchase') GROUP BY ALL)
SELECT n.*, coalesce(events, 0) AS events, coalesce(visitors, 0) AS visitors FROM nodes n LEFT JOIN seen USING (path)
"""

# What the same visitor does between one search and the next.
SEARCH_TERM_OUTCOMES_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (hit_id) visitor_id, event_time, hit_id, lower(trim(action)) AS action, search_term FROM visitor_events),
n AS (SELECT *, count(*) FILTER (WHERE action = 'search') OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id) AS s FROM ev),
per AS (SELECT visitor_id, s, nullif(lower(trim(max(search_term) FILTER (WHERE action = 'search'))), '') AS term,
               bool_or(action = 'view') AS viewed, bool_or(action = 'add-to-cart') AS carted, bool_or(action = 'purchase') AS purchased,
               count(*) = 1 AS dead_end FROM n WHERE s > 0 GROUP BY ALL)
SELECT term, count(*) AS searches, count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE viewed) AS viewed,
       count(*) FILTER (WHERE carted) AS carted, count(*) FILTER (WHERE purchased) AS purchased, count(*) FILTER (WHERE dead_end) AS dead_ends
FROM per GROUP BY term
"""
