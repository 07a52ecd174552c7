"""DuckDB statements that state what the upload ingestion jobs return."""

# Typed fields and validity of each distinct upload line.
CHECKED_LINES_CTE = r"""
lines AS (SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, body FROM sales_uploads),
j AS (SELECT batch_id, line_no, body, CASE WHEN json_valid(body) THEN body::JSON END AS b FROM lines),
k AS (
  SELECT *, json_type(b, '$._tenant.weeklySales') AS k_ws, json_type(b, '$._tenant.temperature') AS k_t,
         json_type(b, '$._tenant.regionalFuelPrice') AS k_f, json_type(b, '$._tenant.markdown') AS k_m,
         json_type(b, '$._tenant.cpi') AS k_c, json_type(b, '$._tenant.unemployment') AS k_u
  FROM j
),
checked AS (
  SELECT *, coalesce(
      json_type(b) = 'OBJECT' AND json_type(b, '$._id') = 'VARCHAR'
      AND json_type(b, '$.timestamp') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(b, '$.timestamp'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
      AND json_type(b, '$._tenant') = 'OBJECT'
      AND json_type(b, '$._tenant.store') IN ('UBIGINT', 'BIGINT')
      AND json_type(b, '$._tenant.date') = 'VARCHAR'
      AND coalesce(json_type(b, '$._tenant.storeType'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(b, '$._tenant.storeSize'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
      AND coalesce(json_type(b, '$._tenant.isHoliday'), 'NULL') IN ('NULL', 'BOOLEAN')
      AND (coalesce(k_ws, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR (k_ws = 'VARCHAR' AND json_extract_string(b, '$._tenant.weeklySales') = 'NaN'))
      AND (coalesce(k_t, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR (k_t = 'VARCHAR' AND json_extract_string(b, '$._tenant.temperature') = 'NaN'))
      AND (coalesce(k_f, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR (k_f = 'VARCHAR' AND json_extract_string(b, '$._tenant.regionalFuelPrice') = 'NaN'))
      AND (coalesce(k_m, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR (k_m = 'VARCHAR' AND json_extract_string(b, '$._tenant.markdown') = 'NaN'))
      AND (coalesce(k_c, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR (k_c = 'VARCHAR' AND json_extract_string(b, '$._tenant.cpi') = 'NaN'))
      AND (coalesce(k_u, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') OR (k_u = 'VARCHAR' AND json_extract_string(b, '$._tenant.unemployment') = 'NaN')),
      false) AS ok
  FROM k
),
valid AS (
  SELECT batch_id, line_no, json_extract_string(b, '$._id') AS _id, json_extract_string(b, '$.eventType') AS eventType,
         json_extract_string(b, '$.timestamp')::TIMESTAMPTZ AS "timestamp",
         json_extract_string(b, '$._tenant.date') AS date, json_extract(b, '$._tenant.store')::BIGINT AS store,
         json_extract_string(b, '$._tenant.storeType') AS storeType,
         json_extract_string(b, '$._tenant.weeklySales')::DOUBLE AS weeklySales,
         json_extract(b, '$._tenant.storeSize')::BIGINT AS storeSize,
         json_extract_string(b, '$._tenant.temperature')::DOUBLE AS temperature,
         json_extract_string(b, '$._tenant.regionalFuelPrice')::DOUBLE AS regionalFuelPrice,
         json_extract_string(b, '$._tenant.markdown')::DOUBLE AS markdown,
         json_extract_string(b, '$._tenant.cpi')::DOUBLE AS cpi,
         json_extract_string(b, '$._tenant.unemployment')::DOUBLE AS unemployment,
         json_extract(b, '$._tenant.isHoliday')::BOOLEAN AS isHoliday
  FROM checked WHERE ok
)
"""

INGEST_JSON_SQL = "WITH " + CHECKED_LINES_CTE + "SELECT * FROM valid"

INGEST_ONCE_SQL = "WITH " + CHECKED_LINES_CTE + r"""
SELECT v.batch_id, v.line_no, v._id, v.store, v.date, v.weeklySales FROM valid v
JOIN upload_batches b ON b.batch_id = v.batch_id
WHERE b.status = 'success' AND b.closed_at IS NOT NULL
"""

UPLOAD_BATCH_AUDIT_SQL = "WITH " + CHECKED_LINES_CTE + r""",
spread AS (SELECT body, count(DISTINCT batch_id) AS nb FROM checked GROUP BY body),
per AS (SELECT c.batch_id, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid,
               count(*) FILTER (WHERE s.nb > 1) AS dup FROM checked c JOIN spread s USING (body) GROUP BY c.batch_id)
SELECT b.batch_id, b.file_name, b.status, coalesce(p.lines, 0) AS lines, coalesce(p.valid, 0) AS valid,
       coalesce(p.lines - p.valid, 0) AS invalid, coalesce(p.dup, 0) AS duplicate_bodies
FROM upload_batches b LEFT JOIN per p USING (batch_id)
"""

# Members of every object, at any depth outside arrays.
UPLOAD_FIELD_PROFILE_SQL = r"""
WITH RECURSIVE lines AS (SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, body FROM sales_uploads),
objects AS (
  SELECT batch_id, line_no, '' AS prefix, CASE WHEN json_valid(body) THEN body::JSON END AS o FROM lines
), walk AS (
  SELECT batch_id, line_no, '' AS path, 'OBJECT' AS kind, o FROM objects WHERE json_type(o) = 'OBJECT'
  UNION ALL
  SELECT batch_id, line_no, CASE WHEN path = '' THEN k ELSE path || '.' || k END,
         json_type(o, '$."' || k || '"'), json_extract(o, '$."' || k || '"')
  FROM (SELECT *, unnest(json_keys(o)) AS k FROM walk WHERE kind = 'OBJECT')
), named AS (
  SELECT batch_id, line_no, path, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
         WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS type
  FROM walk WHERE path <> ''
)
SELECT path, type, count(DISTINCT (batch_id, line_no)) AS lines, count(DISTINCT batch_id) AS batches,
       CASE WHEN path IN ('_id', 'eventType', 'timestamp', '_tenant.date', '_tenant.storeType') THEN 'string'
            WHEN path = '_tenant' THEN 'object'
            WHEN path IN ('_tenant.store', '_tenant.storeSize') THEN 'integer'
            WHEN path = '_tenant.isHoliday' THEN 'boolean'
            WHEN path IN ('_tenant.weeklySales', '_tenant.temperature', '_tenant.regionalFuelPrice', '_tenant.markdown',
                          '_tenant.cpi', '_tenant.unemployment') THEN 'number' END AS declared
FROM named GROUP BY path, type
"""
