"""DuckDB SQL stating what the reports on fields and lookups return, used as an independent check.

Runs over views ``profiles``, ``posts``, ``api_pages`` and ``lookup_pages``.
"""

FIELD_DRIFT = """
WITH pages AS (
  SELECT DISTINCT * FROM (SELECT * FROM api_pages UNION ALL SELECT * FROM lookup_pages) WHERE status = 200 AND json_valid(body)
), arrays AS (
  SELECT source, resource, (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
         json_extract(body, CASE WHEN resource IN ('users', 'users/filter') THEN '$.users' ELSE '$.posts' END) AS items FROM pages
), numbered AS (
  SELECT row_number() OVER () AS record, * FROM (
    SELECT source, resource, day, unnest(from_json(items, '["JSON"]')) AS rec FROM arrays WHERE json_type(items) = 'ARRAY')
  WHERE json_type(rec) = 'OBJECT'
), members AS (
  SELECT *, json_extract(rec, '$."' || name || '"') AS value FROM (SELECT *, unnest(json_keys(rec)) AS name FROM numbered)
), sent AS (
  SELECT record, source, resource, day, name AS field, json_type(value) AS kind FROM members
  UNION ALL
  SELECT record, source, resource, day, name || '.' || child, json_type(value, '$."' || child || '"')
  FROM (SELECT *, unnest(json_keys(value)) AS child FROM members WHERE json_type(value) = 'OBJECT')
), declared AS (
  SELECT 'users' AS resource, unnest(['id', 'firstName', 'lastName', 'address', 'address.city', 'address.state']) AS field
  UNION ALL SELECT 'users/filter', 'id'
  UNION ALL SELECT r, unnest(['id', 'userId', 'views', 'reactions', 'reactions.likes', 'reactions.dislikes'])
  FROM (SELECT unnest(['posts', 'users/{id}/posts']) AS r)
), days AS (
  SELECT source, resource, day, count(*) AS records FROM numbered GROUP BY ALL
), wanted AS (
  SELECT source, resource, day, field FROM days JOIN declared USING (resource)
  UNION SELECT source, resource, day, field FROM sent
), kinds AS (
  SELECT source, resource, day, field, record, kind, CASE kind WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'OBJECT' THEN 'object'
    WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL ELSE 'number' END AS type FROM sent
)
SELECT w.source, w.resource, w.day, w.field, d.records, count(k.record) AS present, count(*) FILTER (k.kind = 'NULL') AS nulls,
       coalesce(list_sort(list(DISTINCT k.type) FILTER (k.type IS NOT NULL)), []) AS types,
       EXISTS (SELECT 1 FROM declared x WHERE x.resource = w.resource AND x.field = w.field) AS declared
FROM wanted w JOIN days d USING (source, resource, day) LEFT JOIN kinds k USING (source, resource, day, field)
GROUP BY w.source, w.resource, w.day, w.field, d.records"""

_LOOKUPS = """
WITH lookups AS (
  SELECT DISTINCT source, request_id, fetched_at, status, CASE WHEN status = 200 AND json_valid(body) THEN body END AS body,
         TRY_CAST(regexp_extract(path, '^/users/([0-9]+)/posts', 1) AS BIGINT) AS asked
  FROM lookup_pages WHERE resource = 'users/{id}/posts'
), last_rows AS (
  SELECT source, asked, status FROM lookups WHERE asked IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, asked ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

POSTS_RECONCILE = _LOOKUPS + """, answers AS (
  SELECT * FROM (SELECT *, TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) AS total FROM lookups)
  WHERE total IS NOT NULL AND json_type(body, '$.posts') = 'ARRAY'
), recs AS (
  SELECT *, json_extract(body, '$.posts[' || record_index || ']') AS rec
  FROM (SELECT *, unnest(generate_series(0, json_array_length(body, '$.posts')::BIGINT - 1)) AS record_index FROM answers)
), typed AS (
  SELECT *, CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(rec, '$.id')::BIGINT END AS postId,
    coalesce(json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(rec, '$.views'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(rec, '$.reactions.likes'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(rec, '$.reactions.dislikes'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL') AS valid FROM recs
), held AS (
  SELECT source, asked, count(DISTINCT postId) AS held FROM typed GROUP BY ALL
), advertised AS (
  SELECT source, asked, total FROM answers
  QUALIFY row_number() OVER (PARTITION BY source, asked ORDER BY fetched_at DESC, request_id DESC) = 1
), fully_read AS (
  SELECT asked AS userId FROM last_rows LEFT JOIN held USING (source, asked) LEFT JOIN advertised USING (source, asked)
  GROUP BY asked HAVING bool_and(status = 404 OR coalesce(coalesce(held, 0) >= total, false))
), versions AS (
  SELECT id AS postId, userId, views, reactions.likes AS likes, reactions.dislikes AS dislikes, fetched_at, 0 AS landed, 0 AS request_id, 0 AS record_index FROM posts
  UNION ALL
  SELECT postId, json_extract_string(rec, '$.userId')::BIGINT, json_extract_string(rec, '$.views')::INTEGER,
         json_extract_string(rec, '$.reactions.likes')::INTEGER, json_extract_string(rec, '$.reactions.dislikes')::INTEGER,
         fetched_at, 1, request_id, record_index FROM typed WHERE valid AND postId IS NOT NULL
), newest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY postId ORDER BY fetched_at DESC, landed DESC, request_id DESC, record_index DESC) = 1
)
SELECT postId, userId, views, likes, dislikes,
  CASE WHEN postId NOT IN (SELECT id FROM posts) THEN 'added'
       WHEN postId IN (SELECT postId FROM typed WHERE postId IS NOT NULL) THEN 'returned'
       WHEN userId IN (SELECT userId FROM fully_read) THEN 'removed' ELSE 'kept' END AS state
FROM newest"""

ERASE_CLOSED_ACCOUNTS = _LOOKUPS + """, gone AS (
  SELECT asked AS userId FROM last_rows GROUP BY asked HAVING bool_and(status = 404)
), bodies AS (
  SELECT CASE WHEN status = 200 AND json_valid(body) THEN body END AS body FROM api_pages
  UNION ALL SELECT CASE WHEN status = 200 AND json_valid(body) THEN body END FROM lookup_pages
), owners AS (
  SELECT TRY_CAST(unnest(json_extract_string(body, '$.users[*].id')) AS BIGINT) AS userId FROM bodies
  UNION ALL SELECT TRY_CAST(unnest(json_extract_string(body, '$.posts[*].userId')) AS BIGINT) FROM bodies
)
SELECT userId, (SELECT count(*) FROM profiles p WHERE p.id = g.userId) AS profile_rows,
       (SELECT count(*) FROM posts p WHERE p.userId = g.userId) AS post_rows,
       (SELECT count(*) FROM owners o WHERE o.userId = g.userId) AS landed_records
FROM gone g"""
