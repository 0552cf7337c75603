"""DuckDB SQL stating what the landed-page plans return, used as an independent check.

Runs over views ``api_pages``, ``posts`` and ``profiles``. JSON is read with
DuckDB's own JSON functions: ``json_valid`` decides whether a body parses and
``json_type`` decides whether a value is an integer, a string or an object.
"""

# Landed rows once each, and the status-200 bodies that parse with their array.
_BASE = """
WITH dedup AS (
  SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at) = 1
), ok AS (
  SELECT *, CASE WHEN resource IN ('posts', 'users/{id}/posts') THEN 'posts' ELSE 'users' END AS arr,
         CASE WHEN json_valid(body) THEN
           json_type(body::JSON, '$.' || CASE WHEN resource IN ('posts', 'users/{id}/posts')
                                              THEN 'posts' ELSE 'users' END) = 'ARRAY'
         ELSE false END AS parses
  FROM dedup WHERE status = 200
), good AS (
  SELECT * FROM ok WHERE parses
), recs AS (
  SELECT request_id, source, resource, path, skip, fetched_at, body, arr, record_index,
         json_extract(body, '$.' || arr || '[' || record_index || ']') AS rec
  FROM (SELECT *, unnest(generate_series(0, json_array_length(body, '$.' || arr)::BIGINT - 1)) AS record_index FROM good)
), typed AS (
  SELECT *,
    CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.userId') AS BIGINT) END AS userId,
    CASE WHEN json_type(rec, '$.views') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.views') AS INTEGER) END AS views,
    CASE WHEN json_type(rec, '$.reactions.likes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.reactions.likes') AS INTEGER) END AS likes,
    CASE WHEN json_type(rec, '$.reactions.dislikes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.reactions.dislikes') AS INTEGER) END AS dislikes,
    CASE WHEN json_type(rec, '$.firstName') = 'VARCHAR' THEN json_extract_string(rec, '$.firstName') END AS firstName,
    CASE WHEN json_type(rec, '$.lastName') = 'VARCHAR' THEN json_extract_string(rec, '$.lastName') END AS lastName,
    CASE WHEN json_type(rec, '$.gender') = 'VARCHAR' THEN json_extract_string(rec, '$.gender') END AS gender,
    coalesce(json_type(rec, '$.address') = 'OBJECT', false) AS has_address,
    CASE WHEN json_type(rec, '$.address.city') = 'VARCHAR' THEN json_extract_string(rec, '$.address.city') END AS city,
    CASE WHEN json_type(rec, '$.address.state') = 'VARCHAR' THEN json_extract_string(rec, '$.address.state') END AS state,
    coalesce(json_type(rec, '$.reactions') = 'OBJECT', false) AS has_reactions,
    coalesce(json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT'), false) AS id_ok,
    coalesce(json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT'), false) AS user_ok,
    coalesce(json_type(rec, '$.views'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(rec, '$.reactions.likes'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(rec, '$.reactions.dislikes'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AS counters_ok
  FROM recs
), valid_posts AS (
  SELECT * FROM typed WHERE arr = 'posts' AND id_ok AND user_ok AND counters_ok
)
"""

JSON_PAGE_DECODE = _BASE + """
SELECT request_id, record_index::INTEGER AS record_index, id, userId, views, likes, dislikes
FROM typed WHERE resource = 'posts'"""

UNION_BATCHES = """
WITH pages AS (
  SELECT request_id, body FROM api_pages
  WHERE status = 200 AND resource = 'posts' AND json_valid(body)
), good AS (
  SELECT * FROM pages WHERE json_type(body::JSON, '$.posts') = 'ARRAY'
), recs AS (
  SELECT request_id, json_extract(body, '$.posts[' || i || ']') AS rec
  FROM (SELECT *, unnest(generate_series(0, json_array_length(body, '$.posts')::BIGINT - 1)) AS i FROM good)
)
SELECT request_id,
  CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.userId') AS BIGINT) END AS userId,
  CASE WHEN json_type(rec, '$.views') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.views') AS INTEGER) END AS views,
  CASE WHEN json_type(rec, '$.reactions.likes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.reactions.likes') AS INTEGER) END AS likes,
  CASE WHEN json_type(rec, '$.reactions.dislikes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.reactions.dislikes') AS INTEGER) END AS dislikes
FROM recs"""

POSTS_INGEST = _BASE + """
SELECT id AS postId, userId, views, likes, dislikes FROM valid_posts WHERE resource = 'posts'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, record_index DESC) = 1"""

USERS_INGEST = _BASE + """
SELECT id AS userId, firstName, lastName,
       CASE WHEN has_address THEN city END AS city, CASE WHEN has_address THEN state END AS state
FROM typed WHERE resource = 'users' AND id_ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, record_index DESC) = 1"""

PAGES_QUARANTINE = _BASE + """
SELECT request_id, resource, NULL::INTEGER AS record_index, 'unparseable_body' AS reason FROM ok WHERE NOT parses
UNION ALL
SELECT request_id, resource, record_index::INTEGER, 'invalid_record' FROM typed
WHERE NOT (CASE WHEN arr = 'posts' THEN id_ok AND user_ok AND counters_ok ELSE id_ok END)"""

_TOTALS = _BASE + """, bodies AS (
  SELECT source, resource, skip, fetched_at, request_id, TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS total
  FROM good WHERE resource IN ('users', 'posts', 'users/filter')
), totals AS (
  SELECT source, resource, arg_max(total, (fetched_at, request_id)) AS total FROM bodies GROUP BY source, resource
)"""

PAGE_MANIFEST = _TOTALS + """, landed AS (
  SELECT b.source, b.resource, count(DISTINCT b.skip) AS landed_pages
  FROM bodies b JOIN totals t USING (source, resource)
  WHERE b.skip % 30 = 0 AND b.skip >= 0 AND b.skip < t.total GROUP BY ALL
)
SELECT t.source, t.resource, t.total,
       CASE WHEN t.total > 0 THEN ceil(t.total / 30) ELSE 0 END::BIGINT AS expected_pages,
       coalesce(l.landed_pages, 0)::BIGINT AS landed_pages,
       (CASE WHEN t.total > 0 THEN ceil(t.total / 30) ELSE 0 END - coalesce(l.landed_pages, 0))::BIGINT AS missing_pages
FROM totals t LEFT JOIN landed l USING (source, resource)"""

RESTART_MISSING_PAGES = _TOTALS + """, grid AS (
  SELECT source, resource, unnest(generate_series(0, total - 1, 30))::INTEGER AS skip FROM totals WHERE total > 0
), tries AS (
  SELECT source, resource, skip, count(DISTINCT request_id) AS attempts,
         arg_max(status, (attempt, fetched_at)) AS last_status
  FROM dedup WHERE resource IN ('users', 'posts', 'users/filter') GROUP BY ALL
)
SELECT g.source, g.resource, g.skip, coalesce(t.attempts, 0)::BIGINT AS attempts, t.last_status
FROM grid g LEFT JOIN tries t USING (source, resource, skip)
WHERE NOT EXISTS (SELECT 1 FROM bodies b WHERE b.source = g.source AND b.resource = g.resource AND b.skip = g.skip)"""

FETCH_ATTEMPT_AUDIT = """
WITH dedup AS (
  SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at) = 1
)
SELECT source, path, max(resource) AS resource, count(DISTINCT request_id)::BIGINT AS attempts,
       arg_max(status, (attempt, fetched_at, request_id)) AS final_status,
       bool_or(status = 200) AS succeeded,
       NOT bool_or(status = 200) AND count(DISTINCT request_id) >= 5
         AND bool_and(status = 429 OR status BETWEEN 500 AND 599) AS exhausted
FROM dedup GROUP BY source, path"""

OUT_OF_ORDER_LANDINGS = """
WITH dedup AS (
  SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at) = 1
)
SELECT a.request_id, a.source, a.resource, a.fetched_at, a.landed_at,
       floor((epoch_us(a.landed_at) - epoch_us(a.fetched_at)) / 1000000)::BIGINT AS delay_seconds
FROM dedup a
WHERE EXISTS (SELECT 1 FROM dedup b WHERE b.source = a.source AND b.resource = a.resource
              AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at)"""

_NEW_POSTS = _BASE + """, newest AS (
  SELECT id AS postId, userId, views, likes, dislikes, fetched_at, request_id, record_index FROM valid_posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, record_index DESC) = 1
), stored AS (
  SELECT id AS postId, views, reactions.likes AS likes, reactions.dislikes AS dislikes FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

POST_COUNTER_CHANGES = _NEW_POSTS + """
SELECT s.postId, s.views AS views_before, n.views AS views_after, s.likes AS likes_before, n.likes AS likes_after,
       s.dislikes AS dislikes_before, n.dislikes AS dislikes_after
FROM stored s JOIN newest n USING (postId)"""

POSTS_UPSERT = _BASE + """, candidates AS (
  SELECT id AS postId, userId, views, reactions.likes AS likes, reactions.dislikes AS dislikes, fetched_at,
         0 AS from_page, NULL::BIGINT AS request_id, NULL::BIGINT AS record_index FROM posts
  UNION ALL
  SELECT id, userId, views, likes, dislikes, fetched_at, 1, request_id, record_index FROM valid_posts
)
SELECT postId, userId, views, likes, dislikes, fetched_at,
       CASE WHEN from_page = 1 THEN 'page' ELSE 'stored' END AS origin
FROM candidates
QUALIFY row_number() OVER (PARTITION BY postId ORDER BY fetched_at DESC, from_page DESC,
                           request_id DESC NULLS LAST, record_index DESC NULLS LAST) = 1"""

_USER_VERSIONS = _BASE + """, candidates AS (
  SELECT id AS userId, firstName, lastName, gender, address.city AS city, address.state AS state, fetched_at,
         0 AS from_page, NULL::BIGINT AS request_id, NULL::BIGINT AS record_index FROM profiles
  UNION ALL
  SELECT id, firstName, lastName, gender, CASE WHEN has_address THEN city END,
         CASE WHEN has_address THEN state END, fetched_at, 1, request_id, record_index
  FROM typed WHERE resource = 'users' AND id_ok
)"""

USERS_UPSERT = _USER_VERSIONS + """
SELECT userId, firstName, lastName, gender, city, state, fetched_at,
       CASE WHEN from_page = 1 THEN 'page' ELSE 'stored' END AS origin
FROM candidates
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY fetched_at DESC, from_page DESC,
                           request_id DESC NULLS LAST, record_index DESC NULLS LAST) = 1"""

PROFILE_HISTORY = _USER_VERSIONS + """, versions AS (
  SELECT userId, firstName, lastName, city, state, fetched_at FROM candidates
  QUALIFY row_number() OVER (PARTITION BY userId, fetched_at ORDER BY from_page DESC, request_id DESC NULLS LAST,
                             record_index DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 OR lag(firstName) OVER w IS DISTINCT FROM firstName
            OR lag(lastName) OVER w IS DISTINCT FROM lastName OR lag(city) OVER w IS DISTINCT FROM city
            OR lag(state) OVER w IS DISTINCT FROM state AS changed
  FROM versions WINDOW w AS (PARTITION BY userId ORDER BY fetched_at)
)
SELECT userId, firstName, lastName, city, state, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY userId ORDER BY fetched_at) AS valid_to
FROM compared WHERE changed"""

FULL_RUN = f"""
SELECT u.userId, u.firstName, u.lastName, u.city, u.state, p.postId, p.views, p.likes, p.dislikes
FROM ({USERS_UPSERT}) u LEFT JOIN ({POSTS_UPSERT}) p ON p.userId = u.userId"""

COHORT_FETCH_FLOW = _BASE + """, cohort AS (
  SELECT DISTINCT source, id AS userId FROM typed WHERE resource = 'users/filter' AND id IS NOT NULL
), lookups AS (
  SELECT source, split_part(path, '?', 1) AS address, request_id, fetched_at,
         coalesce(status = 200 AND json_valid(body), false) AS answered,
         CASE WHEN status = 200 AND json_valid(body) THEN TRY_CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM dedup WHERE resource = 'users/{id}/posts'
), asked AS (
  SELECT source, address, bool_or(answered) AS answered,
         arg_max(total, (fetched_at, request_id)) FILTER (WHERE answered) AS advertised
  FROM lookups GROUP BY ALL
), found AS (
  SELECT source, split_part(path, '?', 1) AS address, count(DISTINCT id) AS posts
  FROM typed WHERE resource = 'users/{id}/posts' GROUP BY ALL
)
SELECT c.source, c.userId, a.advertised, coalesce(f.posts, 0)::BIGINT AS posts,
       CASE WHEN a.address IS NULL THEN 'not_requested' WHEN NOT a.answered THEN 'failed'
            WHEN coalesce(f.posts, 0) >= a.advertised THEN 'complete' ELSE 'partial' END AS outcome
FROM cohort c
LEFT JOIN asked a ON a.source = c.source AND a.address = '/users/' || c.userId || '/posts'
LEFT JOIN found f ON f.source = a.source AND f.address = a.address"""

COHORT_POSTS_FETCH = _BASE + """, cohort AS (
  SELECT DISTINCT id FROM typed WHERE resource = 'users/filter' AND id IS NOT NULL
)
SELECT id AS postId, userId, views, likes, dislikes FROM valid_posts
WHERE resource = 'users/{id}/posts' AND userId IN (SELECT id FROM cohort)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, record_index DESC) = 1"""

_LOOKUPS = _BASE + """, lookups AS (
  SELECT *, TRY_CAST(regexp_extract(path, '^/users/(\\d+)/posts', 1) AS BIGINT) AS lookup_user
  FROM good WHERE resource = 'users/{id}/posts'
), newest AS (
  SELECT * FROM lookups WHERE lookup_user IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lookup_user ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

KEYED_LOOKUP = _LOOKUPS + """
SELECT n.lookup_user, t.id AS postId, t.userId, t.views, t.likes, t.dislikes
FROM newest n JOIN typed t ON t.request_id = n.request_id
WHERE t.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n.lookup_user, t.id ORDER BY t.record_index) = 1"""

LOOKUP_COMPLETENESS = _LOOKUPS + """
SELECT lookup_user, TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS total,
       json_array_length(body, '$.posts')::BIGINT AS landed,
       json_array_length(body, '$.posts') >= TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS complete
FROM newest"""

_NEWEST_PAGE = _BASE + """, newest_page AS (
  SELECT request_id FROM good WHERE resource = '{resource}'
  QUALIFY row_number() OVER (PARTITION BY source, skip ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

PAGED_SCAN = _NEWEST_PAGE.replace("{resource}", "posts") + """
SELECT source, skip, record_index::INTEGER AS record_index, id, userId, views,
       CASE WHEN has_reactions THEN {'likes': likes, 'dislikes': dislikes} END AS reactions
FROM typed WHERE request_id IN (SELECT request_id FROM newest_page)"""

PAGED_SCAN_FIELDS = _NEWEST_PAGE.replace("{resource}", "users") + """
SELECT source, skip, record_index::INTEGER AS record_index, id, firstName, lastName,
       CASE WHEN has_address THEN {'city': city, 'state': state} END AS address
FROM typed WHERE request_id IN (SELECT request_id FROM newest_page)"""

STREAMING_QUARANTINE = PAGES_QUARANTINE
STREAMING_FETCH_STATUS = FETCH_ATTEMPT_AUDIT
STREAMING_PAGE_MANIFEST = PAGE_MANIFEST

PAGES_STREAM_INGEST = _BASE + """
SELECT id AS postId, userId, views, likes, dislikes, fetched_at FROM valid_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, record_index DESC) = 1"""

RETRY_BACKOFF_AUDIT = """
WITH dedup AS (
  SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at) = 1
), gaps AS (
  SELECT source, path,
         (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER w) / 1000000.0 AS gap,
         least(10.0, pow(2.0, lag(attempt) OVER w - 1)) AS wait
  FROM dedup WINDOW w AS (PARTITION BY source, path ORDER BY attempt, fetched_at, request_id)
)
SELECT source, path, count(*)::BIGINT AS attempts, min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds,
       bool_or(gap < wait) AS too_early
FROM gaps GROUP BY source, path HAVING count(*) > 1"""

STREAMING_OVERDUE_PAGES = """
WITH answers AS (
  SELECT * FROM (
    SELECT DISTINCT source, split_part(path, '?', 1) AS listing, skip, request_id, landed_at,
      CASE WHEN status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.total') IN ('BIGINT', 'UBIGINT')
           THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.total')::BIGINT END AS total FROM lookup_pages)
  WHERE total IS NOT NULL
), first_answers AS (
  SELECT source, listing, total, landed_at + INTERVAL 1 HOUR AS due_at FROM answers
  QUALIFY row_number() OVER (PARTITION BY source, listing ORDER BY landed_at, request_id) = 1
), advertised AS (
  SELECT source, listing, due_at, unnest(range(0, total, 30))::INTEGER AS skip FROM first_answers
  WHERE due_at <= (SELECT max(landed_at) FROM lookup_pages)
)
SELECT p.source, p.listing, p.skip, p.due_at, min(a.landed_at) AS landed_at
FROM advertised p LEFT JOIN answers a USING (source, listing, skip)
GROUP BY p.source, p.listing, p.skip, p.due_at
HAVING min(a.landed_at) IS NULL OR min(a.landed_at) > p.due_at"""
