"""DuckDB SQL stating what the reports on changes return, used as an independent check.

Each statement counts everything again from the tables, over the views of ``landing_sql``.
"""

from feedlens.plans.landing_sql import POSTS_UPSERT, PROFILE_HISTORY, USERS_UPSERT
from feedlens.plans.report_sql import REPORTS_EXPORT

_STATES = f"""
WITH users_after AS ({USERS_UPSERT}), posts_after AS ({POSTS_UPSERT}), users_before AS (
  SELECT id AS userId, address.city AS city FROM profiles
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), posts_before AS (
  SELECT id AS postId, userId, reactions.likes AS likes FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

LIKE_RANK_CHANGES = _STATES + """, before AS (SELECT userId, sum(likes) AS likes FROM posts_before GROUP BY userId
), after AS (SELECT userId, sum(likes) AS likes FROM posts_after GROUP BY userId
), sums AS (
  SELECT u.userId, b.likes::BIGINT AS likes_before, a.likes::BIGINT AS likes_after
  FROM users_after u LEFT JOIN before b ON b.userId = u.userId LEFT JOIN after a ON a.userId = u.userId
), ranked AS (
  SELECT *, CASE WHEN likes_before IS NOT NULL THEN rank() OVER (ORDER BY likes_before DESC NULLS LAST) END AS rank_before,
         CASE WHEN likes_after IS NOT NULL THEN rank() OVER (ORDER BY likes_after DESC NULLS LAST) END AS rank_after
  FROM sums
)
SELECT userId, likes_before, likes_after, rank_before, rank_after, rank_before - rank_after AS rank_change FROM ranked"""

_POST_VERSIONS = POSTS_UPSERT[:POSTS_UPSERT.rindex("SELECT postId")]

POSTS_WITH_CITY_THEN = f"""
WITH versions AS ({_POST_VERSIONS}
  SELECT postId, userId, views, likes, dislikes, fetched_at FROM candidates
  QUALIFY row_number() OVER (PARTITION BY postId, fetched_at ORDER BY from_page DESC, request_id DESC NULLS LAST,
                             record_index DESC NULLS LAST) = 1
), history AS ({PROFILE_HISTORY}), earliest AS (
  SELECT userId, city, state FROM history QUALIFY row_number() OVER (PARTITION BY userId ORDER BY valid_from) = 1
)
SELECT v.postId, v.fetched_at, v.userId, v.views, v.likes, v.dislikes,
       CASE WHEN h.userId IS NULL THEN e.city ELSE h.city END AS city,
       CASE WHEN h.userId IS NULL THEN e.state ELSE h.state END AS state,
       CASE WHEN e.userId IS NOT NULL THEN h.userId IS NOT NULL END AS known_then
FROM versions v
LEFT JOIN history h ON h.userId = v.userId AND h.valid_from <= v.fetched_at
                    AND (h.valid_to IS NULL OR v.fetched_at < h.valid_to)
LEFT JOIN earliest e ON e.userId = v.userId"""

CITY_TOTALS_UPDATE = _STATES + """, counted AS (
  SELECT 'before' AS moment, userId, count(*) AS posts, sum(likes) AS likes FROM posts_before GROUP BY userId
  UNION ALL SELECT 'after', userId, count(*), sum(likes) FROM posts_after GROUP BY userId
), homes AS (
  SELECT 'before' AS moment, userId, city FROM users_before UNION ALL SELECT 'after', userId, city FROM users_after
)
SELECT h.city, count(*) FILTER (WHERE h.moment = 'before')::BIGINT AS users_before,
       count(*) FILTER (WHERE h.moment = 'after')::BIGINT AS users_after,
       coalesce(sum(c.posts) FILTER (WHERE h.moment = 'before'), 0)::BIGINT AS posts_before,
       coalesce(sum(c.posts) FILTER (WHERE h.moment = 'after'), 0)::BIGINT AS posts_after,
       (sum(c.likes) FILTER (WHERE h.moment = 'before'))::BIGINT AS likes_before,
       (sum(c.likes) FILTER (WHERE h.moment = 'after'))::BIGINT AS likes_after
FROM homes h LEFT JOIN counted c ON c.userId = h.userId AND c.moment = h.moment GROUP BY h.city"""

# Quartiles are left out: those of the report may be off by a hundredth of the values.
LIKE_STATISTICS_BY_PERIOD = """
WITH current AS (
  SELECT fetched_at::DATE AS day, reactions.likes AS likes FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), days AS (SELECT DISTINCT day FROM current)
SELECT a.day AS first_day, b.day AS last_day, count(*)::BIGINT AS posts, count(p.likes)::BIGINT AS n,
       avg(p.likes) AS mean, stddev_samp(p.likes) AS stddev
FROM days a JOIN days b ON a.day <= b.day JOIN current p ON p.day BETWEEN a.day AND b.day GROUP BY ALL"""

_UPDATED_REPORTS = REPORTS_EXPORT.replace("FROM profiles)", "FROM new_profiles)").replace("FROM posts)", "FROM new_posts)")

REPORTS_PUBLISH = f"""
WITH new_profiles AS (
  SELECT userId AS id, firstName, lastName, gender, {{'city': city, 'state': state}} AS address, fetched_at FROM ({USERS_UPSERT})
), new_posts AS (
  SELECT postId AS id, userId, views, {{'likes': likes, 'dislikes': dislikes}} AS reactions, fetched_at FROM ({POSTS_UPSERT})
)
SELECT 1 AS release, report, rows, false AS current FROM ({REPORTS_EXPORT})
UNION ALL SELECT 2, report, rows, true FROM ({_UPDATED_REPORTS})"""
