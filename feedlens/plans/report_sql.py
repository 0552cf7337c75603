"""DuckDB SQL stating what each report returns, used as an independent check.

The statements run over views named ``profiles``, ``posts`` and
``api_pages`` and spell out the report definitions without any of the
library's operators: newest version per id by ``row_number``, quartiles by
explicit ranks, and so on. Tests run them next to the Spark jobs and compare
the rows.
"""

# Current flat users and posts: newest row per id.
CURRENT = """
WITH users AS (
  SELECT id AS userId, firstName, lastName, address.city AS city, address.state AS state, gender
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM profiles)
  WHERE rn = 1
), posts_flat AS (
  SELECT id AS postId, userId, views, reactions.likes AS likes, reactions.dislikes AS dislikes
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM posts)
  WHERE rn = 1
), user_totals AS (
  SELECT u.userId, u.city, u.state, u.gender,
         count(p.postId)::BIGINT AS total_posts,
         sum(p.likes)::BIGINT AS total_likes,
         sum(p.dislikes)::BIGINT AS total_dislikes,
         sum(p.views)::BIGINT AS total_views
  FROM users u LEFT JOIN posts_flat p ON p.userId = u.userId
  GROUP BY u.userId, u.city, u.state, u.gender
), known_posts AS (
  SELECT p.* FROM posts_flat p WHERE p.userId IN (SELECT userId FROM users)
)
"""


def _iqr(values_cte: str, value: str, select: str) -> str:
    """Tukey-fence outliers of ``value`` over the rows of ``values_cte``."""
    return CURRENT + f""", vals AS ({values_cte}),
ranked AS (
  SELECT {value} AS v, row_number() OVER (ORDER BY {value}) AS rk, count(*) OVER () AS n
  FROM vals WHERE {value} IS NOT NULL AND NOT isnan({value}::DOUBLE)
), q AS (
  SELECT max(CASE WHEN rk = ceil(0.25 * n) THEN v END)::DOUBLE AS q1,
         max(CASE WHEN rk = ceil(0.75 * n) THEN v END)::DOUBLE AS q3
  FROM ranked
), fences AS (
  SELECT q3 + 1.5 * (q3 - q1) AS upper_bound, q1 - 1.5 * (q3 - q1) AS lower_bound FROM q
)
SELECT {select}, upper_bound, lower_bound
FROM vals, fences
WHERE {value} <= lower_bound OR {value} >= upper_bound
"""


def _z(values_cte: str, value: str, select: str, z_name: str) -> str:
    """Z-score outliers of ``value`` (sample deviation, threshold 3)."""
    return CURRENT + f""", vals AS ({values_cte}),
stats AS (
  SELECT avg({value}::DOUBLE) AS mean, stddev_samp({value}::DOUBLE) AS stddev FROM vals
), scored AS (
  SELECT vals.*, mean, stddev,
         CASE WHEN stddev <> 0 THEN ({value} - mean) / stddev END AS z
  FROM vals, stats
)
SELECT {select}, mean AS mean, stddev AS stddev,
       z AS {z_name}, abs(z) AS abs_z_score
FROM scored WHERE abs(z) >= 3
"""


PER_USER_LIKES = "SELECT userId, total_likes FROM user_totals"
KNOWN_POST_LIKES = "SELECT userId, postId, likes FROM known_posts"
LIKES_PER_VIEW = """SELECT userId, postId, likes, views,
  CASE WHEN views <> 0 THEN likes::DOUBLE / views END AS likes_per_view FROM posts_flat"""
LIKES_PER_REACTION = """SELECT userId, postId, likes, dislikes,
  CASE WHEN likes::BIGINT + dislikes <> 0 THEN likes::DOUBLE / (likes::BIGINT + dislikes) END
    AS likes_per_reaction FROM posts_flat"""

USERS_FLAT = CURRENT + "SELECT userId, firstName, lastName, city, state FROM users"

POSTS_FLAT = CURRENT + "SELECT postId, userId, views, likes, dislikes FROM posts_flat"

USERS_POSTS_MERGED = CURRENT + """
SELECT u.userId, u.firstName, u.lastName, u.city, u.state, p.postId, p.views, p.likes, p.dislikes
FROM users u LEFT JOIN posts_flat p ON p.userId = u.userId"""

TOP_10_POSTS = CURRENT + """
SELECT postId, userId, views, likes, dislikes FROM posts_flat
ORDER BY likes DESC NULLS LAST, postId LIMIT 10"""

TOP_LIKED_USERS = CURRENT + """
SELECT userId, total_likes FROM user_totals ORDER BY total_likes DESC NULLS LAST, userId LIMIT 10"""

CREATED_POSTS = CURRENT + "SELECT userId, total_posts FROM user_totals"

AVERAGE_LIKES_PER_POST_PER_USER = CURRENT + """
SELECT userId, total_likes, total_posts,
       CASE WHEN total_posts <> 0 THEN total_likes::DOUBLE / total_posts END AS average_likes_per_user
FROM user_totals"""

INACTIVE_USERS = CURRENT + """
SELECT count(*)::BIGINT AS total_inactive_users FROM users
WHERE userId NOT IN (SELECT userId FROM posts_flat)"""

TOP_3_CITIES = CURRENT + """, ranked AS (
  SELECT userId, city, total_likes,
         dense_rank() OVER (PARTITION BY city ORDER BY total_likes DESC NULLS LAST) AS city_rank
  FROM user_totals)
SELECT userId, city, total_likes, city_rank::INTEGER AS city_rank FROM ranked WHERE city_rank = 1
ORDER BY total_likes DESC NULLS LAST, userId LIMIT 3"""

TOP_3_CITIES_BY_TOTAL = CURRENT + """
SELECT city, sum(total_likes)::BIGINT AS total_likes FROM user_totals GROUP BY city
ORDER BY total_likes DESC NULLS LAST, city NULLS LAST LIMIT 3"""

MORE_LIKES_THAN_VIEWS = CURRENT + """
SELECT userId, postId, likes, views FROM known_posts WHERE likes > views"""

MORE_REACTIONS_THAN_VIEWS = CURRENT + """
SELECT userId, postId, likes, dislikes, views FROM posts_flat
WHERE likes::BIGINT + dislikes > views"""

LIKES_PER_USER_IQR = _iqr(PER_USER_LIKES, "total_likes", "userId, total_likes")
LIKES_PER_USER_Z_SCORE = _z(PER_USER_LIKES, "total_likes", "userId, total_likes", "total_likes_z_score")
LIKES_PER_POST_IQR = _iqr(KNOWN_POST_LIKES, "likes", "userId, postId, likes")
LIKES_PER_POST_Z_SCORE = _z(KNOWN_POST_LIKES, "likes", "userId, postId, likes", "likes_z_score")
LIKES_PER_VIEW_IQR = _iqr(LIKES_PER_VIEW, "likes_per_view", "userId, postId, likes, views, likes_per_view")
LIKES_PER_VIEW_Z_SCORE = _z(LIKES_PER_VIEW, "likes_per_view",
                            "userId, postId, likes, views, likes_per_view", "likes_per_view_z_score")
LIKES_PER_REACTION_IQR = _iqr(LIKES_PER_REACTION, "likes_per_reaction",
                              "postId, likes, dislikes, likes_per_reaction")
LIKES_PER_REACTION_Z_SCORE = _z(LIKES_PER_REACTION, "likes_per_reaction",
                                "postId, likes, dislikes, likes_per_reaction", "likes_per_reaction_z_score")

ENGAGEMENT_RATIOS = CURRENT + """
SELECT postId, userId, likes::BIGINT + dislikes AS total_reactions,
       CASE WHEN views <> 0 THEN likes::DOUBLE / views END AS likes_per_view,
       CASE WHEN likes::BIGINT + dislikes <> 0 THEN likes::DOUBLE / (likes::BIGINT + dislikes) END
         AS likes_per_reaction
FROM posts_flat"""

MEAN_STDDEV = CURRENT + """
SELECT count(likes)::BIGINT AS n, avg(likes::DOUBLE) AS mean,
       stddev_samp(likes::DOUBLE) AS stddev FROM posts_flat"""

QUARTILES_EXACT = CURRENT + """, ranked AS (
  SELECT likes AS v, row_number() OVER (ORDER BY likes) AS rk, count(*) OVER () AS n
  FROM posts_flat WHERE likes IS NOT NULL)
SELECT (SELECT count(likes) FROM posts_flat)::BIGINT AS n,
       (SELECT v FROM ranked WHERE rk = ceil(0.25 * n)) AS q1,
       (SELECT v FROM ranked WHERE rk = ceil(0.75 * n)) AS q3"""

LATEST_POSTS = """
SELECT id, userId, title, body, views, reactions, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM posts) WHERE rn = 1"""

LATEST_PROFILES = """
SELECT id, firstName, lastName, gender, address, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM profiles) WHERE rn = 1"""

MEAN_STDDEV_OF_LIKES = MEAN_STDDEV

USER_ACTIVITY_SUMMARY = CURRENT + """
SELECT userId, city, total_posts, total_likes, total_dislikes, total_views,
       CASE WHEN total_views <> 0 THEN total_likes::DOUBLE / total_views END AS likes_per_view
FROM user_totals"""

CITY_TOTALS = CURRENT + """, per_city AS (
  SELECT city, count(*)::BIGINT AS total_users, sum(total_posts)::BIGINT AS total_posts,
         sum(total_likes)::BIGINT AS total_likes FROM user_totals GROUP BY city)
SELECT city, total_users, total_posts, total_likes,
       dense_rank() OVER (ORDER BY total_likes DESC NULLS LAST)::INTEGER AS city_rank
FROM per_city"""

CITY_TOTALS_NORMALIZED = CURRENT + """
SELECT nullif(lower(trim(nfc_normalize(city))), '') AS city_key, count(*)::BIGINT AS total_users,
       sum(total_posts)::BIGINT AS total_posts, sum(total_likes)::BIGINT AS total_likes
FROM user_totals GROUP BY 1"""

STATE_TOTALS = CURRENT + """
SELECT state, count(*)::BIGINT AS total_users, sum(total_posts)::BIGINT AS total_posts,
       sum(total_likes)::BIGINT AS total_likes FROM user_totals GROUP BY state"""

CITY_STATE_TOTALS = CURRENT + """
SELECT city, state, count(*)::BIGINT AS total_users, sum(total_posts)::BIGINT AS total_posts,
       sum(total_likes)::BIGINT AS total_likes FROM user_totals GROUP BY city, state"""

CITY_LEADERS = CURRENT + """, ranked AS (
  SELECT city, userId, total_likes,
         dense_rank() OVER (PARTITION BY city ORDER BY total_likes DESC NULLS LAST) AS r
  FROM user_totals)
SELECT city, userId, total_likes FROM ranked WHERE r = 1"""

TOP_3_POSTS_PER_USER = CURRENT + """, ranked AS (
  SELECT userId, postId, likes,
         row_number() OVER (PARTITION BY userId ORDER BY likes DESC NULLS LAST, postId) AS post_rank
  FROM known_posts)
SELECT userId, postId, likes, post_rank::INTEGER AS post_rank FROM ranked WHERE post_rank <= 3"""

COHORT_ACTIVITY = CURRENT + """, sides AS (SELECT * FROM (VALUES (true), (false)) AS t(in_cohort)),
flagged AS (SELECT coalesce(gender = 'female', false) AS in_cohort, * EXCLUDE (gender) FROM user_totals),
agg AS (
  SELECT in_cohort, count(*)::BIGINT AS total_users, count(*) FILTER (WHERE total_posts > 0)::BIGINT AS active_users,
         sum(total_posts)::BIGINT AS total_posts, sum(total_likes)::BIGINT AS total_likes
  FROM flagged GROUP BY in_cohort)
SELECT s.in_cohort, coalesce(total_users, 0)::BIGINT AS total_users,
       coalesce(active_users, 0)::BIGINT AS active_users, coalesce(total_posts, 0)::BIGINT AS total_posts,
       total_likes, CASE WHEN total_posts <> 0 THEN total_likes::DOUBLE / total_posts END AS average_likes_per_post
FROM sides s LEFT JOIN agg a ON a.in_cohort = s.in_cohort"""

POSTS_PER_USER_HISTOGRAM = CURRENT + """
SELECT total_posts, count(*)::BIGINT AS users FROM user_totals GROUP BY total_posts"""

FLAGGED_POSTS_PER_USER = CURRENT + """, c AS (
  SELECT userId, count(*) FILTER (WHERE likes > views)::BIGINT AS likes_over_views,
         count(*) FILTER (WHERE likes::BIGINT + dislikes > views)::BIGINT AS reactions_over_views
  FROM known_posts GROUP BY userId)
SELECT * FROM c WHERE likes_over_views > 0 OR reactions_over_views > 0"""

INACTIVE_USER_LIST = CURRENT + """
SELECT userId, firstName, lastName, city, state FROM users
WHERE userId NOT IN (SELECT userId FROM posts_flat)"""

ORPHAN_POSTS = CURRENT + """
SELECT postId, userId, views, likes, dislikes FROM posts_flat
WHERE userId NOT IN (SELECT userId FROM users)"""

ZERO_DENOMINATOR_POSTS = CURRENT + """
SELECT postId, coalesce(views = 0, false) AS zero_views,
       coalesce(likes::BIGINT + dislikes = 0, false) AS zero_reactions
FROM posts_flat WHERE views = 0 OR likes::BIGINT + dislikes = 0"""

NULL_COUNTER_POSTS = CURRENT + """
SELECT postId, userId, views IS NULL AS null_views, likes IS NULL AS null_likes,
       dislikes IS NULL AS null_dislikes
FROM posts_flat WHERE views IS NULL OR likes IS NULL OR dislikes IS NULL"""

IQR_OUTLIERS_BY_CITY = CURRENT + """, ranked AS (
  SELECT city, total_likes AS v,
         row_number() OVER (PARTITION BY city ORDER BY total_likes) AS rk,
         count(*) OVER (PARTITION BY city) AS n
  FROM user_totals WHERE total_likes IS NOT NULL
), q AS (
  SELECT city, max(CASE WHEN rk = ceil(0.25 * n) THEN v END)::DOUBLE AS q1,
         max(CASE WHEN rk = ceil(0.75 * n) THEN v END)::DOUBLE AS q3
  FROM ranked GROUP BY city
)
SELECT u.userId, u.city, u.total_likes, q3 + 1.5 * (q3 - q1) AS upper_bound, q1 - 1.5 * (q3 - q1) AS lower_bound
FROM user_totals u JOIN q ON u.city IS NOT DISTINCT FROM q.city
WHERE u.total_likes <= q1 - 1.5 * (q3 - q1) OR u.total_likes >= q3 + 1.5 * (q3 - q1)"""

Z_SCORE_OUTLIERS_BY_CITY = CURRENT + """, stats AS (
  SELECT city, avg(total_likes::DOUBLE) AS mean, stddev_samp(total_likes::DOUBLE) AS stddev
  FROM user_totals GROUP BY city
), scored AS (
  SELECT u.userId, u.city, u.total_likes, mean, stddev,
         CASE WHEN stddev <> 0 THEN (u.total_likes - mean) / stddev END AS z
  FROM user_totals u JOIN stats s ON u.city IS NOT DISTINCT FROM s.city
)
SELECT userId, city, total_likes, mean AS mean, stddev AS stddev,
       z AS total_likes_z_score, abs(z) AS abs_z_score
FROM scored WHERE abs(z) >= 3"""

POST_VERSIONS = """
SELECT id, count(*)::BIGINT AS copies, count(DISTINCT fetched_at)::BIGINT AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       (arg_min({'v': views, 'r': reactions}, fetched_at)
          IS DISTINCT FROM arg_max({'v': views, 'r': reactions}, fetched_at)) AS counters_changed
FROM posts GROUP BY id HAVING count(*) > 1"""

PROFILE_VERSIONS = """
SELECT id, count(*)::BIGINT AS copies, count(DISTINCT fetched_at)::BIGINT AS versions,
       (arg_min({'a': address}, fetched_at) IS DISTINCT FROM arg_max({'a': address}, fetched_at)) AS address_changed
FROM profiles GROUP BY id HAVING count(*) > 1"""

FILTERED_SCAN = CURRENT + "SELECT userId AS id FROM users WHERE gender = 'female'"

COHORT_POSTS = CURRENT + """
SELECT postId, userId, views, likes, dislikes FROM posts_flat
WHERE userId IN (SELECT userId FROM users WHERE gender = 'female')"""

USER_POSTS_TEXT = """
WITH u AS (
  SELECT id, gender FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
  FROM profiles) WHERE rn = 1
), p AS (
  SELECT id, title, body, userId FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
  FROM posts) WHERE rn = 1
)
SELECT id, title, body, userId FROM p WHERE userId IN (SELECT id FROM u WHERE gender = 'female')"""


def _flag_sql() -> str:
    def iqr(value, src):
        return f"""(SELECT max(CASE WHEN rk = ceil(0.25 * n) THEN v END)::DOUBLE AS q1,
                   max(CASE WHEN rk = ceil(0.75 * n) THEN v END)::DOUBLE AS q3
            FROM (SELECT {value} AS v, row_number() OVER (ORDER BY {value}) AS rk, count(*) OVER () AS n
                  FROM {src} WHERE {value} IS NOT NULL))"""

    def z(value, src):
        return f"(SELECT avg({value}::DOUBLE) AS m, stddev_samp({value}::DOUBLE) AS s FROM {src})"

    return CURRENT + f""", base AS (
  SELECT p.*, p.userId IN (SELECT userId FROM users) AS known,
         CASE WHEN views <> 0 THEN likes::DOUBLE / views END AS lpv,
         CASE WHEN likes::BIGINT + dislikes <> 0 THEN likes::DOUBLE / (likes::BIGINT + dislikes) END AS lpr
  FROM posts_flat p
), kb AS (SELECT * FROM base WHERE known),
li AS {iqr('likes', 'kb')}, lz AS {z('likes', 'kb')},
vi AS {iqr('lpv', 'base')}, vz AS {z('lpv', 'base')},
ri AS {iqr('lpr', 'base')}, rz AS {z('lpr', 'base')},
flags AS (
  SELECT postId,
    coalesce(known AND likes > views, false) AS likes_over_views,
    coalesce(likes::BIGINT + dislikes > views, false) AS reactions_over_views,
    coalesce(known AND (likes <= li.q1 - 1.5 * (li.q3 - li.q1) OR likes >= li.q3 + 1.5 * (li.q3 - li.q1)), false) AS likes_iqr,
    coalesce(known AND lz.s <> 0 AND abs((likes - lz.m) / lz.s) >= 3, false) AS likes_z,
    coalesce(lpv <= vi.q1 - 1.5 * (vi.q3 - vi.q1) OR lpv >= vi.q3 + 1.5 * (vi.q3 - vi.q1), false) AS view_ratio_iqr,
    coalesce(vz.s <> 0 AND abs((lpv - vz.m) / vz.s) >= 3, false) AS view_ratio_z,
    coalesce(lpr <= ri.q1 - 1.5 * (ri.q3 - ri.q1) OR lpr >= ri.q3 + 1.5 * (ri.q3 - ri.q1), false) AS reaction_ratio_iqr,
    coalesce(rz.s <> 0 AND abs((lpr - rz.m) / rz.s) >= 3, false) AS reaction_ratio_z
  FROM base, li, lz, vi, vz, ri, rz)
SELECT * FROM flags
WHERE likes_over_views OR reactions_over_views OR likes_iqr OR likes_z
   OR view_ratio_iqr OR view_ratio_z OR reaction_ratio_iqr OR reaction_ratio_z"""


ANOMALY_FLAGS_PER_POST = _flag_sql()

CSV_SINK_ROUNDTRIP = USERS_FLAT

_EXPORTED = [
    ("users_flat", USERS_FLAT), ("posts_flat", POSTS_FLAT), ("users_posts_merged", USERS_POSTS_MERGED),
    ("top_10_posts", TOP_10_POSTS), ("top_liked_users", TOP_LIKED_USERS), ("created_posts", CREATED_POSTS),
    ("average_likes_per_post_per_user", AVERAGE_LIKES_PER_POST_PER_USER), ("inactive_users", INACTIVE_USERS),
    ("top_3_cities", TOP_3_CITIES), ("top_3_cities_by_total", TOP_3_CITIES_BY_TOTAL),
    ("more_likes_than_views", MORE_LIKES_THAN_VIEWS), ("more_reactions_than_views", MORE_REACTIONS_THAN_VIEWS),
    ("likes_per_user_iqr", LIKES_PER_USER_IQR), ("likes_per_user_z_score", LIKES_PER_USER_Z_SCORE),
    ("likes_per_post_iqr", LIKES_PER_POST_IQR), ("likes_per_post_z_score", LIKES_PER_POST_Z_SCORE),
    ("likes_per_view_iqr", LIKES_PER_VIEW_IQR), ("likes_per_view_z_score", LIKES_PER_VIEW_Z_SCORE),
    ("likes_per_reaction_iqr", LIKES_PER_REACTION_IQR), ("likes_per_reaction_z_score", LIKES_PER_REACTION_Z_SCORE),
]

# Row count of every report of the reporting run.
REPORTS_EXPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS rows FROM ({sql})" for name, sql in _EXPORTED)

STREAMING_TOP_LIKED_USERS = TOP_LIKED_USERS
STREAMING_CREATED_POSTS = CREATED_POSTS
STREAMING_CITY_TOTALS = CURRENT + """
SELECT city, count(*)::BIGINT AS total_users, sum(total_posts)::BIGINT AS total_posts,
       sum(total_likes)::BIGINT AS total_likes FROM user_totals GROUP BY city"""

CITY_NAME_VARIANTS = CURRENT + """
SELECT nullif(lower(trim(nfc_normalize(city))), '') AS city_key, city, count(*)::BIGINT AS users
FROM users GROUP BY city"""

DAILY_ENGAGEMENT_BY_CITY = CURRENT + """, v AS (
  SELECT DISTINCT id, userId, reactions.likes AS likes, fetched_at,
         CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day FROM posts
), versions AS (
  SELECT *, lag(userId) OVER (PARTITION BY id ORDER BY fetched_at) AS prev_user FROM v
), pairs AS (
  SELECT DISTINCT u.city, e.day FROM (
    SELECT userId AS uid, day FROM versions UNION ALL
    SELECT prev_user, day FROM versions WHERE prev_user IS NOT NULL) e
  JOIN users u ON u.userId = e.uid
), days AS (SELECT DISTINCT day FROM pairs),
snap AS (
  SELECT d.day, v.id, v.userId, v.likes FROM days d JOIN v ON v.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, v.id ORDER BY v.fetched_at DESC) = 1
), agg AS (
  SELECT s.day, u.city, count(*) AS posts, sum(s.likes) AS likes
  FROM snap s JOIN users u ON u.userId = s.userId GROUP BY s.day, u.city
)
SELECT p.city, p.day, coalesce(a.posts, 0)::BIGINT AS total_posts, a.likes::BIGINT AS total_likes
FROM pairs p LEFT JOIN agg a ON a.day = p.day AND a.city IS NOT DISTINCT FROM p.city"""

PROFILES_AS_OF = """
SELECT id, firstName, lastName, gender, address, fetched_at FROM profiles
WHERE fetched_at <= TIMESTAMP '2026-03-15 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""

LIKES_CONCENTRATION = """
WITH known AS (SELECT DISTINCT id AS userId FROM profiles),
newest AS (SELECT userId, reactions.likes AS likes FROM posts
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
totals AS (SELECT userId, sum(likes) AS likes FROM newest JOIN known USING (userId) GROUP BY userId HAVING count(likes) > 0),
placed AS (SELECT likes, row_number() OVER (ORDER BY likes DESC, userId) AS p, count(*) OVER () AS n FROM totals),
tenths AS (SELECT CAST(ceil(10.0 * p / n) AS INTEGER) AS tenth, count(*) AS users, CAST(sum(likes) AS BIGINT) AS likes
           FROM placed GROUP BY 1)
SELECT tenth, users, likes AS total_likes, likes / nullif(sum(likes) OVER (), 0) AS likes_share,
       sum(likes) OVER (ORDER BY tenth) / nullif(sum(likes) OVER (), 0) AS cumulative_share FROM tenths"""
