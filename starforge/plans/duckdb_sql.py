"""DuckDB SQL that states independently what many of the queries return.

Each constant is one SELECT over the landed tables registered as views under
their own names (``user_records``, ``staged_posts``, ``warehouse_users``,
``warehouse_posts``). The tests run these next to the Spark jobs and compare
the results. Shared pieces (time parsing, the nested unnesting, the per-post
metrics) are written once below as SQL text and composed into each query.
"""

from __future__ import annotations

# ISO time text: a date, optional 'T' or space and hh:mm:ss[.fraction], optional Z or offset.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?$"


def _iso(x: str) -> str:
    """SQL for parsing ISO time text to a UTC timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '{_ISO}') THEN timezone('UTC', try_cast("
        f"regexp_extract({x}, '{_ISO}', 1) || 'T' || "
        f"coalesce(nullif(regexp_extract({x}, '{_ISO}', 2), ''), '00:00:00') || "
        f"coalesce(nullif(regexp_extract({x}, '{_ISO}', 3), ''), 'Z') AS TIMESTAMPTZ)) END)"
    )


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _age(x: str) -> str:
    return f"(CASE WHEN regexp_matches({_trim(x)}, '^-?[0-9]+$') THEN try_cast({_trim(x)} AS INTEGER) END)"


def _norm(x: str) -> str:
    return f"nullif(lower({_trim(x)}), '')"


_REACTIONS = ("angry", "haha", "like", "love", "sad", "wow")

# A post element as a row of the engagement fact.
_FACT_ROW = f"""p.post_id AS post_id, user_id,
    {_iso('p.timestamp')} AS post_timestamp,
    {_iso('date_created')} AS user_created_date,
    coalesce(p.shares, 0) AS no_post_shares,
    {", ".join(f"coalesce(map_extract_value(p.reactions, '{r}'), 0) AS {r}_reaction_count" for r in _REACTIONS)},
    coalesce(len(p.comments), 0) AS comments_count,
    CAST(coalesce(len(p.tags), 0) AS INTEGER) AS tags_count"""

# Post elements with their record's columns; comment elements; the star tables.
_BASE = f"""
pe AS (
  SELECT user_id, date_created, source_file, landed_at, unnest(posts) AS p
  FROM user_records
),
fact AS (
  SELECT DISTINCT {_FACT_ROW}
  FROM pe WHERE p.post_id IS NOT NULL AND user_id IS NOT NULL
),
ce AS (
  SELECT p.post_id AS post_id, unnest(p.comments) AS c FROM pe
),
comment_dim AS (
  SELECT post_id, c.comment AS comment_text, c.user_id AS user_id,
    {_iso('c.timestamp')} AS comment_timestamp
  FROM ce
),
comment_dim_k AS (
  SELECT *, sha256(concat_ws('||', user_id, post_id,
    coalesce(CAST(comment_timestamp AS VARCHAR), 'null'))) AS comment_id
  FROM comment_dim
),
uc AS (
  SELECT DISTINCT post_id, user_id, comment_text, comment_timestamp FROM comment_dim
),
pm0 AS (
  SELECT post_id, min(user_id) AS user_id, min(post_timestamp) AS post_timestamp,
    max(no_post_shares) AS no_post_shares,
    {", ".join(f"max({r}_reaction_count) AS {r}_reaction_count" for r in _REACTIONS)},
    max(comments_count) AS comments_count, max(tags_count) AS tags_count
  FROM fact GROUP BY post_id
),
pm AS (
  SELECT *, ({" + ".join(f"{r}_reaction_count" for r in _REACTIONS)}) AS reactions,
    ({" + ".join(f"{r}_reaction_count" for r in _REACTIONS)}) + no_post_shares + comments_count
      AS engagement
  FROM pm0
),
post_loc AS (
  SELECT p.post_id AS post_id, min({_norm('p.location')}) AS location
  FROM pe WHERE p.post_id IS NOT NULL GROUP BY 1
),
authors AS (
  SELECT p.post_id AS post_id, min(user_id) AS author_id
  FROM pe WHERE p.post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
),
tags AS (
  SELECT DISTINCT post_id, user_id, {_norm('tag')} AS tag FROM (
    SELECT p.post_id AS post_id, user_id, unnest(p.tags) AS tag FROM pe WHERE p.post_id IS NOT NULL
  ) WHERE {_norm('tag')} IS NOT NULL
),
user_dim AS (
  SELECT DISTINCT user_id, username, name, gender, email, {_age('age')} AS age FROM user_records
),
edges AS (
  SELECT uc.user_id AS commenter_id, a.author_id, uc.post_id
  FROM uc JOIN authors a ON uc.post_id = a.post_id WHERE uc.user_id IS NOT NULL
)
"""


def _with(select: str) -> str:
    return f"WITH {_BASE.strip()}\n{select.strip()}\n"


USER_DIM = _with("SELECT * FROM user_dim")

COMMENT_DIM = _with(
    "SELECT post_id, comment_text, user_id, comment_timestamp, comment_id FROM comment_dim_k"
)

ENGAGEMENT_FACT = _with("SELECT * FROM fact")

CALENDAR_DIM = _with(
    """
SELECT t AS datetime, CAST(t AS DATE) AS date, CAST(year(t) AS INTEGER) AS year,
  CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
  CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, monthname(t) AS month_name,
  CAST(quarter(t) AS INTEGER) AS quarter, CAST(hour(t) AS INTEGER) AS hour,
  CAST(minute(t) AS INTEGER) AS minute
FROM (
  SELECT post_timestamp AS t FROM fact UNION SELECT user_created_date FROM fact
  UNION SELECT comment_timestamp FROM comment_dim
) WHERE t IS NOT NULL
"""
)

DAILY_ENGAGEMENT = _with(
    """
SELECT CAST(post_timestamp AS DATE) AS post_date, count(*) AS posts,
  CAST(sum(reactions) AS BIGINT) AS reactions, CAST(sum(no_post_shares) AS BIGINT) AS shares,
  CAST(sum(comments_count) AS BIGINT) AS comments, CAST(sum(engagement) AS BIGINT) AS engagement
FROM pm WHERE post_timestamp IS NOT NULL GROUP BY 1
"""
)

MONTHLY_ENGAGEMENT_BY_LOCATION = _with(
    """
SELECT CAST(date_trunc('month', pm.post_timestamp) AS DATE) AS month, l.location,
  count(*) AS posts, CAST(sum(engagement) AS BIGINT) AS engagement,
  sum(engagement) / count(*) AS avg_engagement
FROM pm JOIN post_loc l USING (post_id) WHERE pm.post_timestamp IS NOT NULL GROUP BY 1, 2
"""
)

TOP_POSTS_BY_ENGAGEMENT = _with(
    """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY engagement DESC, post_id) AS INTEGER) AS rank,
    post_id, user_id, post_timestamp, reactions, comments_count, no_post_shares, engagement
  FROM pm
) WHERE rank <= 100
"""
)

TOP_AUTHORS_BY_REACTIONS = _with(
    """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY reactions DESC, user_id) AS INTEGER) AS rank,
    user_id, posts, reactions, engagement
  FROM (SELECT user_id, count(*) AS posts, CAST(sum(reactions) AS BIGINT) AS reactions,
          CAST(sum(engagement) AS BIGINT) AS engagement FROM pm GROUP BY user_id)
) WHERE rank <= 50
"""
)

REACTION_MIX_BY_AUTHOR = _with(
    f"""
SELECT user_id, reaction, total,
  CASE WHEN all_six <> 0 THEN total / all_six END AS share
FROM (
  {" UNION ALL ".join(f"SELECT user_id, '{r}' AS reaction, CAST(sum({r}_reaction_count) AS BIGINT) AS total, sum(reactions) AS all_six FROM pm GROUP BY user_id" for r in _REACTIONS)}
)
"""
)

TAG_FREQUENCY = _with(
    "SELECT tag, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors FROM tags GROUP BY tag"
)

WEEKLY_TOP_TAGS = _with(
    """
SELECT week_start, rank, tag, posts FROM (
  SELECT week_start, tag, posts,
    CAST(row_number() OVER (PARTITION BY week_start ORDER BY posts DESC, tag) AS INTEGER) AS rank
  FROM (
    SELECT w.week_start, t.tag, count(DISTINCT t.post_id) AS posts
    FROM (SELECT DISTINCT post_id, tag FROM tags) t
    JOIN (
      SELECT post_id, CAST(date_trunc('week', min(ts)) AS DATE) AS week_start FROM (
        SELECT p.post_id AS post_id, """
    + _iso("p.timestamp")
    + """ AS ts FROM pe WHERE p.post_id IS NOT NULL
      ) WHERE ts IS NOT NULL GROUP BY post_id
    ) w USING (post_id)
    GROUP BY 1, 2
  )
) WHERE rank <= 10
"""
)

TAG_COOCCURRENCE = _with(
    """
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.post_id) AS posts
FROM (SELECT DISTINCT post_id, tag FROM tags) a
JOIN (SELECT DISTINCT post_id, tag FROM tags) b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2
"""
)

LOCATION_ENGAGEMENT_RANK = _with(
    """
SELECT location, rank, post_id, engagement FROM (
  SELECT l.location, pm.post_id, pm.engagement,
    CAST(dense_rank() OVER (PARTITION BY l.location ORDER BY pm.engagement DESC) AS INTEGER) AS rank
  FROM pm JOIN post_loc l USING (post_id) WHERE l.location IS NOT NULL
) WHERE rank <= 3
"""
)

ENGAGEMENT_ROLLUP = _with(
    """
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
         ELSE 'all' END AS level,
  CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(m AS INTEGER) AS month,
  count(*) AS posts, CAST(sum(engagement) AS BIGINT) AS engagement
FROM (SELECT year(post_timestamp) AS y, quarter(post_timestamp) AS q, month(post_timestamp) AS m,
        engagement FROM pm WHERE post_timestamp IS NOT NULL)
GROUP BY ROLLUP (y, q, m)
"""
)

ROLLING_7DAY_AUTHOR_ENGAGEMENT = _with(
    """
SELECT user_id, post_date, day_engagement,
  CAST(sum(day_engagement) OVER (PARTITION BY user_id ORDER BY post_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM (SELECT user_id, CAST(post_timestamp AS DATE) AS post_date,
        CAST(sum(engagement) AS BIGINT) AS day_engagement
      FROM pm WHERE post_timestamp IS NOT NULL GROUP BY 1, 2)
"""
)

COMMENT_ACTIVITY_HEATMAP = _with(
    """
SELECT CAST(dayofweek(comment_timestamp) + 1 AS INTEGER) AS weekday,
  CAST(hour(comment_timestamp) AS INTEGER) AS hour,
  count(*) AS comments, count(DISTINCT user_id) AS commenters
FROM uc WHERE comment_timestamp IS NOT NULL GROUP BY 1, 2
"""
)

COMMENTER_LEADERBOARD = _with(
    """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY comments DESC, user_id) AS INTEGER) AS rank, *
  FROM (SELECT user_id, count(*) AS comments, count(DISTINCT post_id) AS posts,
          min(comment_timestamp) AS first_comment_at, max(comment_timestamp) AS last_comment_at
        FROM uc WHERE user_id IS NOT NULL GROUP BY user_id)
) WHERE rank <= 100
"""
)

SELF_COMMENT_SHARE = _with(
    """
SELECT a.author_id AS user_id, count(*) AS received,
  count(*) FILTER (WHERE uc.user_id = a.author_id) AS self,
  (count(*) FILTER (WHERE uc.user_id = a.author_id)) / count(*) AS self_share
FROM uc JOIN authors a USING (post_id) GROUP BY 1
"""
)

FIRST_COMMENT_DELAY = _with(
    """
SELECT pm.post_id, pm.post_timestamp, f.first_comment_at,
  CAST(floor((epoch_us(f.first_comment_at) - epoch_us(pm.post_timestamp)) / 1000000) AS BIGINT)
    AS delay_seconds
FROM pm JOIN (SELECT post_id, min(comment_timestamp) AS first_comment_at FROM uc
              WHERE comment_timestamp IS NOT NULL GROUP BY 1) f USING (post_id)
WHERE pm.post_timestamp IS NOT NULL
"""
)

INACTIVE_USERS = _with(
    """
SELECT user_id, count(*) AS records, min(landed_at)::TIMESTAMP AS first_landed_at
FROM user_records WHERE user_id IS NOT NULL GROUP BY 1
HAVING max(coalesce(len(posts), 0)) = 0
"""
)

USER_ENGAGEMENT_SUMMARY = _with(
    """
SELECT u.user_id,
  coalesce(a.posts, 0) AS posts, coalesce(a.reactions_received, 0) AS reactions_received,
  coalesce(a.comments_received, 0) AS comments_received,
  coalesce(w.comments_written, 0) AS comments_written,
  a.first_post_at, a.last_post_at
FROM (
  SELECT user_id FROM user_records WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM pm
  UNION SELECT user_id FROM uc WHERE user_id IS NOT NULL
) u
LEFT JOIN (SELECT user_id, count(*) AS posts, CAST(sum(reactions) AS BIGINT) AS reactions_received,
             CAST(sum(comments_count) AS BIGINT) AS comments_received,
             min(post_timestamp) AS first_post_at, max(post_timestamp) AS last_post_at
           FROM pm GROUP BY 1) a USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS comments_written FROM uc
           WHERE user_id IS NOT NULL GROUP BY 1) w USING (user_id)
"""
)

AUTHOR_COMMENTER_PAIRS = _with(
    """
SELECT commenter_id, author_id, count(*) AS comments, count(DISTINCT post_id) AS posts,
  commenter_id = author_id AS self_pair
FROM edges GROUP BY 1, 2
"""
)

RECIPROCAL_COMMENTERS = _with(
    """
SELECT x.commenter_id AS user_a, x.author_id AS user_b, x.n AS a_to_b, y.n AS b_to_a
FROM (SELECT commenter_id, author_id, count(*) AS n FROM edges
      WHERE commenter_id <> author_id GROUP BY 1, 2) x
JOIN (SELECT commenter_id, author_id, count(*) AS n FROM edges
      WHERE commenter_id <> author_id GROUP BY 1, 2) y
  ON x.commenter_id = y.author_id AND x.author_id = y.commenter_id
WHERE x.commenter_id < x.author_id
"""
)

SIGNUP_COHORT_ACTIVITY = _with(
    f"""
, cohorts AS (
  SELECT user_id, CAST(date_trunc('month', min({_iso('date_created')})) AS DATE) AS cohort_month
  FROM user_records WHERE user_id IS NOT NULL GROUP BY 1
  HAVING min({_iso('date_created')}) IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
  CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER)
    AS months_since,
  s.cohort_size, count(DISTINCT a.user_id) AS active_authors
FROM (SELECT DISTINCT user_id, date_trunc('month', post_timestamp) AS m FROM pm
      WHERE post_timestamp IS NOT NULL) a
JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""
)

POSTING_SESSIONS = _with(
    """
SELECT user_id, min(post_timestamp) AS session_start, max(post_timestamp) AS session_end,
  count(*) AS posts
FROM (
  SELECT user_id, post_timestamp,
    sum(CASE WHEN prev IS NULL OR post_timestamp - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_id ORDER BY post_timestamp ROWS UNBOUNDED PRECEDING) AS s
  FROM (SELECT user_id, post_timestamp,
          lag(post_timestamp) OVER (PARTITION BY user_id ORDER BY post_timestamp) AS prev
        FROM pm WHERE post_timestamp IS NOT NULL)
) GROUP BY user_id, s
"""
)

DEMOGRAPHIC_ENGAGEMENT = _with(
    f"""
, latest AS (
  SELECT user_id, arg_max(gender, (landed_at, source_file, gender, age)) AS gender,
    arg_max(age, (landed_at, source_file, gender, age)) AS age
  FROM user_records WHERE user_id IS NOT NULL GROUP BY 1
), prof AS (
  SELECT user_id,
    CASE WHEN upper(left({_trim('gender')}, 1)) IN ('F', 'M', 'X')
         THEN upper(left({_trim('gender')}, 1)) ELSE 'unknown' END AS gender,
    CASE WHEN {_age('age')} IS NULL OR {_age('age')} < 13 THEN 'unknown'
         WHEN {_age('age')} <= 17 THEN '13-17' WHEN {_age('age')} <= 24 THEN '18-24'
         WHEN {_age('age')} <= 34 THEN '25-34' WHEN {_age('age')} <= 44 THEN '35-44'
         WHEN {_age('age')} <= 54 THEN '45-54' WHEN {_age('age')} <= 64 THEN '55-64'
         ELSE '65+' END AS age_band
  FROM latest
)
SELECT age_band, gender, count(*) AS authors, CAST(sum(posts) AS BIGINT) AS posts,
  CAST(sum(engagement) AS BIGINT) AS engagement, sum(engagement) / sum(posts) AS avg_engagement
FROM (SELECT user_id, count(*) AS posts, sum(engagement) AS engagement FROM pm GROUP BY 1) a
JOIN prof USING (user_id) GROUP BY 1, 2
"""
)

LOCATION_VARIANTS = _with(
    f"""
SELECT p.location AS location_raw, {_norm('p.location')} AS location_norm, count(*) AS posts
FROM pe WHERE p.location IS NOT NULL GROUP BY 1
"""
)

LANDING_FILE_QUALITY = _with(
    f"""
SELECT r.source_file, count(*) AS records, min(landed_at)::TIMESTAMP AS landed_min,
  max(landed_at)::TIMESTAMP AS landed_max,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids,
  count(*) FILTER (WHERE coalesce(len(posts), 0) = 0) AS empty_posts,
  CAST(sum(coalesce(len(posts), 0)) AS BIGINT) AS posts,
  CAST(coalesce(sum((SELECT count(*) FROM (SELECT unnest(r.posts) AS q)
    WHERE q.timestamp IS NOT NULL AND {_iso('q.timestamp')} IS NULL)), 0) AS BIGINT) AS bad_post_times
FROM user_records r GROUP BY 1
"""
)

UNKNOWN_REACTION_KEYS = _with(
    """
SELECT k AS reaction, count(*) AS posts, CAST(sum(v) AS BIGINT) AS total
FROM (SELECT unnest(map_keys(p.reactions)) AS k, unnest(map_values(p.reactions)) AS v FROM pe)
WHERE k NOT IN ('angry', 'haha', 'like', 'love', 'sad', 'wow') GROUP BY 1
"""
)

UNPARSEABLE_VALUES_REPORT = _with(
    f"""
SELECT 'date_created' AS field, count(*) AS total,
  count(*) FILTER (WHERE date_created IS NULL) AS nulls,
  count(*) FILTER (WHERE date_created IS NOT NULL AND {_iso('date_created')} IS NULL) AS unparseable
FROM user_records
UNION ALL
SELECT 'age', count(*), count(*) FILTER (WHERE age IS NULL),
  count(*) FILTER (WHERE age IS NOT NULL AND {_age('age')} IS NULL) FROM user_records
UNION ALL
SELECT 'post_timestamp', count(*), count(*) FILTER (WHERE p.timestamp IS NULL),
  count(*) FILTER (WHERE p.timestamp IS NOT NULL AND {_iso('p.timestamp')} IS NULL) FROM pe
UNION ALL
SELECT 'comment_timestamp', count(*), count(*) FILTER (WHERE c.timestamp IS NULL),
  count(*) FILTER (WHERE c.timestamp IS NOT NULL AND {_iso('c.timestamp')} IS NULL) FROM ce
"""
)

ORPHAN_COMMENTERS = _with(
    """
SELECT c.user_id, count(*) AS comments, count(DISTINCT post_id) AS posts
FROM (SELECT post_id, c.user_id AS user_id FROM ce) c
WHERE c.user_id IS NOT NULL
  AND c.user_id NOT IN (SELECT user_id FROM user_records WHERE user_id IS NOT NULL)
GROUP BY 1
"""
)

LATE_LANDING_REPORT = _with(
    f"""
SELECT user_id, source_file, landed_at, last_post_at,
  (epoch_us(landed_at) - epoch_us(last_post_at)) / 3600000000.0 AS lag_hours
FROM (
  SELECT r.user_id, r.source_file, r.landed_at::TIMESTAMP AS landed_at,
    (SELECT max({_iso('q.timestamp')}) FROM (SELECT unnest(r.posts) AS q)) AS last_post_at
  FROM user_records r
) WHERE last_post_at IS NOT NULL
  AND epoch_us(landed_at) - epoch_us(last_post_at) > CAST(604800000000 AS BIGINT)
"""
)

USER_VERSION_CHANGES = _with(
    """
SELECT user_id, count(*) AS versions, count(DISTINCT email) AS emails,
  count(DISTINCT username) AS usernames
FROM user_dim WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
)

PROFILE_USER_COLUMNS = _with(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {_trim(c)} = '') AS blanks,
  count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_chars
FROM user_records"""
        for c in ("user_id", "username", "name", "gender", "email", "age", "date_created", "source_file")
    )
)

STALE_WAREHOUSE_USERS = _with(
    """
SELECT w.user_id, count(*) AS stored_rows,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM user_dim d WHERE d.user_id = w.user_id
      AND d.username IS NOT DISTINCT FROM w.username AND d.name IS NOT DISTINCT FROM w.name
      AND d.gender IS NOT DISTINCT FROM w.gender AND d.email IS NOT DISTINCT FROM w.email
      AND d.age IS NOT DISTINCT FROM w.age)) AS unmatched_rows
FROM warehouse_users w
WHERE w.user_id IN (SELECT user_id FROM user_dim WHERE user_id IS NOT NULL)
GROUP BY 1 HAVING unmatched_rows > 0
"""
)

COMMENT_ID_COLLISIONS = _with(
    """
SELECT comment_id, count(*) AS rows,
  count(DISTINCT comment_text) + max(CASE WHEN comment_text IS NULL THEN 1 ELSE 0 END) AS texts
FROM comment_dim_k GROUP BY 1
HAVING count(DISTINCT comment_text) + max(CASE WHEN comment_text IS NULL THEN 1 ELSE 0 END) > 1
"""
)

DEDUPE_WAREHOUSE_POSTS = """
SELECT post_id, post_text, post_location, post_tags, count(*) AS copies
FROM warehouse_posts GROUP BY ALL
"""

USER_DIM_FROM_TEXT = f"""
SELECT DISTINCT user_id, username, name, gender, email, {_age('age')} AS age FROM staged_posts
"""

_TAG_BODY = r"regexp_replace(post_tags, '[\[\]]', '', 'g')"

COUNT_LIST_ITEMS = f"""
SELECT post_id, post_tags,
  CAST(CASE WHEN post_tags IS NULL THEN 0
       WHEN {_trim(_TAG_BODY)} = '' THEN 0
       ELSE len(regexp_split_to_array({_TAG_BODY}, '\\s*,\\s*'))
  END AS INTEGER) AS tags_count
FROM staged_posts
"""

QUALITY_REPORT = _with(
    """
, post_dim AS (
  SELECT p.post_id AS post_id, p.post_text AS post_text, p.location AS post_location,
    p.tags AS post_tags FROM pe
  WHERE NOT (p.post_id IS NULL AND p.post_text IS NULL AND p.location IS NULL AND p.tags IS NULL)
), cal AS (
  SELECT DISTINCT t FROM (SELECT post_timestamp AS t FROM fact UNION ALL
    SELECT user_created_date FROM fact UNION ALL SELECT comment_timestamp FROM comment_dim)
  WHERE t IS NOT NULL
), checks AS (
  SELECT 'user_dim' AS table_name, 'duplicates' AS check_name, NULL AS column_name,
    (SELECT count(*) FROM user_dim) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_dim)) AS violations,
    (SELECT count(*) FROM user_dim) AS total_rows
  UNION ALL SELECT 'user_dim', 'not_null', 'user_id', (SELECT count(*) FROM user_dim WHERE user_id IS NULL), (SELECT count(*) FROM user_dim)
  UNION ALL SELECT 'user_dim', 'not_null', 'username', (SELECT count(*) FROM user_dim WHERE username IS NULL), (SELECT count(*) FROM user_dim)
  UNION ALL SELECT 'user_dim', 'non_negative', 'age', (SELECT count(*) FROM user_dim WHERE age < 0), (SELECT count(*) FROM user_dim)
  UNION ALL SELECT 'post_dim', 'duplicates', NULL,
    (SELECT count(*) FROM post_dim) - (SELECT count(*) FROM (SELECT DISTINCT * FROM post_dim)), (SELECT count(*) FROM post_dim)
  UNION ALL SELECT 'post_dim', 'not_null', 'post_id', (SELECT count(*) FROM post_dim WHERE post_id IS NULL), (SELECT count(*) FROM post_dim)
  UNION ALL SELECT 'post_dim', 'not_null', 'post_text', (SELECT count(*) FROM post_dim WHERE post_text IS NULL), (SELECT count(*) FROM post_dim)
  UNION ALL SELECT 'comment_dim', 'duplicates', NULL,
    (SELECT count(*) FROM comment_dim_k) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comment_dim_k)), (SELECT count(*) FROM comment_dim_k)
  UNION ALL SELECT 'comment_dim', 'not_null', 'post_id', (SELECT count(*) FROM comment_dim_k WHERE post_id IS NULL), (SELECT count(*) FROM comment_dim_k)
  UNION ALL SELECT 'comment_dim', 'not_null', 'user_id', (SELECT count(*) FROM comment_dim_k WHERE user_id IS NULL), (SELECT count(*) FROM comment_dim_k)
  UNION ALL SELECT 'comment_dim', 'not_null', 'comment_timestamp', (SELECT count(*) FROM comment_dim_k WHERE comment_timestamp IS NULL), (SELECT count(*) FROM comment_dim_k)
  UNION ALL SELECT 'engagement_fact', 'duplicates', NULL, 0, (SELECT count(*) FROM fact)
  UNION ALL SELECT 'engagement_fact', 'not_null', 'user_id', 0, (SELECT count(*) FROM fact)
  UNION ALL SELECT 'engagement_fact', 'not_null', 'post_id', 0, (SELECT count(*) FROM fact)
  UNION ALL SELECT 'engagement_fact', 'non_negative', 'no_post_shares', (SELECT count(*) FROM fact WHERE no_post_shares < 0), (SELECT count(*) FROM fact)
"""
    + "".join(
        f"  UNION ALL SELECT 'engagement_fact', 'non_negative', '{r}_reaction_count', "
        f"(SELECT count(*) FROM fact WHERE {r}_reaction_count < 0), (SELECT count(*) FROM fact)\n"
        for r in _REACTIONS
    )
    + """  UNION ALL SELECT 'engagement_fact', 'non_negative', 'comments_count', (SELECT count(*) FROM fact WHERE comments_count < 0), (SELECT count(*) FROM fact)
  UNION ALL SELECT 'engagement_fact', 'non_negative', 'tags_count', (SELECT count(*) FROM fact WHERE tags_count < 0), (SELECT count(*) FROM fact)
  UNION ALL SELECT 'calendar_dim', 'duplicates', NULL, 0, (SELECT count(*) FROM cal)
)
SELECT table_name, check_name, CAST(column_name AS VARCHAR) AS column_name,
  CAST(violations AS BIGINT) AS violations, CAST(total_rows AS BIGINT) AS total_rows,
  violations = 0 AS passed
FROM checks
"""
)


POST_DIM = _with(
    """
SELECT p.post_id AS post_id, p.post_text AS post_text, p.location AS post_location,
  p.tags AS post_tags
FROM pe
WHERE NOT (p.post_id IS NULL AND p.post_text IS NULL AND p.location IS NULL AND p.tags IS NULL)
"""
)

DUPLICATE_POST_VERSIONS = _with(
    """
SELECT p.post_id AS post_id, count(*) AS copies,
  count(DISTINCT struct_pack(t := p.post_text, l := p.location, ts := p.timestamp,
    s := p.shares, g := p.tags, r := list_sort(map_entries(p.reactions)), c := p.comments))
    AS versions,
  count(DISTINCT user_id) AS authors
FROM pe WHERE p.post_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
)

_ATTRS_ORDER = (
    "landed_at {d} NULLS {n}, source_file {d} NULLS {n}, email {d} NULLS {n}, "
    "username {d} NULLS {n}, name {d} NULLS {n}, gender {d} NULLS {n}, age {d} NULLS {n}"
)

SCD2_USER_HISTORY = f"""
WITH ordered AS (
  SELECT user_id, username, name, gender, email, {_age('age')} AS age_int, landed_at,
    row_number() OVER (PARTITION BY user_id ORDER BY {_ATTRS_ORDER.format(d='ASC', n='FIRST')}) AS rn
  FROM user_records WHERE user_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN rn = 1 THEN 1
    WHEN (username, name, gender, email, age_int) IS NOT DISTINCT FROM
         (lag(username) OVER w, lag(name) OVER w, lag(gender) OVER w, lag(email) OVER w,
          lag(age_int) OVER w) THEN 0 ELSE 1 END AS starts
  FROM ordered WINDOW w AS (PARTITION BY user_id ORDER BY rn)
), versions AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY user_id ORDER BY rn) AS next_from
  FROM flagged WHERE starts = 1
)
SELECT user_id, username, name, gender, email, age_int AS age,
  landed_at::TIMESTAMP AS valid_from, next_from::TIMESTAMP AS valid_to,
  next_from IS NULL AS is_current
FROM versions
"""

UPSERT_USER_DIM = f"""
WITH latest AS (
  SELECT user_id, username, name, gender, email, {_age('age')} AS age FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY {_ATTRS_ORDER.format(d='DESC', n='LAST')}) AS rn
    FROM user_records WHERE user_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT user_id, username, name, gender, email, age FROM warehouse_users
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM latest)
UNION ALL SELECT * FROM latest
"""

WRITE_FACT_PARTITIONED_BY_MONTH = _with(
    "SELECT *, CAST(date_trunc('month', post_timestamp) AS DATE) AS post_month FROM fact"
)

_STAR = """
, post_dim AS (
  SELECT p.post_id AS post_id FROM pe
  WHERE NOT (p.post_id IS NULL AND p.post_text IS NULL AND p.location IS NULL AND p.tags IS NULL)
), cal AS (
  SELECT DISTINCT t FROM (SELECT post_timestamp AS t FROM fact UNION ALL
    SELECT user_created_date FROM fact UNION ALL SELECT comment_timestamp FROM comment_dim)
  WHERE t IS NOT NULL
), inserted AS (
  SELECT 'user_d' AS table_name, 1 AS o, count(*) AS n FROM user_dim d
    WHERE NOT EXISTS (SELECT 1 FROM warehouse_users w WHERE w.user_id IS NOT DISTINCT FROM d.user_id)
  UNION ALL SELECT 'post_d', 2, count(*) FROM post_dim d
    WHERE NOT EXISTS (SELECT 1 FROM warehouse_posts w WHERE w.post_id IS NOT DISTINCT FROM d.post_id)
  UNION ALL SELECT 'comment_d', 3, count(*) FROM comment_dim
  UNION ALL SELECT 'calendar_d', 4, count(*) FROM cal
  UNION ALL SELECT 'engagement_fact', 5, count(*) FROM fact
), before AS (
  SELECT 'user_d' AS table_name, count(*) AS n FROM warehouse_users
  UNION ALL SELECT 'post_d', count(*) FROM warehouse_posts
  UNION ALL SELECT 'comment_d', 0 UNION ALL SELECT 'calendar_d', 0
  UNION ALL SELECT 'engagement_fact', 0
)
"""

LOAD_STAR_SCHEMA = _with(
    _STAR + "SELECT table_name, CAST(n AS BIGINT) AS rows_inserted FROM inserted"
)

RERUN_ETL_ADDS_NOTHING = _with(
    _STAR
    + """SELECT i.table_name, CAST(i.n AS BIGINT) AS rows_inserted_first,
  CAST(0 AS BIGINT) AS rows_inserted_second, CAST(i.n + b.n AS BIGINT) AS rows_after
FROM inserted i JOIN before b USING (table_name)"""
)

RESUME_LOAD_AFTER_FAILURE = _with(
    _STAR
    + """SELECT i.table_name, CAST(i.n + b.n AS BIGINT) AS rows_after
FROM inserted i JOIN before b USING (table_name)"""
)

BUILD_STAR_SCHEMA = _with(
    """
, post_dim AS (
  SELECT p.post_id AS post_id FROM pe
  WHERE NOT (p.post_id IS NULL AND p.post_text IS NULL AND p.location IS NULL AND p.tags IS NULL)
), cal AS (
  SELECT DISTINCT t FROM (SELECT post_timestamp AS t FROM fact UNION ALL
    SELECT user_created_date FROM fact UNION ALL SELECT comment_timestamp FROM comment_dim)
  WHERE t IS NOT NULL
)
SELECT 'user_dim' AS table_name, count(*) AS row_count FROM user_dim
UNION ALL SELECT 'post_dim', count(*) FROM post_dim
UNION ALL SELECT 'comment_dim', count(*) FROM comment_dim
UNION ALL SELECT 'engagement_fact', count(*) FROM fact
UNION ALL SELECT 'calendar_dim', count(*) FROM cal
"""
)

# Per landing date, each table's rows built from that date's records alone; a
# row is inserted when its date is the first date of its key and the key was
# not stored before.
_DATED = f"""
WITH r AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS d FROM user_records),
pe AS (SELECT d, user_id, date_created, unnest(posts) AS p FROM r),
ud AS (SELECT DISTINCT d, user_id, username, name, gender, email, {_age('age')} AS age FROM r),
pd AS (SELECT d, p.post_id AS post_id FROM pe
  WHERE NOT (p.post_id IS NULL AND p.post_text IS NULL AND p.location IS NULL AND p.tags IS NULL)),
ce AS (SELECT d, p.post_id AS post_id, unnest(p.comments) AS c FROM pe),
cd AS (SELECT d, post_id, c.user_id AS user_id, {_iso('c.timestamp')} AS ts FROM ce),
cdk AS (SELECT d, sha2_id FROM (SELECT d, sha256(concat_ws('||', user_id, post_id,
  coalesce(CAST(ts AS VARCHAR), 'null'))) AS sha2_id FROM cd)),
fd AS (SELECT DISTINCT d, p.post_id AS post_id, user_id,
    {_iso('p.timestamp')} AS post_timestamp, {_iso('date_created')} AS user_created_date,
    coalesce(p.shares, 0) AS shares,
    {", ".join(f"coalesce(map_extract_value(p.reactions, '{x}'), 0) AS r_{x}" for x in _REACTIONS)},
    coalesce(len(p.comments), 0) AS nc, coalesce(len(p.tags), 0) AS nt
  FROM pe WHERE p.post_id IS NOT NULL AND user_id IS NOT NULL),
cal AS (SELECT DISTINCT d, t FROM (SELECT d, post_timestamp AS t FROM fd UNION ALL
  SELECT d, user_created_date FROM fd UNION ALL SELECT d, ts FROM cd) WHERE t IS NOT NULL),
keyed AS (
  SELECT 'user_d' AS table_name, d, user_id AS k FROM ud
  UNION ALL SELECT 'post_d', d, post_id FROM pd
  UNION ALL SELECT 'comment_d', d, sha2_id FROM cdk
  UNION ALL SELECT 'calendar_d', d, CAST(t AS VARCHAR) FROM cal
  UNION ALL SELECT 'engagement_fact', d, post_id FROM fd
),
firsts AS (SELECT table_name, k, min(d) AS fd FROM keyed GROUP BY ALL),
ins AS (
  SELECT keyed.* FROM keyed JOIN firsts
    ON keyed.table_name = firsts.table_name AND keyed.k IS NOT DISTINCT FROM firsts.k
   AND keyed.d = firsts.fd
  WHERE NOT (keyed.table_name = 'user_d' AND EXISTS (
      SELECT 1 FROM warehouse_users w WHERE w.user_id IS NOT DISTINCT FROM keyed.k))
    AND NOT (keyed.table_name = 'post_d' AND EXISTS (
      SELECT 1 FROM warehouse_posts w WHERE w.post_id IS NOT DISTINCT FROM keyed.k))
)
"""

LOAD_LANDING_BATCHES = (
    _DATED
    + """
SELECT dates.d AS landing_date, t.table_name,
  CAST(count(ins.d) AS BIGINT) AS rows_inserted
FROM (SELECT DISTINCT d FROM r WHERE d IS NOT NULL) dates
CROSS JOIN (VALUES ('user_d'), ('post_d'), ('comment_d'), ('calendar_d'), ('engagement_fact'))
  t(table_name)
LEFT JOIN ins ON ins.d = dates.d AND ins.table_name = t.table_name
GROUP BY 1, 2
"""
)

STREAM_INSERT_ONLY_LOAD = (
    _DATED.replace("ud AS (SELECT DISTINCT d, user_id,", "ud AS (SELECT DISTINCT d, user_id,")
    + f"""
, new_users AS (
  SELECT DISTINCT d, user_id, username, name, gender, email, {_age('age')} AS age FROM r
)
SELECT user_id, username, name, gender, email, age FROM warehouse_users
UNION ALL
SELECT u.user_id, u.username, u.name, u.gender, u.email, u.age
FROM new_users u JOIN firsts f
  ON f.table_name = 'user_d' AND f.k IS NOT DISTINCT FROM u.user_id AND f.fd = u.d
WHERE NOT EXISTS (SELECT 1 FROM warehouse_users w WHERE w.user_id IS NOT DISTINCT FROM u.user_id)
"""
)

STREAM_RECORDS_TO_ENGAGEMENT = ENGAGEMENT_FACT

STREAM_HOURLY_COMMENT_COUNTS = _with(
    """
SELECT date_trunc('hour', comment_timestamp) AS hour_start, count(*) AS comments,
  count(DISTINCT user_id) AS commenters
FROM uc WHERE comment_timestamp IS NOT NULL GROUP BY 1
"""
)

TAG_TRENDS = _with(
    f"""
, weekly AS (
  SELECT t.tag, w.week_start, count(DISTINCT t.post_id) AS posts
  FROM (SELECT DISTINCT post_id, tag FROM tags) t
  JOIN (
    SELECT post_id, CAST(date_trunc('week', min(ts)) AS DATE) AS week_start FROM (
      SELECT p.post_id AS post_id, {_iso('p.timestamp')} AS ts FROM pe WHERE p.post_id IS NOT NULL
    ) WHERE ts IS NOT NULL GROUP BY post_id
  ) w USING (post_id)
  GROUP BY 1, 2
)
SELECT a.tag, a.week_start, a.posts, coalesce(b.posts, 0) AS previous_posts,
  a.posts - coalesce(b.posts, 0) AS change
FROM weekly a LEFT JOIN weekly b ON a.tag = b.tag AND b.week_start = a.week_start - INTERVAL 7 DAYS
"""
)

LOAD_PREVIEW = _with(
    _STAR
    + """SELECT i.table_name, CAST(i.n AS BIGINT) AS rows_to_insert, CAST(b.n AS BIGINT) AS rows_stored
FROM inserted i JOIN before b USING (table_name)"""
)

REFERENTIAL_INTEGRITY_REPORT = _with(
    """
, post_dim AS (
  SELECT p.post_id AS post_id FROM pe
  WHERE NOT (p.post_id IS NULL AND p.post_text IS NULL AND p.location IS NULL AND p.tags IS NULL)
), cal AS (
  SELECT DISTINCT t FROM (SELECT post_timestamp AS t FROM fact UNION ALL
    SELECT user_created_date FROM fact UNION ALL SELECT comment_timestamp FROM comment_dim)
  WHERE t IS NOT NULL
), refs AS (
  SELECT 'fact_user' AS check_name, user_id AS v, user_id IN (SELECT user_id FROM user_dim WHERE user_id IS NOT NULL) AS ok FROM fact WHERE user_id IS NOT NULL
  UNION ALL SELECT 'comment_user', user_id, user_id IN (SELECT user_id FROM user_dim WHERE user_id IS NOT NULL) FROM comment_dim WHERE user_id IS NOT NULL
  UNION ALL SELECT 'fact_post', post_id, post_id IN (SELECT post_id FROM post_dim WHERE post_id IS NOT NULL) FROM fact WHERE post_id IS NOT NULL
  UNION ALL SELECT 'comment_post', post_id, post_id IN (SELECT post_id FROM post_dim WHERE post_id IS NOT NULL) FROM comment_dim WHERE post_id IS NOT NULL
  UNION ALL SELECT 'fact_post_time', NULL, post_timestamp IN (SELECT t FROM cal) FROM fact WHERE post_timestamp IS NOT NULL
  UNION ALL SELECT 'fact_signup_time', NULL, user_created_date IN (SELECT t FROM cal) FROM fact WHERE user_created_date IS NOT NULL
  UNION ALL SELECT 'comment_time', NULL, comment_timestamp IN (SELECT t FROM cal) FROM comment_dim WHERE comment_timestamp IS NOT NULL
)
SELECT c.check_name, CAST(count(r.ok) FILTER (WHERE NOT r.ok) AS BIGINT) AS violations,
  CAST(count(r.ok) AS BIGINT) AS checked
FROM (VALUES ('fact_user'), ('fact_post'), ('comment_post'), ('comment_user'), ('fact_post_time'),
  ('fact_signup_time'), ('comment_time')) c(check_name)
LEFT JOIN refs r USING (check_name) GROUP BY 1
"""
)

APPROX_DISTINCT_COMMENTERS = _with(
    "SELECT author_id AS user_id, count(DISTINCT commenter_id) AS commenters FROM edges GROUP BY 1"
)

APPROX_DAILY_ACTIVE_USERS = _with(
    """
SELECT d AS activity_date, count(DISTINCT u) AS active_users FROM (
  SELECT CAST(post_timestamp AS DATE) AS d, user_id AS u FROM pm WHERE post_timestamp IS NOT NULL
  UNION ALL SELECT CAST(comment_timestamp AS DATE), user_id FROM uc
  WHERE user_id IS NOT NULL AND comment_timestamp IS NOT NULL
) GROUP BY 1
"""
)

APPROX_TOP_TAGS = _with(
    """
SELECT tag, count(DISTINCT post_id) AS posts FROM tags GROUP BY 1
HAVING count(DISTINCT post_id) >= 0.01 * (SELECT count(DISTINCT p.post_id) FROM pe)
"""
)

# The fact row of each post's latest landing, ties by file name and then by the row itself.
REFRESH_ENGAGEMENT_FACT = _with(
    f"""
SELECT * EXCLUDE (source_file) FROM (
  SELECT {_FACT_ROW}, CAST(landed_at AS TIMESTAMP) AS landed_at, source_file
  FROM pe WHERE p.post_id IS NOT NULL AND user_id IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, source_file DESC, user_id DESC,
  post_timestamp DESC NULLS LAST, user_created_date DESC NULLS LAST, no_post_shares DESC,
  {", ".join(f"{r}_reaction_count DESC" for r in _REACTIONS)}, comments_count DESC, tags_count DESC) = 1
"""
)

ENGAGEMENT_MART = _with(
    f"""
, versions AS ({SCD2_USER_HISTORY}),
first_versions AS (SELECT user_id, min(valid_from) AS first FROM versions GROUP BY user_id),
places AS (SELECT p.post_id AS post_id, min(p.location) AS post_location FROM pe GROUP BY 1)
SELECT post_id, post_timestamp, CAST(post_timestamp AS DATE) AS post_date,
  CAST(dayofweek(post_timestamp) + 1 AS INTEGER) AS weekday, CAST(hour(post_timestamp) AS INTEGER) AS hour,
  post_location, pm.user_id, v.username, v.gender, v.age, tags_count, reactions, no_post_shares, comments_count, engagement
FROM pm JOIN places USING (post_id) JOIN first_versions f ON f.user_id = pm.user_id
LEFT JOIN versions v ON v.user_id = pm.user_id AND CASE
  WHEN post_timestamp IS NULL THEN v.is_current
  ELSE v.valid_from <= greatest(post_timestamp, f.first)
    AND (v.valid_to IS NULL OR greatest(post_timestamp, f.first) < v.valid_to) END
"""
)

COMMENT_PEAKS = _with(
    """
SELECT post_id, comment_timestamp AS peak_start, within AS peak_comments, comments FROM (
  SELECT post_id, comment_timestamp, count(*) OVER (PARTITION BY post_id) AS comments,
    count(*) OVER (PARTITION BY post_id ORDER BY comment_timestamp
      RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING) AS within
  FROM uc WHERE post_id IS NOT NULL AND comment_timestamp IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY within DESC, comment_timestamp) = 1
"""
)

# Query name -> SQL, for the queries stated here.
BY_QUERY = {
    "user_dim": USER_DIM,
    "comment_dim": COMMENT_DIM,
    "engagement_fact": ENGAGEMENT_FACT,
    "calendar_dim": CALENDAR_DIM,
    "quality_report": QUALITY_REPORT,
    "daily_engagement": DAILY_ENGAGEMENT,
    "monthly_engagement_by_location": MONTHLY_ENGAGEMENT_BY_LOCATION,
    "top_posts_by_engagement": TOP_POSTS_BY_ENGAGEMENT,
    "top_authors_by_reactions": TOP_AUTHORS_BY_REACTIONS,
    "reaction_mix_by_author": REACTION_MIX_BY_AUTHOR,
    "tag_frequency": TAG_FREQUENCY,
    "weekly_top_tags": WEEKLY_TOP_TAGS,
    "tag_cooccurrence": TAG_COOCCURRENCE,
    "location_engagement_rank": LOCATION_ENGAGEMENT_RANK,
    "engagement_rollup": ENGAGEMENT_ROLLUP,
    "rolling_7day_author_engagement": ROLLING_7DAY_AUTHOR_ENGAGEMENT,
    "comment_activity_heatmap": COMMENT_ACTIVITY_HEATMAP,
    "commenter_leaderboard": COMMENTER_LEADERBOARD,
    "self_comment_share": SELF_COMMENT_SHARE,
    "first_comment_delay": FIRST_COMMENT_DELAY,
    "inactive_users": INACTIVE_USERS,
    "user_engagement_summary": USER_ENGAGEMENT_SUMMARY,
    "author_commenter_pairs": AUTHOR_COMMENTER_PAIRS,
    "reciprocal_commenters": RECIPROCAL_COMMENTERS,
    "signup_cohort_activity": SIGNUP_COHORT_ACTIVITY,
    "posting_sessions": POSTING_SESSIONS,
    "demographic_engagement": DEMOGRAPHIC_ENGAGEMENT,
    "location_variants": LOCATION_VARIANTS,
    "landing_file_quality": LANDING_FILE_QUALITY,
    "unknown_reaction_keys": UNKNOWN_REACTION_KEYS,
    "unparseable_values_report": UNPARSEABLE_VALUES_REPORT,
    "orphan_commenters": ORPHAN_COMMENTERS,
    "late_landing_report": LATE_LANDING_REPORT,
    "user_version_changes": USER_VERSION_CHANGES,
    "profile_user_columns": PROFILE_USER_COLUMNS,
    "stale_warehouse_users": STALE_WAREHOUSE_USERS,
    "comment_id_collisions": COMMENT_ID_COLLISIONS,
    "dedupe_warehouse_posts": DEDUPE_WAREHOUSE_POSTS,
    "user_dim_from_text": USER_DIM_FROM_TEXT,
    "count_list_items": COUNT_LIST_ITEMS,
    "post_dim": POST_DIM,
    "duplicate_post_versions": DUPLICATE_POST_VERSIONS,
    "scd2_user_history": SCD2_USER_HISTORY,
    "upsert_user_dim": UPSERT_USER_DIM,
    "write_fact_partitioned_by_month": WRITE_FACT_PARTITIONED_BY_MONTH,
    "build_star_schema": BUILD_STAR_SCHEMA,
    "stream_records_to_engagement": STREAM_RECORDS_TO_ENGAGEMENT,
    "stream_hourly_comment_counts": STREAM_HOURLY_COMMENT_COUNTS,
    "tag_trends": TAG_TRENDS,
    "approx_distinct_commenters": APPROX_DISTINCT_COMMENTERS,
    "approx_daily_active_users": APPROX_DAILY_ACTIVE_USERS,
    "approx_top_tags": APPROX_TOP_TAGS,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT,
    "load_preview": LOAD_PREVIEW,
    "refresh_engagement_fact": REFRESH_ENGAGEMENT_FACT,
    "engagement_mart": ENGAGEMENT_MART,
    "comment_peaks": COMMENT_PEAKS,
}
