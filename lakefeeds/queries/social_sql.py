"""DuckDB SQL stating what the social queries return, over the feed tables
registered as views under their own names. Tests compare each query with it.
"""

# Posts of the landed pages: per (query, extract_date) the request fetched
# last (ties: larger id), its pages 1..100, one row per data element.
LANDED_POSTS = """
WITH req AS (
  SELECT query, extract_date, request_id, max(fetched_at) AS t
  FROM search_pages GROUP BY query, extract_date, request_id
), win AS (
  SELECT request_id FROM (
    SELECT request_id, row_number() OVER (
      PARTITION BY query, extract_date ORDER BY t DESC, request_id DESC) AS rn
    FROM req) WHERE rn = 1
), landed AS (
  SELECT * FROM search_pages
  WHERE page_no <= 100 AND request_id IN (SELECT request_id FROM win)
), posts AS (
  SELECT query, extract_date, page_id, unnest(data) AS p FROM landed
), flat AS (
  SELECT query, extract_date, p.author_id AS author_id, p.created_at AS created_at,
         p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
         p.public_metrics.reply_count AS reply_count,
         p.public_metrics.retweet_count AS retweet_count, p.text AS text,
         CAST(TRY_STRPTIME(substr(p.created_at, 1, 10), '%Y-%m-%d') AS DATE) AS created_date
  FROM posts
)
"""

DAILY_ENGAGEMENT_SQL = LANDED_POSTS + """
SELECT created_date, count(DISTINCT author_id) AS n_tweets,
       CAST(sum(like_count) AS BIGINT) AS n_likes, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet,
       strftime(created_date, '%a') AS weekday
FROM flat GROUP BY created_date
"""

DAILY_DISTINCT_AUTHORS_SQL = LANDED_POSTS + """
SELECT created_date, count(DISTINCT author_id) AS n_tweets FROM flat GROUP BY created_date
"""

DAILY_METRIC_SUMS_SQL = LANDED_POSTS + """
SELECT created_date,
       CAST(sum(like_count) AS BIGINT) AS n_likes, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet
FROM flat GROUP BY created_date
"""

KEYWORD_DAILY_ENGAGEMENT_SQL = LANDED_POSTS + """
SELECT created_date, count(DISTINCT author_id) AS n_tweets,
       CAST(sum(like_count) AS BIGINT) AS n_likes, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet,
       strftime(created_date, '%a') AS weekday
FROM flat
WHERE list_contains(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}_]+'), 'data')
  AND list_contains(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}_]+'), 'science')
GROUP BY created_date
"""

EXPLODE_POSTS_SQL = """
SELECT page_id, CAST(pos - 1 AS INTEGER) AS pos, p.author_id, p.conversation_id, p.created_at,
       p.id, p.in_reply_to_user_id, p.lang, p.public_metrics IS NOT NULL AS has_metrics,
       p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
       p.public_metrics.reply_count AS reply_count,
       p.public_metrics.retweet_count AS retweet_count, p.text
FROM (SELECT page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM search_pages)
"""

FLATTEN_POSTS_SQL = """
SELECT page_id, CAST(pos - 1 AS INTEGER) AS pos, p.author_id, p.conversation_id, p.created_at,
       p.id, p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
       p.public_metrics.reply_count AS reply_count,
       p.public_metrics.retweet_count AS retweet_count, p.text
FROM (SELECT page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM search_pages)
"""

FLATTEN_USERS_SQL = """
SELECT page_id, CAST(pos - 1 AS INTEGER) AS pos, u.created_at, u.id, u.name, u.username
FROM (SELECT page_id, unnest(includes.users) AS u, generate_subscripts(includes.users, 1) AS pos
      FROM search_pages)
"""

FILTER_KEYWORDS_SQL = """
SELECT page_id, CAST(pos - 1 AS INTEGER) AS pos, p.id, p.text
FROM (SELECT page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM search_pages)
WHERE list_contains(regexp_split_to_array(lower(p.text), '[^\\p{L}\\p{Nd}_]+'), 'data')
  AND list_contains(regexp_split_to_array(lower(p.text), '[^\\p{L}\\p{Nd}_]+'), 'science')
"""

FILTER_TIME_WINDOW_SQL = r"""
SELECT page_id, CAST(pos - 1 AS INTEGER) AS pos, p.id, p.created_at
FROM (SELECT page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM search_pages)
WHERE regexp_matches(p.created_at,
        '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$')
  AND TRY_CAST(p.created_at AS TIMESTAMPTZ) >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND TRY_CAST(p.created_at AS TIMESTAMPTZ) < TIMESTAMPTZ '2024-02-08 00:00:00+00'
"""

CREATED_DATE_PARSE_SQL = """
SELECT page_id, CAST(pos - 1 AS INTEGER) AS pos, p.created_at,
       CAST(TRY_STRPTIME(substr(p.created_at, 1, 10), '%Y-%m-%d') AS DATE) AS created_date,
       strftime(CAST(TRY_STRPTIME(substr(p.created_at, 1, 10), '%Y-%m-%d') AS DATE), '%a') AS weekday
FROM (SELECT page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM search_pages)
"""

EXPAND_AUTHORS_SQL = """
WITH u AS (
  SELECT page_id, x.id AS id, x.name AS name, x.username AS username, x.created_at AS created_at,
         row_number() OVER (PARTITION BY page_id, x.id ORDER BY pos) AS rn
  FROM (SELECT page_id, unnest(includes.users) AS x, generate_subscripts(includes.users, 1) AS pos
        FROM search_pages)
), a AS (
  SELECT DISTINCT page_id, p.author_id AS id
  FROM (SELECT page_id, unnest(data) AS p FROM search_pages) WHERE p.author_id IS NOT NULL
)
SELECT u.page_id, u.id, u.name, u.username, u.created_at
FROM u JOIN a ON u.page_id = a.page_id AND u.id = a.id WHERE rn = 1
"""

DECODE_PAGE_JSON_SQL = """
SELECT page_id, meta.next_token AS next_token, meta.result_count AS result_count,
       CAST(coalesce(len(data), 0) AS INTEGER) AS n_posts
FROM search_pages
"""

SEARCH_FETCH_SUMMARY_SQL = """
SELECT request_id, any_value(query) AS query, any_value(extract_date) AS extract_date,
       count(*) AS pages, CAST(sum(coalesce(len(data), 0)) AS BIGINT) AS posts,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       arg_max(meta IS NULL OR meta.next_token IS NULL, page_no) AS complete,
       max(page_no) > 100 AS truncated
FROM search_pages GROUP BY request_id
"""

LATEST_BRONZE_LANDING_SQL = """
WITH req AS (
  SELECT query, extract_date, request_id, max(fetched_at) AS t,
         count(*) FILTER (WHERE page_no <= 100) AS pages,
         CAST(sum(coalesce(len(data), 0)) FILTER (WHERE page_no <= 100) AS BIGINT) AS posts
  FROM search_pages GROUP BY query, extract_date, request_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query, extract_date ORDER BY t DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY query, extract_date) AS requests
  FROM req
)
SELECT query, extract_date, request_id, requests, pages, coalesce(posts, 0) AS posts
FROM ranked WHERE rn = 1
"""

LOOKBACK_WINDOW_SQL = """
SELECT page_id,
       CAST(CAST(timezone('UTC', fetched_at) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
         AS window_start,
       fetched_at AS window_end
FROM search_pages
"""

SEARCH_REQUESTS_SQL = """
SELECT query, extract_date,
       strftime(extract_date, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS start_time,
       strftime(extract_date + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS end_time,
       'https://search.example/2/tweets/search/recent?query=' || replace(url_encode(query), '+', '%20')
         || '&tweet.fields=author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,lang,text'
         || '&expansions=author_id&user.fields=id,name,username,created_at'
         || '&start_time=' || strftime(extract_date, '%Y-%m-%dT%H:%M:%S') || '.00Z'
         || '&end_time=' || strftime(extract_date + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS url
FROM (SELECT DISTINCT query, extract_date FROM search_pages)
"""

# Kept pages only, for the lake round trips.
_LANDED_PAGES = """
WITH req AS (
  SELECT query, extract_date, request_id, max(fetched_at) AS t
  FROM search_pages GROUP BY query, extract_date, request_id
), win AS (
  SELECT request_id FROM req
  QUALIFY row_number() OVER (PARTITION BY query, extract_date ORDER BY t DESC, request_id DESC) = 1
), landed AS (
  SELECT * FROM search_pages
  WHERE page_no <= 100 AND request_id IN (SELECT request_id FROM win)
)
"""

SINK_BRONZE_PAGES_SQL = _LANDED_PAGES + """
SELECT query, extract_date, page_no, CAST(len(data) AS INTEGER) AS n_posts,
       CAST(len(includes.users) AS INTEGER) AS n_users,
       CASE WHEN data IS NULL THEN NULL
            ELSE CAST(coalesce(list_sum(list_transform(data, lambda x: coalesce(length(x.text), 0))), 0)
                      AS BIGINT) END AS text_chars,
       meta.next_token AS next_token, meta.result_count AS result_count
FROM landed
"""

SCAN_BRONZE_PAGES_SQL = _LANDED_PAGES + """
SELECT query, extract_date, count(*) AS pages,
       CAST(sum(coalesce(len(data), 0)) AS BIGINT) AS posts,
       CAST(sum(coalesce(len(includes.users), 0)) AS BIGINT) AS users
FROM landed GROUP BY query, extract_date
"""

JOB_BRONZE_TO_SILVER_SQL = _LANDED_PAGES + """
SELECT query, extract_date AS process_date, p.author_id, p.conversation_id, p.created_at, p.id,
       p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
       p.public_metrics.reply_count AS reply_count, p.public_metrics.retweet_count AS retweet_count,
       p.text
FROM (SELECT query, extract_date, unnest(data) AS p FROM landed)
"""

SILVER_USER_ROWS_SQL = _LANDED_PAGES + """
SELECT query, extract_date AS process_date, u.created_at, u.id, u.name, u.username
FROM (SELECT query, extract_date, unnest(includes.users) AS u FROM landed)
"""

SCAN_SILVER_HISTORY_SQL = _LANDED_PAGES + """
SELECT query, extract_date AS process_date, count(*) AS n_rows, count(DISTINCT p.id) AS n_ids,
       CAST(sum(CASE WHEN p.created_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_created
FROM (SELECT query, extract_date, unnest(data) AS p FROM landed)
GROUP BY query, extract_date
"""

SINK_SILVER_PARTITION_SQL = _LANDED_PAGES + """
SELECT query, extract_date AS process_date, count(*) AS n_rows
FROM (SELECT query, extract_date, unnest(data) AS p FROM landed)
WHERE NOT (query = (SELECT min(query) FROM search_pages) AND extract_date = DATE '2024-01-05')
GROUP BY query, extract_date
"""

# Gold rows per (snapshot, query, created_date) for the snapshots in table ``snaps(p)``.
_GOLD_OF_SNAPSHOTS = LANDED_POSTS + """
, snaps AS ({snaps})
SELECT s.p AS process_date, f.query, f.created_date, count(DISTINCT f.author_id) AS n_tweets,
       CAST(sum(f.like_count) AS BIGINT) AS n_likes, CAST(sum(f.quote_count) AS BIGINT) AS n_quote,
       CAST(sum(f.reply_count) AS BIGINT) AS n_reply, CAST(sum(f.retweet_count) AS BIGINT) AS n_retweet,
       strftime(f.created_date, '%a') AS weekday
FROM flat f JOIN snaps s ON f.extract_date <= s.p
GROUP BY s.p, f.query, f.created_date
"""

JOB_SILVER_TO_GOLD_SQL = LANDED_POSTS + """
SELECT query, created_date, count(DISTINCT author_id) AS n_tweets,
       CAST(sum(like_count) AS BIGINT) AS n_likes, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet,
       strftime(created_date, '%a') AS weekday, DATE '2024-03-31' AS process_date
FROM flat GROUP BY query, created_date
"""

SINK_GOLD_SNAPSHOT_SQL = _GOLD_OF_SNAPSHOTS.format(
    snaps="SELECT DATE '2024-02-01' AS p UNION ALL SELECT DATE '2024-03-31'")

JOB_SOCIAL_DAILY_SQL = _GOLD_OF_SNAPSHOTS.format(
    snaps="SELECT DISTINCT extract_date AS p FROM search_pages")

LATEST_GOLD_SNAPSHOT_SQL = LANDED_POSTS + """
SELECT query, (SELECT max(extract_date) FROM search_pages) AS process_date, created_date,
       count(DISTINCT author_id) AS n_tweets,
       CAST(sum(like_count) AS BIGINT) AS n_likes, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet,
       strftime(created_date, '%a') AS weekday
FROM flat GROUP BY query, created_date
"""

LIMIT_PAGES_SQL = """
WITH ends AS (
  SELECT request_id, min(page_no) FILTER (WHERE meta IS NULL OR meta.next_token IS NULL) AS last_page
  FROM search_pages GROUP BY request_id
), reach AS (
  SELECT p.request_id, p.page_no, p.page_id
  FROM search_pages p JOIN ends e USING (request_id)
  WHERE e.last_page IS NULL OR p.page_no <= e.last_page
)
SELECT request_id, page_no, page_id,
       page_no = 100 AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.request_id = reach.request_id
                                 AND r2.page_no = 101) AS truncated
FROM reach WHERE page_no <= 100
"""

PROJECT_REQUESTED_FIELDS_SQL = """
SELECT page_id, 'post' AS part, CAST(pos - 1 AS INTEGER) AS pos, p.author_id, p.conversation_id,
       p.created_at, p.id, p.in_reply_to_user_id, p.lang, p.public_metrics IS NOT NULL AS has_metrics,
       p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
       p.public_metrics.reply_count AS reply_count, p.public_metrics.retweet_count AS retweet_count,
       p.text, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS username
FROM (SELECT page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM search_pages)
UNION ALL
SELECT page_id, 'user', CAST(pos - 1 AS INTEGER), NULL, NULL, u.created_at, u.id, NULL, NULL,
       CAST(NULL AS BOOLEAN), NULL, NULL, NULL, NULL, NULL, u.name, u.username
FROM (SELECT page_id, unnest(includes.users) AS u, generate_subscripts(includes.users, 1) AS pos
      FROM search_pages)
"""

LATE_POST_REVISIONS_SQL = LANDED_POSTS + """
, snaps AS (SELECT DISTINCT extract_date AS p FROM search_pages),
g AS (
  SELECT s.p AS process_date, f.query, f.created_date, count(DISTINCT f.author_id) AS n_tweets,
         sum(f.like_count) AS n_likes, count(*) AS n_posts
  FROM flat f JOIN snaps s ON f.extract_date <= s.p
  GROUP BY s.p, f.query, f.created_date
), l AS (
  SELECT *, lag(process_date) OVER w AS pp, lag(n_tweets) OVER w AS pt,
         lag(n_likes) OVER w AS pl, lag(n_posts) OVER w AS pn
  FROM g WINDOW w AS (PARTITION BY query, created_date ORDER BY process_date)
)
SELECT query, created_date, process_date, pp AS previous_process_date,
       n_tweets - pt AS authors_added, CAST(coalesce(n_likes, 0) - coalesce(pl, 0) AS BIGINT) AS likes_added,
       n_posts - pn AS posts_added
FROM l WHERE pp IS NOT NULL AND n_posts <> pn
"""

AUTHOR_DAILY_ACTIVITY_SQL = LANDED_POSTS + """
SELECT query, created_date, author_id, count(*) AS posts,
       CAST(sum(like_count) AS BIGINT) AS n_likes, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet
FROM flat WHERE author_id IS NOT NULL
GROUP BY query, created_date, author_id
"""
