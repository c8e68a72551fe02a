"""DuckDB SQL that states what the queries of :mod:`lakefeeds.queries.discussion` return."""

INSTANT = r"""CASE WHEN regexp_matches({0},
    '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})$')
  THEN TRY_CAST({0} AS TIMESTAMPTZ) END"""

LATEST_POSTS = """
WITH latest AS (
  SELECT p.id AS id, p.author_id AS author_id, p.conversation_id AS conversation_id,
         p.created_at AS created_at, p.in_reply_to_user_id AS in_reply_to_user_id, p.text AS text
  FROM (SELECT fetched_at, page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos
        FROM topic_pages)
  WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id
                             ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)"""

CONVERSATION_SUMMARY_SQL = LATEST_POSTS + f"""
SELECT conversation_id, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       min({INSTANT.format('created_at')}) AS first_post,
       max({INSTANT.format('created_at')}) AS last_post,
       max(CASE WHEN id = conversation_id THEN author_id END) AS starter_id,
       count(in_reply_to_user_id) AS n_replies
FROM latest WHERE conversation_id IS NOT NULL GROUP BY conversation_id
"""

TRENDING_TERMS_SQL = LATEST_POSTS + r""", terms AS (
  SELECT CAST(TRY_STRPTIME(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) AS created_date,
         author_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'))) AS term
  FROM latest
), used AS (
  SELECT created_date, term, count(DISTINCT author_id) AS authors FROM terms
  WHERE created_date IS NOT NULL AND author_id IS NOT NULL GROUP BY ALL
), scored AS (
  SELECT u.*, CAST(coalesce((SELECT sum(e.authors) FROM used e WHERE e.term = u.term
           AND e.created_date BETWEEN u.created_date - 7 AND u.created_date - 1), 0) AS BIGINT)
         AS before
  FROM used u
)
SELECT created_date, row_number() OVER (PARTITION BY created_date ORDER BY 7 * authors / (before + 7)
         DESC, authors DESC, term) AS place, term, authors, before, 7 * authors / (before + 7) AS score
FROM scored QUALIFY place <= 10
"""

AUTHOR_HISTORY_SQL = """
WITH seen AS (
  SELECT u.id AS id, u.name AS name, u.username AS username, fetched_at
  FROM (SELECT fetched_at, page_id, unnest(includes.users) AS u,
               generate_subscripts(includes.users, 1) AS pos FROM topic_pages)
  WHERE u.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u.id, fetched_at ORDER BY page_id DESC, pos DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
            OR username IS DISTINCT FROM lag(username) OVER w AS opens
  FROM seen WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, row_number() OVER w AS version, name, username, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM marked WHERE opens WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""

VALIDATE_POSTS_SQL = f"""
WITH requests AS (
  SELECT query, extract_date, request_id FROM search_pages
  GROUP BY query, extract_date, request_id
  QUALIFY row_number() OVER (PARTITION BY query, extract_date
                             ORDER BY max(fetched_at) DESC, request_id DESC) = 1
), posts AS (
  SELECT page_id, query, extract_date, includes, unnest(data) AS p,
         generate_subscripts(data, 1) - 1 AS pos
  FROM search_pages SEMI JOIN requests USING (query, extract_date, request_id)
  WHERE page_no <= 100
), timed AS (SELECT *, {INSTANT.format('p.created_at')} AS created FROM posts)
SELECT page_id, pos, query, extract_date, p.id AS id, list_filter([
    CASE WHEN created IS NULL THEN 'date' END,
    CASE WHEN created < CAST(extract_date AS TIMESTAMPTZ)
           OR created >= CAST(extract_date + 1 AS TIMESTAMPTZ) THEN 'window' END,
    CASE WHEN p.author_id IS NULL THEN 'author' END,
    CASE WHEN p.author_id IS NOT NULL AND NOT coalesce(list_contains(
           list_transform(includes.users, lambda u: u.id), p.author_id), false) THEN 'user' END,
    CASE WHEN p.public_metrics.like_count IS NULL OR p.public_metrics.quote_count IS NULL
           OR p.public_metrics.reply_count IS NULL OR p.public_metrics.retweet_count IS NULL
         THEN 'metrics' END,
    CASE WHEN trim(coalesce(p.text, ''), ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'text' END
  ], lambda r: r IS NOT NULL) AS reasons
FROM timed WHERE len(reasons) > 0
"""

MENTION_PRICE_MOVES_SQL = LATEST_POSTS + rf""", mentions AS (
  SELECT DISTINCT id, ticker, {INSTANT.format('created_at')} AS "at"
  FROM (SELECT id, created_at, unnest(regexp_extract_all(text, '\$([\p{{L}}\p{{Nd}}_]+)', 1)) AS name
        FROM latest) JOIN symbols ON lower(ticker) = lower(name)
  WHERE {INSTANT.format('created_at')} IS NOT NULL
), prints AS (
  SELECT ticker, ts, arg_max(price, seq) AS price FROM price_ticks
  WHERE price IS NOT NULL GROUP BY ticker, ts
), moments AS (SELECT *, "at" + INTERVAL 1 HOUR AS later FROM mentions)
SELECT m.id, m.ticker, m."at" AS created_at, b.price AS price_before, a.price AS price_after,
       CASE WHEN b.price <> 0 THEN a.price / b.price - 1 END AS move
FROM moments m ASOF LEFT JOIN prints b ON m.ticker = b.ticker AND m."at" >= b.ts
     ASOF LEFT JOIN prints a ON m.ticker = a.ticker AND m.later >= a.ts
"""

COPIED_POSTS_SQL = LATEST_POSTS + rf""", posts AS (
  SELECT id, {INSTANT.format('created_at')} AS created,
         list_distinct(list_transform(regexp_extract_all(text, '[\p{{L}}\p{{Nd}}_]+'),
                                      lambda w: lower(w))) AS words
  FROM latest
), pairs AS (
  SELECT a.id, b.id AS original_id, b.created, len(list_intersect(a.words, b.words)) AS shared,
         len(a.words) + len(b.words) - shared AS either
  FROM posts a JOIN posts b ON (b.created, b.id) < (a.created, a.id)
  WHERE len(a.words) > 0 AND len(b.words) > 0 AND a.created IS NOT NULL AND b.created IS NOT NULL
)
SELECT id, original_id, shared / either AS similarity FROM pairs WHERE 5 * shared >= 4 * either
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created, original_id) = 1
"""

CURRENT_POSTS_SQL = """
WITH seen AS (
  SELECT fetched_at, page_id, query, unnest(data) AS p, generate_subscripts(data, 1) AS pos
  FROM topic_pages
), latest AS (
  SELECT p.id AS id, arg_max(struct_pack(p := p), (fetched_at, page_id, pos)).p AS p,
         min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings,
         list_sort(list(DISTINCT query)) AS queries
  FROM seen WHERE p.id IS NOT NULL GROUP BY p.id
)
SELECT id, p.author_id AS author_id, p.created_at AS created_at, p.text AS text,
       p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
       p.public_metrics.reply_count AS reply_count, p.public_metrics.retweet_count AS retweet_count,
       first_seen, last_seen, sightings, queries
FROM latest
"""

LANDED_TOPICS = """
WITH requests AS (
  SELECT query, extract_date, request_id FROM topic_pages
  GROUP BY query, extract_date, request_id
  QUALIFY row_number() OVER (PARTITION BY query, extract_date
                             ORDER BY max(fetched_at) DESC, request_id DESC) = 1
), landed AS (
  SELECT * FROM topic_pages SEMI JOIN requests USING (query, extract_date, request_id)
  WHERE page_no <= 100
), posts AS (
  SELECT query, extract_date, fetched_at, page_id, unnest(data) AS p,
         generate_subscripts(data, 1) AS pos FROM landed
)"""

CREATED_DATE = "CAST(TRY_STRPTIME(substr(p.created_at, 1, 10), '%Y-%m-%d') AS DATE)"

SHARE_OF_VOICE_SQL = LANDED_TOPICS + f""", latest AS (
  SELECT p.id AS id, p.author_id AS author_id, p.public_metrics.like_count AS likes,
         {CREATED_DATE} AS created_date
  FROM posts WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), found AS (
  SELECT DISTINCT p.id AS id, query FROM posts WHERE p.id IS NOT NULL
), alone AS (
  SELECT id FROM found GROUP BY id HAVING count(*) = 1
), days AS (
  SELECT created_date, count(*) AS day_posts FROM latest GROUP BY created_date
), ends AS (
  SELECT query, max(extract_date) AS as_of FROM landed GROUP BY query
)
SELECT l.created_date, f.query, e.as_of, count(*) AS n_posts, count(a.id) AS n_only,
       count(DISTINCT author_id) AS n_authors, CAST(sum(likes) AS BIGINT) AS n_likes, day_posts,
       n_posts / day_posts AS share
FROM found f JOIN latest l USING (id) JOIN ends e USING (query) LEFT JOIN alone a ON a.id = f.id
     JOIN days d ON d.created_date IS NOT DISTINCT FROM l.created_date
GROUP BY l.created_date, f.query, e.as_of, day_posts
"""

DAILY_SILVER_RUN_SQL = LANDED_TOPICS + """
SELECT query, extract_date AS process_date, p.author_id AS author_id,
       p.conversation_id AS conversation_id, p.created_at AS created_at, p.id AS id,
       p.public_metrics.like_count AS like_count, p.public_metrics.quote_count AS quote_count,
       p.public_metrics.reply_count AS reply_count, p.public_metrics.retweet_count AS retweet_count,
       p.text AS text
FROM posts WHERE (query, extract_date) IN (SELECT (query, max(extract_date)) FROM landed GROUP BY query)
"""

ENGAGEMENT_LEVELS_SQL = f"""
WITH seen AS (
  SELECT fetched_at, page_id, query, unnest(data) AS p, generate_subscripts(data, 1) AS pos
  FROM topic_pages
), latest AS (
  SELECT p.id AS id, p.author_id AS author_id, p.lang AS lang, p.public_metrics AS m,
         strftime({CREATED_DATE}, '%a') AS weekday
  FROM seen WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), rows AS (
  SELECT l.*, query FROM latest l JOIN (SELECT DISTINCT p.id AS id, query FROM seen) USING (id)
  UNION ALL SELECT *, NULL FROM latest
)
SELECT concat_ws(',', CASE WHEN query IS NOT NULL THEN 'query' END,
                 CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                 CASE WHEN grouping(lang) = 0 THEN 'lang' END) AS level,
       query, weekday, lang, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       CAST(sum(m.like_count) AS BIGINT) AS n_likes, CAST(sum(m.quote_count) AS BIGINT) AS n_quote,
       CAST(sum(m.reply_count) AS BIGINT) AS n_reply, CAST(sum(m.retweet_count) AS BIGINT) AS n_retweet
FROM rows GROUP BY GROUPING SETS ((query), (query, weekday), (query, lang), (query, weekday, lang))
"""

AUTHOR_RETENTION_SQL = f"""
WITH posts AS (
  SELECT DISTINCT p.author_id AS author_id, CAST(date_trunc('week', {CREATED_DATE}) AS DATE) AS week
  FROM (SELECT unnest(data) AS p FROM topic_pages) WHERE p.author_id IS NOT NULL AND week IS NOT NULL
), firsts AS (
  SELECT author_id, min(week) AS first_week FROM posts GROUP BY author_id
), sizes AS (
  SELECT first_week, count(*) AS n_authors FROM firsts GROUP BY first_week
), weeks AS (
  SELECT first_week, n_authors, CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP),
           (SELECT CAST(max(week) AS TIMESTAMP) FROM posts), INTERVAL 7 DAY)) AS DATE) AS week
  FROM sizes
)
SELECT w.first_week, w.week, n_authors, count(p.author_id) AS n_active, n_active / n_authors AS share
FROM weeks w LEFT JOIN (posts JOIN firsts USING (author_id)) p
  ON p.first_week = w.first_week AND p.week = w.week
GROUP BY w.first_week, w.week, n_authors
"""

SEARCH_OVERLAP_SQL = LANDED_TOPICS + f""", latest AS (
  SELECT p.id AS id, p.author_id AS author_id, {CREATED_DATE} AS created_date
  FROM posts WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), found AS (
  SELECT DISTINCT l.*, query FROM posts JOIN latest l ON l.id = p.id
), shared AS (
  SELECT a.created_date, a.query AS query_a, b.query AS query_b, a.id, NULL AS author_id
  FROM found a JOIN found b ON a.id = b.id AND a.query < b.query
  UNION ALL
  SELECT a.created_date, a.query, b.query, NULL, a.author_id
  FROM found a JOIN found b ON a.author_id = b.author_id AND a.query < b.query
    AND a.created_date IS NOT DISTINCT FROM b.created_date
)
SELECT created_date, query_a, query_b, count(DISTINCT id) AS shared_posts,
       count(DISTINCT author_id) AS shared_authors
FROM shared GROUP BY created_date, query_a, query_b
"""

STANDOUT_POSTS_SQL = f"""
WITH latest AS (
  SELECT p.id AS id, p.author_id AS author_id, p.public_metrics.like_count AS like_count,
         {INSTANT.format('p.created_at')} AS created, fetched_at
  FROM (SELECT fetched_at, page_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM topic_pages)
  WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), aged AS (
  SELECT *, least(24, CAST(floor((epoch_us(fetched_at) - epoch_us(created)) / 3600000000) AS BIGINT)) AS age
  FROM latest WHERE created <= fetched_at AND like_count IS NOT NULL
), rated AS (
  SELECT CAST(created AS DATE) AS created_date, id, author_id, like_count, age,
         avg(like_count) OVER (PARTITION BY age) AS usual_likes, like_count / usual_likes AS lift
  FROM aged
)
SELECT created_date, row_number() OVER (PARTITION BY created_date
         ORDER BY lift DESC, like_count DESC, id) AS place, id, author_id, like_count, age, usual_likes, lift
FROM rated WHERE like_count > 0 QUALIFY place <= 10
"""

# Authors whose id ends in 7 asked to be forgotten.
FORGET_AUTHORS_SQL = """
SELECT page_id, query, extract_date,
       coalesce(len(list_filter(data, lambda p: p.author_id LIKE '%7')), 0) AS posts_removed,
       coalesce(len(list_filter(includes.users, lambda u: u.id LIKE '%7')), 0) AS users_removed,
       coalesce(len(list_filter(data, lambda p: p.in_reply_to_user_id LIKE '%7'
                                AND NOT coalesce(p.author_id LIKE '%7', false))), 0) AS replies_blanked
FROM topic_pages WHERE posts_removed + users_removed + replies_blanked > 0
"""
