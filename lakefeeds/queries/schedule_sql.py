"""DuckDB SQL stating what the scheduling queries return."""

RUN_CALENDAR_SQL = """
WITH b AS (SELECT min(run_date) AS s, max(run_date) AS e FROM load_log),
days AS (
  SELECT CAST(d AS DATE) AS ds FROM b, range(b.s, b.e + INTERVAL 15 DAY, INTERVAL 1 DAY) r(d)
),
sched AS (
  SELECT 'daily' AS schedule, ds FROM days
  UNION ALL SELECT 'tue_sat', ds FROM days WHERE isodow(ds) BETWEEN 2 AND 6
  UNION ALL SELECT 'mondays', ds FROM days WHERE isodow(ds) = 1
),
nx AS (
  SELECT schedule, ds, lead(ds) OVER (PARTITION BY schedule ORDER BY ds) AS nxt FROM sched
)
SELECT schedule, ds, timezone('UTC', CAST(ds AS TIMESTAMP)) AS interval_start,
       timezone('UTC', CAST(nxt AS TIMESTAMP)) AS interval_end
FROM nx, b WHERE ds <= b.e
"""

BACKFILL_MISSING_SQL = """
WITH days AS (
  SELECT CASE WHEN s.asset_class = 'stock' THEN 'stocks' ELSE 'crypto' END AS feed,
         s.ticker AS target, CAST(d AS DATE) AS run_date
  FROM symbols s, range(DATE '2024-01-02', DATE '2024-04-01', INTERVAL 1 DAY) r(d)
  WHERE CAST(d AS DATE) > s.listed_from
    AND (s.asset_class <> 'stock' OR isodow(CAST(d AS DATE)) BETWEEN 2 AND 6)
), cities AS (
  SELECT city AS target FROM weather_days
  UNION SELECT target FROM load_log WHERE feed = 'weather'
), weeks AS (
  SELECT 'weather' AS feed, c.target, CAST(d AS DATE) AS run_date
  FROM cities c, range(DATE '2024-01-08', DATE '2024-03-26', INTERVAL 7 DAY) r(d)
), expected AS (SELECT * FROM days UNION ALL SELECT * FROM weeks)
SELECT e.feed, e.target, e.run_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.status = 'success' AND l.feed = e.feed
                  AND l.target = e.target AND l.run_date = e.run_date)
"""

LAKE_PATHS_SQL = """
WITH s AS (
  SELECT DISTINCT feed, target, run_date,
         regexp_replace(lower(target), '[^\\p{L}\\p{Nd}]', '', 'g') AS slug,
         strftime(run_date, '%Y-%m-%d') AS d, strftime(run_date, '%Y%m%d') AS n
  FROM load_log WHERE status = 'success'
)
SELECT feed, target, run_date,
       CASE feed WHEN 'search' THEN 'bronze/search_' || slug || '/extract_date=' || d || '/' || slug || '_' || n || '.json'
                 WHEN 'stocks' THEN 'stocks/' || target || '/' || target || '_' || n || '.csv'
                 WHEN 'crypto' THEN 'crypto/' || target || '/' || target || '_' || n || '.csv'
                 WHEN 'weather' THEN 'weather/' || slug || '/week=' || d || '/raw_data.csv' END AS path
FROM s
"""

FORMAT_RUN_KEYS_SQL = """
SELECT ds, strftime(ds, '%Y-%m-%d') AS ds_text, strftime(ds, '%Y%m%d') AS ds_nodash,
       strftime(ds, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS start_api,
       strftime(ds + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%S') || '.00Z' AS end_api
FROM (SELECT DISTINCT run_date AS ds FROM load_log)
"""

LOAD_ATTEMPT_SUMMARY_SQL = """
SELECT feed, target, count(*) AS attempts, count(DISTINCT run_date) AS run_dates,
       count(DISTINCT run_date) FILTER (WHERE status = 'success') AS completed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
       min(run_date) AS first_run, max(run_date) AS last_run,
       avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE status = 'success') / 1e6
         AS mean_success_seconds
FROM load_log GROUP BY feed, target
"""
