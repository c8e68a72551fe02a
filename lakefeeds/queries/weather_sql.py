"""DuckDB SQL stating what the weather queries return."""

# Newest fetch of each (city, week), inside its eight days, repeats once, indexed.
WEEKLY_ROWS = """
WITH f AS (
  SELECT city, week, fetch_id, max(fetched_at) AS t FROM weather_days GROUP BY ALL
), chosen AS (
  SELECT city, week, fetch_id, count(*) OVER (PARTITION BY city, week) AS fetches FROM f
  QUALIFY row_number() OVER (PARTITION BY city, week ORDER BY t DESC, fetch_id DESC) = 1
), kept AS (
  SELECT DISTINCT ON (w.city, w.week, w.fetch_id, w.datetime) w.*
  FROM weather_days w JOIN chosen c USING (city, week, fetch_id)
  WHERE w.datetime BETWEEN w.week AND w.week + INTERVAL 7 DAY
), weekly AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city, week ORDER BY datetime) - 1 AS INTEGER) AS idx
  FROM kept
)
"""

PROJECT_TEMPERATURES_SQL = WEEKLY_ROWS + """
SELECT city, week, idx, datetime, tempmin, temp, tempmax FROM weekly
"""

PROJECT_CONDITIONS_SQL = WEEKLY_ROWS + """
SELECT city, week, idx, datetime, description, icon FROM weekly
"""

JOB_WEATHER_WEEKLY_SQL = WEEKLY_ROWS + """
SELECT city, week, idx, name, datetime, tempmax, tempmin, temp, feelslikemax, feelslikemin,
       feelslike, dew, humidity, precip, precipprob, precipcover, preciptype, snow, snowdepth,
       windgust, windspeed, winddir, sealevelpressure, cloudcover, visibility, solarradiation,
       solarenergy, uvindex, severerisk, sunrise, sunset, moonphase, conditions, description,
       icon, stations
FROM weekly
"""

LATEST_WEATHER_FETCH_SQL = WEEKLY_ROWS + """
SELECT c.city, c.week, c.fetch_id, c.fetches, count(DISTINCT k.datetime) AS days
FROM chosen c LEFT JOIN kept k USING (city, week, fetch_id)
GROUP BY c.city, c.week, c.fetch_id, c.fetches
"""

WEATHER_TIMELINE_SQL = """
SELECT city, datetime, fetch_id, name, tempmin, temp, tempmax, precip, preciptype, conditions
FROM weather_days
WHERE datetime BETWEEN DATE '2024-02-05' AND DATE '2024-02-12'
QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

WEATHER_REQUESTS_SQL = """
SELECT city, CAST(w AS DATE) AS week, CAST(w + INTERVAL 7 DAY AS DATE) AS end_day,
       'https://weather.example/timeline/' || url_encode(city) || '/' || strftime(w, '%Y-%m-%d')
         || '/' || strftime(w + INTERVAL 7 DAY, '%Y-%m-%d')
         || '?unitGroup=metric&include=days&contentType=csv' AS url
FROM (SELECT DISTINCT city FROM weather_days),
     range(DATE '2024-01-08', DATE '2024-03-26', INTERVAL 7 DAY) r(w)
"""

SINK_WEATHER_TABLES_SQL = WEEKLY_ROWS + """
SELECT city, week, t.name AS "table", count(*) AS n_rows, max(idx) AS max_idx
FROM weekly, (SELECT 'raw' AS name UNION ALL SELECT 'temperatures' UNION ALL SELECT 'conditions') t
GROUP BY city, week, t.name
"""

SCAN_WEATHER_CSV_SQL = WEEKLY_ROWS + """
SELECT city, week, idx, datetime, nullif(preciptype, '') AS preciptype,
       nullif(conditions, '') AS conditions, nullif(stations, '') AS stations,
       nullif(description, '') AS description, uvindex, sunrise, sunset
FROM weekly
"""

WEATHER_OVERLAP_DRIFT_SQL = WEEKLY_ROWS + """
SELECT e.city, e.datetime, e.week AS earlier_week, l.week AS later_week,
       l.tempmax - e.tempmax AS tempmax_change, l.tempmin - e.tempmin AS tempmin_change,
       l.temp - e.temp AS temp_change, l.precip - e.precip AS precip_change
FROM weekly e JOIN weekly l
  ON e.city = l.city AND e.datetime = l.datetime AND l.datetime = l.week
 AND e.week = l.week - INTERVAL 7 DAY
"""

WEATHER_WEEKLY_SUMMARY_SQL = WEEKLY_ROWS + """
SELECT city, week, count(*) AS days, min(tempmin) AS tempmin_low, max(tempmax) AS tempmax_high,
       avg(temp) AS temp_mean, sum(precip) AS precip_total,
       count(*) FILTER (WHERE precip > 0) AS wet_days
FROM weekly GROUP BY city, week
"""

WEATHER_SPELLS_SQL = """
WITH newest AS (
  SELECT city, datetime, precip FROM weather_days
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at DESC, fetch_id DESC) = 1
), known AS (
  SELECT *, CASE WHEN precip > 0 THEN 'wet' ELSE 'dry' END AS kind FROM newest WHERE precip >= 0
), runs AS (
  SELECT *, datetime - CAST(row_number() OVER (PARTITION BY city, kind ORDER BY datetime) AS INTEGER)
         AS run
  FROM known
)
SELECT city, min(datetime) AS start_date, max(datetime) AS end_date, kind, count(*) AS days,
       sum(precip) AS precip
FROM runs GROUP BY city, kind, run
"""
