"""DuckDB SQL stating what the market queries return, over the feed tables
registered as views under their own names. Tests compare each query with it.
"""

# Ticks of known symbols, non-null price, one row per seq, with local time.
_TICKS = """
WITH t AS (
  SELECT DISTINCT ON (p.seq) p.ticker, p.ts, p.seq, p.price, p.size, s.asset_class, s.exchange_zone
  FROM price_ticks p JOIN symbols s ON p.ticker = s.ticker
  WHERE p.price IS NOT NULL
), lt AS (
  SELECT *, timezone(exchange_zone, ts) AS local_ts,
         hour(timezone(exchange_zone, ts)) * 60 + minute(timezone(exchange_zone, ts)) AS mi
  FROM t
), bars AS (
  SELECT *, CASE WHEN asset_class = 'stock' THEN
              timezone(exchange_zone, CAST(CAST(local_ts AS DATE) AS TIMESTAMP)
                + to_minutes(CAST(CASE WHEN mi < 570 THEN 240 WHEN mi < 960 THEN 570 ELSE 960 END
                  + 60 * floor((mi - CASE WHEN mi < 570 THEN 240 WHEN mi < 960 THEN 570 ELSE 960 END) / 60)
                  AS BIGINT)))
            ELSE date_trunc('hour', ts) END AS bar_start
  FROM lt WHERE asset_class <> 'stock' OR (mi >= 240 AND mi < 1140)
)
"""

_BAR_AGG = """
SELECT ticker, bar_start,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       0.0::DOUBLE AS dividends, 0.0::DOUBLE AS stock_splits
FROM bars WHERE asset_class = '{cls}' GROUP BY ticker, bar_start
"""

HOURLY_BARS_SQL = _TICKS + _BAR_AGG.format(cls="stock")

CRYPTO_HOURLY_BARS_SQL = _TICKS + _BAR_AGG.format(cls="crypto")

FILTER_TRADING_SESSION_SQL = _TICKS + """
SELECT seq, ticker, ts, price,
       CASE WHEN mi < 570 THEN 'pre' WHEN mi < 960 THEN 'regular' ELSE 'post' END AS session
FROM lt WHERE asset_class = 'stock' AND mi >= 240 AND mi < 1140
"""

FILTER_SYMBOL_RANGE_SQL = """
SELECT DISTINCT ON (p.seq) p.seq, p.ticker, p.ts,
       CAST(timezone(s.exchange_zone, p.ts) AS DATE) AS local_date, p.price
FROM price_ticks p JOIN symbols s ON p.ticker = s.ticker
WHERE p.ticker = 'QMAXA'
  AND CAST(timezone(s.exchange_zone, p.ts) AS DATE) >= DATE '2024-03-08'
  AND CAST(timezone(s.exchange_zone, p.ts) AS DATE) < DATE '2024-03-13'
"""

# Newest fetch of each (ticker, run_date), identical rows once.
LATEST_BARS = """
WITH fetches AS (
  SELECT ticker, run_date, fetch_id, max(fetched_at) AS t FROM bar_feed GROUP BY ALL
), chosen AS (
  SELECT ticker, run_date, fetch_id, count(*) OVER (PARTITION BY ticker, run_date) AS fetches
  FROM fetches QUALIFY row_number() OVER (PARTITION BY ticker, run_date
                                          ORDER BY t DESC, fetch_id DESC) = 1
), latest AS (
  SELECT DISTINCT ON (b.ticker, b.run_date, b.fetch_id, b.bar_time) b.*
  FROM bar_feed b JOIN chosen c USING (ticker, run_date, fetch_id)
)
"""

LATEST_BAR_FETCH_SQL = LATEST_BARS + """
SELECT c.ticker, c.run_date, c.fetch_id, c.fetches, count(DISTINCT l.bar_time) AS bars
FROM chosen c LEFT JOIN latest l USING (ticker, run_date, fetch_id)
GROUP BY c.ticker, c.run_date, c.fetch_id, c.fetches
"""

_RUN_DAYS = """
WITH days AS (
  SELECT s.ticker, s.asset_class, CAST(d AS DATE) AS ds
  FROM symbols s, range(DATE '2024-01-02', DATE '2024-04-01', INTERVAL 1 DAY) r(d)
  WHERE CAST(d AS DATE) > s.listed_from
    AND (s.asset_class <> 'stock' OR isodow(CAST(d AS DATE)) BETWEEN 2 AND 6)
)
"""

FAN_OUT_SYMBOLS_SQL = _RUN_DAYS + """
SELECT ticker, asset_class, ds, strftime(ds, '%Y%m%d') AS ds_nodash,
       CAST(ds - INTERVAL 1 DAY AS DATE) AS start_date, ds AS end_date
FROM days
"""

BAR_FEED_GAPS_SQL = _RUN_DAYS + """
SELECT d.ticker, d.ds AS run_date, CAST(d.ds - INTERVAL 1 DAY AS DATE) AS data_day
FROM days d JOIN symbols s ON d.ticker = s.ticker
WHERE (d.asset_class <> 'stock' OR (
        isodow(CAST(d.ds - INTERVAL 1 DAY AS DATE)) <= 5
        AND NOT EXISTS (SELECT 1 FROM market_holidays h
                        WHERE h.exchange_zone = s.exchange_zone
                          AND h.day = CAST(d.ds - INTERVAL 1 DAY AS DATE))))
  AND NOT EXISTS (SELECT 1 FROM bar_feed b WHERE b.ticker = d.ticker AND b.run_date = d.ds)
"""

_LATEST_FOR_CLASS = LATEST_BARS + """
SELECT l.ticker, l.run_date, l.bar_time, l.open, l.high, l.low, l.close, l.volume,
       l.dividends, l.stock_splits
FROM latest l JOIN symbols s ON l.ticker = s.ticker
WHERE s.asset_class = '{cls}' AND l.run_date > s.listed_from {extra}
"""

JOB_STOCKS_DAILY_SQL = _LATEST_FOR_CLASS.format(
    cls="stock", extra="AND isodow(l.run_date) BETWEEN 2 AND 6")

JOB_CRYPTO_DAILY_SQL = _LATEST_FOR_CLASS.format(cls="crypto", extra="")

SINK_BARS_DAILY_SQL = LATEST_BARS + """
SELECT ticker, run_date, bar_time, open, high, low, close, volume, dividends, stock_splits
FROM latest
"""

JOB_BARS_RANGE_EXPORT_SQL = LATEST_BARS + """
, ranged AS (
  SELECT *, CAST(strptime(substr(bar_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
              - to_minutes(CAST((CASE WHEN substr(bar_time, 20, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(bar_time, 21, 2) AS INT) * 60 + CAST(substr(bar_time, 24, 2) AS INT))
                  AS BIGINT)) AS bar_utc
  FROM latest
  WHERE CAST(substr(bar_time, 1, 10) AS DATE) >= DATE '2024-02-05'
    AND CAST(substr(bar_time, 1, 10) AS DATE) < DATE '2024-02-10'
)
SELECT ticker, timezone('UTC', bar_utc) AS bar_start, open, high, low, close, volume,
       dividends, stock_splits
FROM ranged
QUALIFY row_number() OVER (PARTITION BY ticker, bar_utc ORDER BY run_date DESC, fetch_id DESC) = 1
"""

JOB_TICKS_TO_BARS_SQL = _TICKS + """
, agg AS (
  SELECT ticker, exchange_zone, bar_start,
         first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
  FROM bars GROUP BY ticker, exchange_zone, bar_start
), fmt AS (
  SELECT *, timezone(exchange_zone, bar_start) AS lbar,
         CAST(date_diff('minute', timezone('UTC', bar_start), timezone(exchange_zone, bar_start))
              AS INT) AS off
  FROM agg
)
SELECT ticker, CAST(lbar AS DATE) AS bar_date,
       strftime(lbar, '%Y-%m-%d %H:%M:%S') || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0') AS bar_time,
       open, high, low, close, volume, 0.0::DOUBLE AS dividends, 0.0::DOUBLE AS stock_splits
FROM fmt
"""

BAR_RECONCILIATION_SQL = _TICKS + """
, built AS (
  SELECT ticker, bar_start,
         first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
  FROM bars GROUP BY ticker, bar_start
), fetches AS (
  SELECT ticker, run_date, fetch_id, max(fetched_at) AS t FROM bar_feed GROUP BY ALL
), chosen AS (
  SELECT ticker, run_date, fetch_id FROM fetches
  QUALIFY row_number() OVER (PARTITION BY ticker, run_date ORDER BY t DESC, fetch_id DESC) = 1
), latest AS (
  SELECT DISTINCT ON (b.ticker, b.run_date, b.fetch_id, b.bar_time) b.*,
         timezone('UTC', CAST(strptime(substr(b.bar_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           - to_minutes(CAST((CASE WHEN substr(b.bar_time, 20, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(b.bar_time, 21, 2) AS INT) * 60 + CAST(substr(b.bar_time, 24, 2) AS INT))
               AS BIGINT))) AS bar_start
  FROM bar_feed b JOIN chosen c USING (ticker, run_date, fetch_id)
), provider AS (
  SELECT ticker, bar_start, open, high, low, close, volume FROM latest
  QUALIFY row_number() OVER (PARTITION BY ticker, bar_start ORDER BY run_date DESC, fetch_id DESC) = 1
)
SELECT coalesce(p.ticker, t.ticker) AS ticker, coalesce(p.bar_start, t.bar_start) AS bar_start,
       p.ticker IS NOT NULL AS in_feed, t.ticker IS NOT NULL AS in_ticks,
       p.open - t.open AS open_diff, p.high - t.high AS high_diff, p.low - t.low AS low_diff,
       p.close - t.close AS close_diff, p.volume - t.volume AS volume_diff
FROM provider p FULL OUTER JOIN built t ON p.ticker = t.ticker AND p.bar_start = t.bar_start
"""

SESSION_VOLUME_SQL = _TICKS + """
SELECT ticker, CAST(local_ts AS DATE) AS local_date,
       CASE WHEN mi < 570 THEN 'pre' WHEN mi < 960 THEN 'regular' ELSE 'post' END AS session,
       count(*) AS prints, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       sum(price * size) / sum(size) AS vwap
FROM lt WHERE asset_class = 'stock' AND mi >= 240 AND mi < 1140
GROUP BY ALL
"""

MARKET_SUMMARY_SQL = LATEST_BARS + """, bars AS (
  SELECT l.*, s.asset_class, CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date,
         CAST(bar_time AS TIMESTAMPTZ) AS bar_start
  FROM latest l JOIN symbols s USING (ticker)
  QUALIFY row_number() OVER (PARTITION BY ticker, CAST(bar_time AS TIMESTAMPTZ)
                             ORDER BY run_date DESC, fetch_id DESC) = 1
), daily AS (
  SELECT ticker, trade_date, asset_class, arg_min(open, bar_start) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, bar_start) AS close,
         CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume
  FROM bars
  WHERE open + high + low + close IS NOT NULL
    AND (asset_class <> 'stock' OR substr(bar_time, 12, 5) BETWEEN '09:30' AND '15:59')
  GROUP BY ticker, trade_date, asset_class
), changed AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS change
  FROM daily
), recent AS (
  SELECT c.ticker, c.trade_date, (SELECT CASE WHEN count(*) = 20 THEN stddev_samp(change) END FROM (
           SELECT e.change FROM changed e WHERE e.ticker = c.ticker AND e.change IS NOT NULL
             AND e.trade_date <= c.trade_date ORDER BY e.trade_date DESC LIMIT 20)) AS volatility
  FROM changed c
)
SELECT ticker, trade_date, asset_class, open, high, low, close, volume, change, volatility,
       CASE WHEN change IS NOT NULL THEN rank() OVER (PARTITION BY asset_class, trade_date
         ORDER BY change DESC NULLS LAST) END AS mover_rank
FROM changed JOIN recent USING (ticker, trade_date)
"""

MARKET_CATCHUP_SQL = _RUN_DAYS + f""", loaded AS (
  SELECT feed, target, run_date FROM load_log WHERE status = 'success'
), requests AS (
  SELECT ticker, ds AS run_date, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS request_no
  FROM days WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.target = ticker AND l.run_date = ds
    AND l.feed = CASE WHEN asset_class = 'stock' THEN 'stocks' ELSE 'crypto' END)
), built AS ({JOB_TICKS_TO_BARS_SQL})
SELECT r.ticker, r.run_date, r.request_no, 10 * (r.request_no - 1) AS offset_s,
       count(b.ticker) AS bars, CAST(coalesce(sum(b.volume), 0) AS BIGINT) AS volume
FROM requests r LEFT JOIN built b ON b.ticker = r.ticker AND b.bar_date = r.run_date - 1
GROUP BY ALL
"""

BAD_PRINTS_SQL = """
WITH prints AS (
  SELECT DISTINCT ON (seq) seq, ticker, ts, price FROM price_ticks WHERE price IS NOT NULL
), compared AS (
  SELECT *, list_concat(
           coalesce(list(price) OVER (PARTITION BY ticker ORDER BY ts, seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []),
           coalesce(list(price) OVER (PARTITION BY ticker ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING), []))
         AS near
  FROM prints
)
SELECT seq, ticker, ts, price, list_aggregate(near, 'median') AS usual_price, price / usual_price - 1 AS deviation
FROM compared WHERE usual_price <> 0 AND abs(price / usual_price - 1) > 0.2
"""

_CURRENT_BARS = LATEST_BARS + """, bars AS (
  SELECT l.*, s.asset_class, CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date,
         CAST(bar_time AS TIMESTAMPTZ) AS bar_start
  FROM latest l JOIN symbols s USING (ticker)
  QUALIFY row_number() OVER (PARTITION BY ticker, CAST(bar_time AS TIMESTAMPTZ)
                             ORDER BY run_date DESC, fetch_id DESC) = 1
)"""

ADJUSTED_PRICES_SQL = _CURRENT_BARS + """, days AS (
  SELECT ticker, trade_date, product(coalesce(nullif(stock_splits, 0), 1)) AS split,
         sum(coalesce(dividends, 0)) AS dividend,
         arg_max(close, bar_start) FILTER (WHERE close IS NOT NULL) AS last
  FROM bars GROUP BY ticker, trade_date
), steps AS (
  SELECT d.ticker, d.trade_date, d.split, d.dividend, nullif((SELECT arg_max(e.last, e.trade_date) FROM days e
           WHERE e.ticker = d.ticker AND e.trade_date < d.trade_date AND e.last IS NOT NULL), 0) AS prior
  FROM days d
), factors AS (
  SELECT s.ticker, s.trade_date, coalesce((
           SELECT product(coalesce(1 - l.dividend / l.prior, 1) / l.split) FROM steps l
           WHERE l.ticker = s.ticker AND l.trade_date > s.trade_date), 1) AS factor
  FROM steps s
)
SELECT ticker, bar_time, trade_date, factor, open * factor AS open, high * factor AS high,
       low * factor AS low, close * factor AS close
FROM bars JOIN factors USING (ticker, trade_date)
"""

SYMBOL_CORRELATIONS_SQL = _CURRENT_BARS + """, closes AS (
  SELECT ticker, trade_date, arg_max(close, bar_start) AS close FROM bars
  WHERE close IS NOT NULL AND (asset_class <> 'stock' OR substr(bar_time, 12, 5) BETWEEN '09:30' AND '15:59')
  GROUP BY ticker, trade_date
), changes AS (
  SELECT ticker, trade_date, lag(trade_date) OVER days AS previous,
         close / nullif(lag(close) OVER days, 0) - 1 AS change
  FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN count(*) >= 20 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.trade_date = b.trade_date AND a.previous = b.previous AND a.ticker < b.ticker
WHERE a.change IS NOT NULL AND b.change IS NOT NULL
GROUP BY a.ticker, b.ticker
"""
