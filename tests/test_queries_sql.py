"""Each query compared with its DuckDB SQL over the tables with odd rows and sf0.001."""

import pytest

from lakefeeds.queries import discussion, discussion_sql
from lakefeeds.queries import market, market_sql, schedule, schedule_sql, social, social_sql
from lakefeeds.queries import weather, weather_sql
from sqlcheck import assert_same_rows

CASES = {
    "daily_engagement": (social.daily_engagement, social_sql.DAILY_ENGAGEMENT_SQL),
    "daily_distinct_authors": (social.daily_distinct_authors, social_sql.DAILY_DISTINCT_AUTHORS_SQL),
    "daily_metric_sums": (social.daily_metric_sums, social_sql.DAILY_METRIC_SUMS_SQL),
    "keyword_daily_engagement": (social.keyword_daily_engagement,
                                 social_sql.KEYWORD_DAILY_ENGAGEMENT_SQL),
    "explode_posts": (social.explode_posts, social_sql.EXPLODE_POSTS_SQL),
    "project_requested_fields": (social.project_requested_fields,
                                 social_sql.PROJECT_REQUESTED_FIELDS_SQL),
    "flatten_posts": (social.flatten_posts, social_sql.FLATTEN_POSTS_SQL),
    "flatten_users": (social.flatten_users, social_sql.FLATTEN_USERS_SQL),
    "filter_keywords": (social.filter_keywords, social_sql.FILTER_KEYWORDS_SQL),
    "filter_time_window": (social.filter_time_window, social_sql.FILTER_TIME_WINDOW_SQL),
    "expand_authors": (social.expand_authors, social_sql.EXPAND_AUTHORS_SQL),
    "created_date_parse": (social.created_date_parse, social_sql.CREATED_DATE_PARSE_SQL),
    "decode_page_json": (social.decode_page_json, social_sql.DECODE_PAGE_JSON_SQL),
    "limit_pages": (social.limit_pages, social_sql.LIMIT_PAGES_SQL),
    "search_fetch_summary": (social.search_fetch_summary, social_sql.SEARCH_FETCH_SUMMARY_SQL),
    "latest_bronze_landing": (social.latest_bronze_landing, social_sql.LATEST_BRONZE_LANDING_SQL),
    "search_requests": (social.search_requests, social_sql.SEARCH_REQUESTS_SQL),
    "lookback_window": (social.lookback_window, social_sql.LOOKBACK_WINDOW_SQL),
    "sink_bronze_pages": (social.sink_bronze_pages, social_sql.SINK_BRONZE_PAGES_SQL),
    "scan_bronze_pages": (social.scan_bronze_pages, social_sql.SCAN_BRONZE_PAGES_SQL),
    "job_bronze_to_silver": (social.job_bronze_to_silver, social_sql.JOB_BRONZE_TO_SILVER_SQL),
    "silver_user_rows": (social.silver_user_rows, social_sql.SILVER_USER_ROWS_SQL),
    "scan_silver_history": (social.scan_silver_history, social_sql.SCAN_SILVER_HISTORY_SQL),
    "sink_silver_partition": (social.sink_silver_partition, social_sql.SINK_SILVER_PARTITION_SQL),
    "job_silver_to_gold": (social.job_silver_to_gold, social_sql.JOB_SILVER_TO_GOLD_SQL),
    "sink_gold_snapshot": (social.sink_gold_snapshot, social_sql.SINK_GOLD_SNAPSHOT_SQL),
    "job_social_daily": (social.job_social_daily, social_sql.JOB_SOCIAL_DAILY_SQL),
    "latest_gold_snapshot": (social.latest_gold_snapshot, social_sql.LATEST_GOLD_SNAPSHOT_SQL),
    "hourly_bars": (market.hourly_bars, market_sql.HOURLY_BARS_SQL),
    "crypto_hourly_bars": (market.crypto_hourly_bars, market_sql.CRYPTO_HOURLY_BARS_SQL),
    "filter_trading_session": (market.filter_trading_session, market_sql.FILTER_TRADING_SESSION_SQL),
    "filter_symbol_range": (market.filter_symbol_range, market_sql.FILTER_SYMBOL_RANGE_SQL),
    "latest_bar_fetch": (market.latest_bar_fetch, market_sql.LATEST_BAR_FETCH_SQL),
    "fan_out_symbols": (market.fan_out_symbols, market_sql.FAN_OUT_SYMBOLS_SQL),
    "bar_feed_gaps": (market.bar_feed_gaps, market_sql.BAR_FEED_GAPS_SQL),
    "job_stocks_daily": (market.job_stocks_daily, market_sql.JOB_STOCKS_DAILY_SQL),
    "job_crypto_daily": (market.job_crypto_daily, market_sql.JOB_CRYPTO_DAILY_SQL),
    "job_bars_range_export": (market.job_bars_range_export, market_sql.JOB_BARS_RANGE_EXPORT_SQL),
    "job_ticks_to_bars": (market.job_ticks_to_bars, market_sql.JOB_TICKS_TO_BARS_SQL),
    "sink_bars_daily": (market.sink_bars_daily, market_sql.SINK_BARS_DAILY_SQL),
    "run_calendar": (schedule.run_calendar, schedule_sql.RUN_CALENDAR_SQL),
    "backfill_missing": (schedule.backfill_missing, schedule_sql.BACKFILL_MISSING_SQL),
    "lake_paths": (schedule.lake_paths, schedule_sql.LAKE_PATHS_SQL),
    "format_run_keys": (schedule.format_run_keys, schedule_sql.FORMAT_RUN_KEYS_SQL),
    "project_temperatures": (weather.project_temperatures, weather_sql.PROJECT_TEMPERATURES_SQL),
    "project_conditions": (weather.project_conditions, weather_sql.PROJECT_CONDITIONS_SQL),
    "latest_weather_fetch": (weather.latest_weather_fetch, weather_sql.LATEST_WEATHER_FETCH_SQL),
    "weather_requests": (weather.weather_requests, weather_sql.WEATHER_REQUESTS_SQL),
    "weather_timeline": (weather.weather_timeline, weather_sql.WEATHER_TIMELINE_SQL),
    "job_weather_weekly": (weather.job_weather_weekly, weather_sql.JOB_WEATHER_WEEKLY_SQL),
    "sink_weather_tables": (weather.sink_weather_tables, weather_sql.SINK_WEATHER_TABLES_SQL),
    "scan_weather_csv": (weather.scan_weather_csv, weather_sql.SCAN_WEATHER_CSV_SQL),
    "bar_reconciliation": (market.bar_reconciliation, market_sql.BAR_RECONCILIATION_SQL),
    "session_volume": (market.session_volume, market_sql.SESSION_VOLUME_SQL),
    "late_post_revisions": (social.late_post_revisions, social_sql.LATE_POST_REVISIONS_SQL),
    "author_daily_activity": (social.author_daily_activity,
                              social_sql.AUTHOR_DAILY_ACTIVITY_SQL),
    "load_attempt_summary": (schedule.load_attempt_summary, schedule_sql.LOAD_ATTEMPT_SUMMARY_SQL),
    "weather_weekly_summary": (weather.weather_weekly_summary,
                               weather_sql.WEATHER_WEEKLY_SUMMARY_SQL),
    "weather_overlap_drift": (weather.weather_overlap_drift,
                              weather_sql.WEATHER_OVERLAP_DRIFT_SQL),
    "weather_spells": (weather.weather_spells, weather_sql.WEATHER_SPELLS_SQL),
    "market_summary": (market.job_market_summary, market_sql.MARKET_SUMMARY_SQL),
    "conversation_summary": (discussion.conversation_summary,
                             discussion_sql.CONVERSATION_SUMMARY_SQL),
    "trending_terms": (discussion.trending_terms, discussion_sql.TRENDING_TERMS_SQL),
    "author_history": (discussion.job_author_history, discussion_sql.AUTHOR_HISTORY_SQL),
    "validate_posts": (discussion.job_validate_posts, discussion_sql.VALIDATE_POSTS_SQL),
    "mention_price_moves": (discussion.job_mention_price_moves,
                            discussion_sql.MENTION_PRICE_MOVES_SQL),
    "current_posts": (discussion.job_current_posts, discussion_sql.CURRENT_POSTS_SQL),
    "share_of_voice": (discussion.job_share_of_voice, discussion_sql.SHARE_OF_VOICE_SQL),
    "engagement_levels": (discussion.job_engagement_levels, discussion_sql.ENGAGEMENT_LEVELS_SQL),
    "daily_silver_run": (discussion.job_daily_silver_run, discussion_sql.DAILY_SILVER_RUN_SQL),
    "market_catchup": (market.job_market_catchup, market_sql.MARKET_CATCHUP_SQL),
    "copied_posts": (discussion.job_copied_posts, discussion_sql.COPIED_POSTS_SQL),
    "author_retention": (discussion.author_retention, discussion_sql.AUTHOR_RETENTION_SQL),
    "search_overlap": (discussion.search_overlap, discussion_sql.SEARCH_OVERLAP_SQL),
    "standout_posts": (discussion.job_standout_posts, discussion_sql.STANDOUT_POSTS_SQL),
    "forget_authors": (discussion.job_forget_authors, discussion_sql.FORGET_AUTHORS_SQL),
    "bad_prints": (market.job_bad_prints, market_sql.BAD_PRINTS_SQL),
    "adjusted_prices": (market.job_adjusted_prices, market_sql.ADJUSTED_PRICES_SQL),
    "symbol_correlations": (market.symbol_correlations, market_sql.SYMBOL_CORRELATIONS_SQL),
}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, tables, name):
    query, sql = CASES[name]
    tables_dir = f"{data_dir}/{tables}"
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)
