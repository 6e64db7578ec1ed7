"""DuckDB reference SQL for the feature queries."""

from ratewake.plans.shared_sql import (
    BARS_CTE,
    GOLD_CTE_TEMPLATE,
    LOADS_CTE,
    MONTHLY_CTE,
    STORED_CANDLES_CTE,
    WITH_GOLD,
    WITH_MONTHLY,
    WITH_RELEASES_AND_BARS,
)

GOLD_EVENT_FEATURES = f"""{WITH_GOLD}
SELECT datetime_utc AS event_time, title AS event_name, country, currency, impact, actual,
       forecast, surprise AS surprise_factor, pair, open AS candle_open, close AS candle_close,
       high - low AS candle_volatility, move AS price_change_label
FROM gold
"""

TRAINING_FEED = f"""{WITH_GOLD}
SELECT rank() OVER (ORDER BY datetime_utc) AS position, pair, impact, surprise AS surprise_factor,
       datetime_utc AS event_time, open AS candle_open, close AS candle_close,
       move AS price_change_label
FROM gold ORDER BY position
"""

MONTHLY_MACRO_FEATURES = f"{WITH_MONTHLY} SELECT * FROM monthly"

DEDUPLICATED_MONTHLY_FEATURES = f"""
{WITH_RELEASES_AND_BARS}, {GOLD_CTE_TEMPLATE.format(events="releases", candles="hourly")}, {MONTHLY_CTE}
SELECT monthly.* REPLACE (n_high AS high_impact_count) FROM monthly JOIN (
    SELECT pair, strftime(datetime_utc, '%Y-%m') AS year_month,
           count(*) FILTER (impact_level = 'high') AS n_high
    FROM gold GROUP BY ALL
) USING (pair, year_month)
"""

POINT_IN_TIME_MONTHLY_FEATURES = f"""
WITH {LOADS_CTE}, {STORED_CANDLES_CTE}, latest AS (
    SELECT loads.*, month_start
    FROM loads
    JOIN (SELECT DISTINCT date_trunc('month', datetime_utc) AS month_start FROM loads)
        ON loaded_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY event_id, month_start ORDER BY loaded_at DESC) = 1
), known AS (
    SELECT * FROM latest WHERE date_trunc('month', datetime_utc) = month_start
), {GOLD_CTE_TEMPLATE.format(events="known", candles="stored")}, {MONTHLY_CTE}
SELECT monthly.*, n_rows FROM monthly JOIN (
    SELECT pair, strftime(datetime_utc, '%Y-%m') AS year_month, count(*) AS n_rows
    FROM gold GROUP BY ALL
) USING (pair, year_month)
"""

TREND_MODEL_INPUTS = f"""{WITH_MONTHLY}
SELECT pair, year_month, target_next_month_trend IS NULL AS is_live, target_next_month_trend,
       round(total_surprise, 12) AS total_surprise_value, 0::DOUBLE AS total_surprise_missing,
       round(coalesce(avg_surprise, 0), 12) AS avg_surprise_value,
       (avg_surprise IS NULL)::DOUBLE AS avg_surprise_missing,
       high_impact_count::DOUBLE AS high_impact_count_value, 0::DOUBLE AS high_impact_count_missing,
       round(coalesce(this_month_trend, 0), 12) AS this_month_trend_value,
       (this_month_trend IS NULL)::DOUBLE AS this_month_trend_missing
FROM monthly
"""

HOLDOUT_SPLIT = f"""{WITH_MONTHLY}, titled AS (
    SELECT pair, strftime(datetime_utc, '%Y-%m') AS year_month,
           count(*) FILTER (impact = 'High Impact Expected') AS n_titled
    FROM gold GROUP BY ALL
)
SELECT pair, year_month, total_surprise, avg_surprise, n_titled AS high_impact_count,
       this_month_trend, target_next_month_trend AS target,
       row_number() OVER by_pair AS position,
       if(row_number() OVER by_pair <= floor(0.8 * count(*) OVER ()), 'train', 'test') AS side,
       if(row_number() OVER by_time <= floor(0.8 * count(*) OVER ()), 'train', 'test') AS time_side
FROM monthly JOIN titled USING (pair, year_month)
WHERE target_next_month_trend IS NOT NULL
WINDOW by_pair AS (ORDER BY pair, year_month), by_time AS (ORDER BY year_month, pair)
"""

FULL_MONTH_TREND = f"""{WITH_MONTHLY}, {BARS_CTE}
SELECT pair, year_month, month_open, month_close, month_close - month_open AS full_trend,
       this_month_trend AS event_trend,
       (month_close > month_open) = (this_month_trend > 0) AS same_direction
FROM (
    SELECT pair, strftime(timestamp, '%Y-%m') AS year_month,
           arg_min(open, timestamp) AS month_open, arg_max(close, timestamp) AS month_close
    FROM bars GROUP BY ALL
) LEFT JOIN monthly USING (pair, year_month)
"""

HOURLY_NEWS_FEATURES = f"""{WITH_RELEASES_AND_BARS}, news AS (
    SELECT currency, event_hour, count(*) AS n, sum(sign(surprise)) AS net
    FROM releases WHERE actual IS NOT NULL AND impact_level IS NOT NULL GROUP BY ALL
)
SELECT h.pair, h.timestamp, coalesce(b.n, 0) AS base_releases, coalesce(q.n, 0) AS quote_releases,
       (coalesce(b.net, 0) - coalesce(q.net, 0))::BIGINT AS net_beats,
       date_diff('hour', greatest(last_b.event_hour, last_q.event_hour), h.timestamp)
           AS hours_since_news,
       h.close - h.open AS price_change, later.close - later.open AS next_hour_change
FROM hourly h
LEFT JOIN news b ON b.currency = h.base AND b.event_hour = h.timestamp
LEFT JOIN news q ON q.currency = h.quote AND q.event_hour = h.timestamp
ASOF LEFT JOIN news last_b ON last_b.currency = h.base AND last_b.event_hour < h.timestamp
ASOF LEFT JOIN news last_q ON last_q.currency = h.quote AND last_q.event_hour < h.timestamp
LEFT JOIN hourly later ON later.pair = h.pair AND later.timestamp = h.timestamp + INTERVAL 1 HOUR
"""

ALIGN_EVENTS_TO_NEXT_CANDLE = f"""{WITH_RELEASES_AND_BARS}
SELECT event_id, pair, datetime_utc AS event_time, timestamp AS candle_time,
       date_diff('hour', event_hour, timestamp)::INT AS wait_hours,
       open AS candle_open, close AS candle_close
FROM releases JOIN hourly
  ON currency IN (base, quote) AND timestamp BETWEEN event_hour AND event_hour + INTERVAL 72 HOUR
WHERE actual IS NOT NULL AND impact_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, pair ORDER BY timestamp) = 1
"""
