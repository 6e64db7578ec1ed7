"""DuckDB reference SQL that computes the final output of each streaming query in batch."""

from ratewake.plans.shared_sql import LOADS_CTE, VENDOR_CTE, WITH_GOLD, WITH_MONTHLY

STREAM_DAILY_BARS = f"""WITH {VENDOR_CTE}
SELECT pair, timestamp::DATE AS day, arg_min(open, timestamp) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, timestamp) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS n_bars
FROM vendor WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 GROUP BY ALL
"""

STREAM_GOLD_FEATURES = f"""{WITH_GOLD}
SELECT event_id, datetime_utc AS event_time, title AS event_name, currency, impact,
       surprise AS surprise_factor, pair, open AS candle_open, close AS candle_close,
       high - low AS candle_volatility, move AS price_change_label
FROM gold
"""

STREAM_MONTHLY_FEATURES = f"""{WITH_MONTHLY}
SELECT pair, year_month, n_rows, total_surprise, avg_surprise, high_impact_count, this_month_trend
FROM monthly JOIN (
    SELECT pair, strftime(datetime_utc, '%Y-%m') AS year_month, count(*) AS n_rows
    FROM gold GROUP BY ALL
) USING (pair, year_month)
"""

STREAM_RELEASE_ALERTS = f"""WITH {LOADS_CTE}, judged AS (
    SELECT *, CASE sign(surprise) WHEN 1 THEN 'beat' WHEN -1 THEN 'miss' ELSE 'none' END AS outcome
    FROM loads
)
SELECT event_id, currency, title, datetime_utc AS event_time, loaded_at AS alerted_at, outcome,
       surprise AS surprise_factor, outcome <> last_outcome AS overturned
FROM (
    SELECT *, arg_max(outcome, loaded_at) OVER (PARTITION BY event_id) AS last_outcome FROM judged
)
WHERE impact_level = 'high' AND outcome <> 'none'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1
"""

STREAM_FEED_HEALTH = """
SELECT symbol, fetched_at::DATE AS fetch_day, count(*) AS n_quotes,
       count(*) FILTER (datetime IS NULL) AS n_untimed,
       count(*) FILTER ((open > 0 AND high > 0 AND low > 0 AND close > 0) IS NOT TRUE)
           AS n_bad_prices,
       count(*) FILTER (fetched_at > datetime + INTERVAL 48 HOUR) AS n_late,
       floor(max(epoch_us(fetched_at) - epoch_us(datetime)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM vendor_bars) GROUP BY ALL
"""
