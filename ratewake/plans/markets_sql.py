"""DuckDB reference SQL for the price analyses."""

from ratewake.plans.shared_sql import WITH_BARS

RESAMPLE_CANDLES = f"""{WITH_BARS}
SELECT pair, timeframe, date_trunc(timeframe, timestamp)::DATE AS period_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, max(high) - min(low) AS candle_volatility,
       count(*) AS n_bars
FROM (SELECT *, unnest(['day', 'week', 'month']) AS timeframe FROM bars) GROUP BY ALL
"""

ROLLING_VOLATILITY = f"""{WITH_BARS}
SELECT pair, timestamp, log_return, count(*) OVER last_day AS n_bars,
       sqrt(sum(log_return * log_return) OVER last_day) AS realized_volatility,
       max(high) OVER last_day - min(low) OVER last_day AS range_24h
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY pair ORDER BY timestamp)) AS log_return
    FROM bars
)
WINDOW last_day AS (
    PARTITION BY pair ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING
)
"""

VOLATILITY_BY_HOUR_OF_WEEK = f"""{WITH_BARS}
SELECT pair, isodow(wall_time)::INT AS weekday, hour(wall_time)::INT AS local_hour,
       count(*) AS n_bars, avg(range_bp) AS mean_range_bp, median(range_bp) AS median_range_bp,
       max(range_bp) AS max_range_bp
FROM (
    SELECT pair, 10000 * (high - low) / open AS range_bp,
           timezone('America/New_York', timezone('UTC', timestamp)) AS wall_time
    FROM hourly
) GROUP BY ALL
"""

PAIR_RETURN_CORRELATION = f"""{WITH_BARS}, daily AS (
    SELECT pair, base, quote, timestamp::DATE AS day,
           ln(arg_max(close, timestamp) / arg_min(open, timestamp)) AS change
    FROM bars WHERE regexp_full_match(pair, '[A-Z]{{6}}') GROUP BY ALL
)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS n_days,
       CASE WHEN least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-9
            THEN corr(a.change, b.change) END AS correlation
FROM daily a JOIN daily b
  ON a.day = b.day AND a.pair < b.pair AND list_has_any([a.base, a.quote], [b.base, b.quote])
GROUP BY ALL HAVING count(*) >= 10
"""
