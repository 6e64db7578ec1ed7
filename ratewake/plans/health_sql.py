"""DuckDB reference SQL for the data quality queries."""

from ratewake.plans.shared_sql import (
    LOADS_CTE,
    STORED_CANDLES_CTE,
    VENDOR_CTE,
    WITH_BARS,
    WITH_GOLD,
)

DIAGNOSE_LAYERS = f"""{WITH_GOLD}
SELECT *, candle_rows > 0 AND event_rows > 0 AND gold_rows = 0 AS gold_stuck_empty
FROM (
    SELECT (SELECT count(*) FROM stored) AS candle_rows,
           (SELECT count(*) FROM loads) AS event_rows,
           (SELECT count(*) FROM gold) AS gold_rows
)
"""

EVENT_MATCH_FUNNEL = f"""WITH {LOADS_CTE}, {STORED_CANDLES_CTE}, matched AS (
    SELECT *,
           currency IN (SELECT base FROM stored UNION SELECT quote FROM stored) AS quoted,
           (SELECT count(*) FROM stored WHERE timestamp = event_hour AND currency IN (base, quote))
               AS n_candles
    FROM loads
)
SELECT currency, year, month,
       CASE WHEN impact_level IS NULL THEN 'low_impact' WHEN actual IS NULL THEN 'no_actual'
            WHEN NOT quoted THEN 'no_pair' WHEN n_candles = 0 THEN 'no_candle'
            ELSE 'matched' END AS outcome,
       count(*) AS n_events,
       sum(if(impact_level IS NULL OR actual IS NULL, 0, n_candles))::BIGINT AS n_gold_rows
FROM matched GROUP BY ALL
"""

IMPACT_LABEL_AUDIT = f"""WITH {LOADS_CTE}
SELECT impact, count(*) AS n_rows, count(actual) AS n_with_actual,
       impact_level IS NOT NULL AS significant,
       CASE lower(impact) WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END AS short_code,
       CASE impact WHEN 'High Impact Expected' THEN 2 WHEN 'Medium Impact Expected' THEN 1
                   ELSE 0 END AS title_code
FROM loads GROUP BY ALL
"""

UNMAPPED_COUNTRIES = f"""WITH {LOADS_CTE}
SELECT *, (
    SELECT min(currency) FROM country_currencies c
    WHERE lower(trim(c.country, ' ')) = lower(trim(unmapped.country, ' '))
) AS suggested_currency
FROM (
    SELECT country, count(*) AS n_rows, count(DISTINCT event_id) AS n_releases,
           count(DISTINCT event_id) FILTER (actual IS NOT NULL AND impact_level IS NOT NULL)
               AS n_significant
    FROM loads ANTI JOIN country_currencies USING (country) GROUP BY ALL
) unmapped
"""

VALIDATE_CANDLES = f"""WITH {STORED_CANDLES_CTE}, checked AS (
    SELECT *, CASE
        WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN NOT regexp_full_match(pair, '[A-Z]{{6}}') OR base = quote THEN 'bad_pair'
        WHEN open + high + low + close IS NULL THEN 'missing_price'
        WHEN least(open, high, low, close) <= 0 THEN 'not_positive'
        WHEN high < greatest(open, low, close) OR low > least(open, high, close) THEN 'bad_range'
        WHEN timestamp <> date_trunc('hour', timestamp) THEN 'off_hour' END AS fault
    FROM stored
)
SELECT pair, timestamp, open, high, low, close, year, coalesce(fault, 'repeat') AS reason
FROM checked
QUALIFY fault IS NOT NULL OR row_number() OVER (
    PARTITION BY pair, timestamp, fault
    ORDER BY close DESC, open DESC, high DESC, low DESC, year DESC
) > 1
"""

CANDLE_GAPS = f"""WITH {STORED_CANDLES_CTE}, hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR
    )) AS timestamp
    FROM stored
), trading AS (
    SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS number
    FROM hours WHERE isodow(timestamp + INTERVAL 2 HOUR) <= 5
)
SELECT pair, lag(timestamp) OVER in_order AS last_before, timestamp AS first_after,
       number - lag(number) OVER in_order - 1 AS missing_hours
FROM (SELECT DISTINCT pair, timestamp FROM stored WHERE close IS NOT NULL)
JOIN trading USING (timestamp)
WINDOW in_order AS (PARTITION BY pair ORDER BY timestamp)
QUALIFY missing_hours > 0
"""

PRICE_SPIKES = f"""{WITH_BARS}
SELECT *, close / neighbour_median - 1 AS deviation
FROM (
    SELECT pair, timestamp, close, median(close) OVER around AS neighbour_median
    FROM bars
    WINDOW around AS (
        PARTITION BY pair ORDER BY timestamp
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(close) OVER around = 10
)
WHERE abs(close / neighbour_median - 1) > 0.01
"""

CROSS_RATE_CHECK = f"""{WITH_BARS}, sides AS (
    SELECT * FROM hourly WHERE regexp_full_match(pair, '[A-Z]{{6}}') AND base <> quote
)
SELECT currency_a, currency_b, currency_c, year_month, count(*) AS n_hours, avg(gap) AS mean_gap,
       max(gap) AS max_gap, count(*) FILTER (gap > 0.001) AS n_breaks
FROM (
    SELECT ab.base AS currency_a, ab.quote AS currency_b, bc.quote AS currency_c,
           strftime(ab.timestamp, '%Y-%m') AS year_month,
           abs(ab.close * bc.close / ac.close - 1) AS gap
    FROM sides ab
    JOIN sides bc ON bc.timestamp = ab.timestamp AND bc.base = ab.quote
    JOIN sides ac ON ac.timestamp = ab.timestamp AND ac.base = ab.base AND ac.quote = bc.quote
) GROUP BY ALL
"""

STALE_PRICE_FOLDERS = f"""WITH {STORED_CANDLES_CTE}, {VENDOR_CTE}, compared AS (
    SELECT v.pair, v.year, v.timestamp, count(c.pair) AS n_matches,
           count(c.pair) FILTER (
               (v.open, v.high, v.low, v.close)
                   IS NOT DISTINCT FROM (c.open, c.high, c.low, c.close)
           ) AS n_equal
    FROM vendor v LEFT JOIN stored c ON c.pair = v.pair AND c.timestamp = v.timestamp
    GROUP BY ALL
)
SELECT pair, year, count(*) AS n_bars, count(*) FILTER (n_matches = 0) AS n_missing,
       count(*) FILTER (n_matches > 0 AND n_equal = 0) AS n_differing,
       min(timestamp) FILTER (n_equal = 0) AS first_stale_time,
       bool_or(n_equal = 0) AS needs_reload
FROM compared GROUP BY ALL
"""

# Exact values for the distinct counts that `approx_lake_profile` estimates.
EXACT_LAKE_PROFILE = """
SELECT measure, if(grouping(year) = 1, 'all', year) AS year, count(*) AS n_rows,
       count(DISTINCT identity) AS n_distinct
FROM (
    SELECT 'releases' AS measure, year, [event_id::VARCHAR] AS identity FROM calendar_events
    UNION ALL SELECT 'indicators', year, [currency, title] FROM calendar_events
    UNION ALL SELECT 'bars', year, [pair, timestamp::VARCHAR] FROM candles
              WHERE timestamp IS NOT NULL
) counted
GROUP BY measure, ROLLUP (counted.year)
"""
