"""Common table expressions shared by the DuckDB reference SQL. The session time zone must be UTC.

These are kept as simple as possible, using OR join conditions and windows over the full series,
so that they verify the distributed implementations independently instead of duplicating them.
"""

LOADS_CTE = """loads AS (
    SELECT * REPLACE (datetime_utc::TIMESTAMP AS datetime_utc, loaded_at::TIMESTAMP AS loaded_at),
           actual - forecast AS surprise,
           date_trunc('hour', datetime_utc::TIMESTAMP) AS event_hour,
           CASE WHEN impact ILIKE '%high%' THEN 'high'
                WHEN impact ILIKE '%medium%' THEN 'medium' END AS impact_level
    FROM calendar_events
)"""

STORED_CANDLES_CTE = """stored AS (
    SELECT * REPLACE (timestamp::TIMESTAMP AS timestamp), pair[1:3] AS base, pair[4:6] AS quote
    FROM candles
)"""

RELEASES_CTE = """releases AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
)"""

BARS_CTE = """bars AS (
    SELECT * FROM stored
    WHERE timestamp IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0
    QUALIFY row_number() OVER (
        PARTITION BY pair, timestamp ORDER BY close DESC, open DESC, high DESC, low DESC
    ) = 1
), hourly AS (
    SELECT * FROM bars WHERE timestamp = date_trunc('hour', timestamp)
)"""

VENDOR_CTE = """vendor AS (
    SELECT symbol[1:6] AS pair, year(datetime)::VARCHAR AS year, datetime::TIMESTAMP AS timestamp,
           open, high, low, close, volume
    FROM vendor_bars
    WHERE datetime IS NOT NULL AND regexp_full_match(symbol, '[A-Z]{6}=X')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datetime ORDER BY fetched_at DESC, quote_id DESC
    ) = 1
)"""

GOLD_CTE_TEMPLATE = """gold AS (
    SELECT e.*, c.pair, c.base, c.open, c.high, c.low, c.close, c.close - c.open AS move
    FROM {events} e
    JOIN {candles} c ON c.timestamp = e.event_hour AND e.currency IN (c.base, c.quote)
    WHERE e.actual IS NOT NULL AND e.impact_level IS NOT NULL
)"""
GOLD_CTE = GOLD_CTE_TEMPLATE.format(events="loads", candles="stored")

MONTHLY_CTE = """monthly AS (
    SELECT *,
           last_close - first_open AS this_month_trend,
           lead(last_close - first_open) OVER (PARTITION BY pair ORDER BY year_month)
               AS target_next_month_trend
    FROM (
        SELECT pair, strftime(datetime_utc, '%Y-%m') AS year_month,
               coalesce(sum(surprise), 0) AS total_surprise,
               avg(surprise) AS avg_surprise,
               count(*) FILTER (lower(impact) = 'high') AS high_impact_count,
               first(open ORDER BY datetime_utc, open) FILTER (open IS NOT NULL) AS first_open,
               last(close ORDER BY datetime_utc, close) FILTER (close IS NOT NULL) AS last_close,
               coalesce(sum(move), 0) AS total_move
        FROM gold GROUP BY ALL
    )
)"""

WITH_RELEASES = f"WITH {LOADS_CTE}, {RELEASES_CTE}"
WITH_BARS = f"WITH {STORED_CANDLES_CTE}, {BARS_CTE}"
WITH_RELEASES_AND_BARS = f"{WITH_RELEASES}, {STORED_CANDLES_CTE}, {BARS_CTE}"
WITH_GOLD = f"WITH {LOADS_CTE}, {STORED_CANDLES_CTE}, {GOLD_CTE}"
WITH_MONTHLY = f"{WITH_GOLD}, {MONTHLY_CTE}"
