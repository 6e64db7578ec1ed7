"""DuckDB reference SQL for the backfill planning and catalog queries."""

PLAN_BACKFILL = """
WITH expected AS (
    SELECT 'calendar' AS dataset, strftime(first_day, 'year=%Y/month=%m') AS folder
    FROM generate_series(DATE '2023-01-01', DATE '2026-02-28', INTERVAL 1 MONTH) t(first_day)
    UNION ALL
    SELECT 'prices', 'pair=' || pair || '/year=' || unnest(generate_series(2023, 2026))
    FROM (SELECT pair FROM price_files UNION SELECT pair FROM candles)
), raw AS (
    SELECT 'year=' || year || '/month=' || month FROM calendar_payloads
    UNION SELECT 'pair=' || pair || '/year=' || year FROM price_files WHERE timeframe = 'h1'
), typed AS (
    SELECT 'year=' || year || '/month=' || month FROM calendar_events
    UNION SELECT 'pair=' || pair || '/year=' || year FROM candles
)
SELECT *, CASE WHEN has_typed THEN 'skip' WHEN has_raw THEN 'load' ELSE 'fetch' END AS action
FROM (SELECT *, folder IN (FROM raw) AS has_raw, folder IN (FROM typed) AS has_typed FROM expected)
"""

_WITH_PARTITIONED_ROWS = """WITH filed AS (
    SELECT 'candles' AS table_name, 'pair=' || pair || '/year=' || year AS folder, year,
           timestamp::TIMESTAMP AS time
    FROM candles
    UNION ALL
    SELECT 'calendar_events', 'year=' || year || '/month=' || month, year, datetime_utc::TIMESTAMP
    FROM calendar_events
)"""

REGISTER_SILVER_TABLES = f"""{_WITH_PARTITIONED_ROWS}
SELECT table_name, folder, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
FROM filed GROUP BY ALL
"""

SYNC_CATALOG_PARTITIONS = f"""{_WITH_PARTITIONED_ROWS}
SELECT table_name, folder, year >= '2026' AS added, count(*) AS n_rows FROM filed GROUP BY ALL
"""
