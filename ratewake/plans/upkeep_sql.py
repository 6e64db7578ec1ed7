"""DuckDB reference SQL for the table maintenance queries."""

from ratewake.plans.shared_sql import (
    LOADS_CTE,
    STORED_CANDLES_CTE,
    VENDOR_CTE,
    WITH_MONTHLY,
    WITH_RELEASES,
)

UPSERT_CANDLES = f"""WITH {STORED_CANDLES_CTE}, {VENDOR_CTE}
SELECT pair, timestamp, open, high, low, close, year, 'kept' AS action
FROM stored ANTI JOIN vendor USING (pair, timestamp)
UNION ALL
SELECT pair, timestamp, open, high, low, close, year, 'replaced'
FROM vendor SEMI JOIN stored USING (pair, timestamp)
UNION ALL
SELECT pair, timestamp, open, high, low, close, year, 'inserted'
FROM vendor ANTI JOIN stored USING (pair, timestamp)
"""

MERGE_EVENT_VERSIONS = f"""{WITH_RELEASES}
SELECT event_id, title, country, currency, impact, actual, forecast, previous,
       surprise AS surprise_factor, datetime_utc, year, month, loaded_at,
       (SELECT min(loaded_at) FROM loads WHERE event_id = releases.event_id) AS first_loaded_at
FROM releases
"""

EVENT_VERSION_HISTORY = f"""WITH {LOADS_CTE}, changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM loads)
    QUALIFY (datetime_utc, actual, forecast, previous) IS DISTINCT FROM
        lag((datetime_utc, actual, forecast, previous))
            OVER (PARTITION BY event_id ORDER BY loaded_at)
)
SELECT event_id, (row_number() OVER by_load)::INT AS version, datetime_utc, actual, forecast,
       previous, loaded_at AS valid_from, lead(loaded_at) OVER by_load AS valid_to,
       lead(loaded_at) OVER by_load IS NULL AS is_current
FROM changes
WINDOW by_load AS (PARTITION BY event_id ORDER BY loaded_at)
"""

REFRESH_MONTHLY_FEATURES = f"""{WITH_MONTHLY}
SELECT * FROM monthly JOIN (
    SELECT pair, strftime(datetime_utc, '%Y-%m') AS year_month,
           count(*) FILTER (loaded_at >= TIMESTAMP '2026-01-01') AS new_gold_rows
    FROM gold GROUP BY ALL
) USING (pair, year_month)
"""
