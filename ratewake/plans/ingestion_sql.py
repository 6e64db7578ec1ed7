"""DuckDB reference SQL for the ingestion queries that do not require a parser."""

from ratewake.plans.shared_sql import VENDOR_CTE

LAND_CALENDAR_PAYLOADS = """
SELECT feed_id, year, month, payload_id, strlen(payload) AS n_bytes, sha256(payload) AS sha256
FROM calendar_payloads
WHERE payload NOT IN ('', '{}', 'null') AND year || '-' || month BETWEEN '2023-01' AND '2026-02'
QUALIFY row_number() OVER (PARTITION BY feed_id, year, month ORDER BY fetched_at, payload_id) = 1
"""

LAND_VENDOR_BARS = f"""WITH {VENDOR_CTE}
SELECT * FROM vendor
WHERE year(timestamp) BETWEEN 2023 AND 2026 AND strftime(timestamp, '%m-%d') <> '12-31'
"""

UNDERSIZED_PRICE_FOLDERS = """
SELECT pair, year, timeframe, count(*) AS n_files, sum(strlen(content))::BIGINT AS total_bytes,
       max(strlen(content)) AS largest_bytes, sum(strlen(content)) <= 5000 AS undersized
FROM price_files GROUP BY ALL
"""
