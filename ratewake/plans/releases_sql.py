"""DuckDB reference SQL for the economic release analyses."""

from ratewake.plans.shared_sql import WITH_GOLD, WITH_RELEASES, WITH_RELEASES_AND_BARS

STANDARDIZED_SURPRISE = f"""{WITH_RELEASES}
SELECT *, if(history_stddev >= 1e-9, surprise / history_stddev, NULL) AS z_score
FROM (
    SELECT event_id, currency, title, datetime_utc, surprise, count(*) OVER history AS n_history,
           if(count(*) OVER history >= 6, stddev_samp(surprise) OVER history, NULL)
               AS history_stddev
    FROM releases WHERE surprise IS NOT NULL
    WINDOW history AS (
        PARTITION BY currency, title ORDER BY datetime_utc
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
"""

CURRENCY_SURPRISE_INDEX = f"""{WITH_RELEASES}, kept AS (
    SELECT currency, datetime_utc::DATE AS release_day, sign(surprise) AS direction,
           if(impact_level = 'high', 2, 1) AS weight
    FROM releases WHERE surprise IS NOT NULL AND currency <> 'Unknown' AND impact_level IS NOT NULL
), every_day AS (
    SELECT currency,
           unnest(generate_series(min(release_day), max(release_day), INTERVAL 1 DAY))::DATE AS day
    FROM kept GROUP BY currency
)
SELECT d.currency, day, count(weight) AS n_releases,
       sum(weight * direction) / sum(weight) AS surprise_index
FROM every_day d
LEFT JOIN kept k ON k.currency = d.currency AND release_day BETWEEN day - 89 AND day
GROUP BY ALL
"""

CONSENSUS_ACCURACY = f"""{WITH_RELEASES}
SELECT currency, title, count(*) AS n_releases, count(*) FILTER (actual > forecast) AS n_beats,
       count(*) FILTER (actual = forecast) AS n_inline,
       count(*) FILTER (actual < forecast) AS n_misses,
       avg(surprise) AS bias, avg(abs(surprise)) AS mae, avg(abs(actual - previous)) AS naive_mae
FROM releases WHERE surprise IS NOT NULL AND previous IS NOT NULL GROUP BY ALL
"""

RESTATED_FIGURES = f"""{WITH_RELEASES}
SELECT event_id, currency, title, datetime_utc, lag(event_id) OVER in_order AS prior_event_id,
       lag(actual) OVER in_order AS prior_actual, previous AS restated_actual,
       previous - lag(actual) OVER in_order AS revision
FROM releases WHERE currency <> 'Unknown' AND title <> ''
WINDOW in_order AS (PARTITION BY currency, title ORDER BY datetime_utc, event_id)
QUALIFY abs(revision) > 1e-9
"""

NEWS_CLUSTERS = f"""{WITH_RELEASES}, spaced AS (
    SELECT *, datetime_utc - lag(datetime_utc) OVER (PARTITION BY currency ORDER BY datetime_utc)
                  AS pause
    FROM releases WHERE currency <> 'Unknown' AND impact_level IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
                  OVER (PARTITION BY currency ORDER BY datetime_utc) AS burst
    FROM spaced
)
SELECT currency, min(datetime_utc) AS start_time, max(datetime_utc) AS end_time,
       count(*) AS n_releases, count(*) FILTER (impact_level = 'high') AS n_high,
       count(*) FILTER (surprise > 0) - count(*) FILTER (surprise < 0) AS net_beats
FROM numbered GROUP BY currency, burst
"""

SURPRISE_MOVE_CORRELATION = f"""{WITH_GOLD}
SELECT pair, currency, title, n_rows,
       if(varies, correlation, NULL) AS correlation, if(varies, slope, NULL) AS slope
FROM (
    SELECT pair, currency, title, count(*) AS n_rows, corr(move, surprise) AS correlation,
           regr_slope(move, surprise) AS slope,
           least(max(surprise) - min(surprise), max(move) - min(move)) >= 1e-9 AS varies
    FROM gold WHERE surprise IS NOT NULL AND move IS NOT NULL GROUP BY ALL
)
"""

TOP_MARKET_MOVERS = f"""{WITH_GOLD}
SELECT pair,
       (row_number() OVER (
           PARTITION BY pair ORDER BY round(mean_move_bp, 6) DESC, currency, title
       ))::INT AS rank,
       currency, title, n_rows, mean_move_bp, max_move_bp
FROM (
    SELECT pair, currency, title, count(*) AS n_rows,
           avg(10000 * abs(move) / open) AS mean_move_bp,
           max(10000 * abs(move) / open) AS max_move_bp
    FROM gold WHERE open > 0 AND close > 0 GROUP BY ALL HAVING count(*) >= 6
)
QUALIFY rank <= 10
"""

REACTION_ROLLUP = f"""{WITH_GOLD}
SELECT (3 - grouping(currency) - grouping(impact_level) - grouping(event_year))::INT AS depth,
       currency, impact_level, event_year, count(*) AS n_rows,
       count(DISTINCT event_id) AS n_releases, count(DISTINCT pair) AS n_pairs,
       avg(10000 * abs(move) / open) AS mean_move_bp, avg((move > 0)::DOUBLE) AS up_share
FROM (SELECT *, year(datetime_utc)::INT AS event_year FROM gold WHERE open > 0 AND close > 0)
GROUP BY ROLLUP (currency, impact_level, event_year) HAVING count(*) > 0
"""

EVENT_WINDOW_RETURNS = f"""{WITH_RELEASES_AND_BARS}
SELECT currency,
       CASE sign(surprise) WHEN 1 THEN 'beat' WHEN 0 THEN 'inline' ELSE 'miss' END AS outcome,
       offset_hours::INT AS offset_hours, count(*) AS n_returns,
       avg(side * 10000 * ln(near.close / anchored.open)) AS mean_return_bp
FROM (
    SELECT currency, surprise, pair, open, timestamp, if(currency = base, 1, -1) AS side,
           unnest(generate_series(-3, 6)) AS offset_hours
    FROM releases JOIN hourly ON timestamp = event_hour AND currency IN (base, quote)
    WHERE surprise IS NOT NULL AND impact_level IS NOT NULL
) anchored
JOIN hourly near
  ON near.pair = anchored.pair AND near.timestamp = anchored.timestamp + to_hours(offset_hours)
GROUP BY ALL
"""

NEWS_VERSUS_QUIET_HOURS = f"""{WITH_RELEASES_AND_BARS}, labelled AS (
    SELECT *, (
        SELECT coalesce(min(impact_level), 'quiet') FROM releases
        WHERE event_hour = timestamp AND currency IN (base, quote)
    ) AS news_level
    FROM hourly
), levels AS (
    SELECT pair, news_level, count(*) AS n_hours, avg(10000 * (high - low) / open) AS mean_range_bp
    FROM labelled GROUP BY ALL
)
SELECT levels.*, levels.mean_range_bp / quiet.mean_range_bp AS ratio_to_quiet
FROM levels LEFT JOIN levels quiet
  ON quiet.pair = levels.pair AND quiet.news_level = 'quiet' AND quiet.mean_range_bp > 0
"""
