"""DuckDB reference SQL for the report queries."""

from ratewake.plans.features_sql import GOLD_EVENT_FEATURES
from ratewake.plans.shared_sql import WITH_MONTHLY

LATEST_GOLD_EVENTS = f"""
SELECT (row_number() OVER (
           ORDER BY event_time DESC, event_name, country NULLS FIRST, currency, impact, actual,
                    forecast NULLS FIRST, pair, candle_open NULLS FIRST, candle_close NULLS FIRST,
                    candle_volatility NULLS FIRST
       ))::INT AS position,
       *, strftime(event_time, '%Y-%m-%d %H:%M') AS event_time_text
FROM ({GOLD_EVENT_FEATURES})
QUALIFY position <= 1000
"""

SURPRISE_SCATTER = f"""
SELECT position, pair, event_name, impact, event_time, surprise_factor, price_change_label
FROM ({LATEST_GOLD_EVENTS})
WHERE surprise_factor IS NOT NULL AND price_change_label IS NOT NULL
"""

LATEST_OUTLOOK = """
SELECT pair, year, current_month, predicted_next_month_trend,
       if(predicted_next_month_trend > 0, 'Bullish', 'Bearish') AS direction,
       printf('%.4f', predicted_next_month_trend) AS move_text,
       strftime(forecast_generated_at::TIMESTAMP, '%Y-%m-%d %H:%M UTC') AS generated_text
FROM predictions
QUALIFY rank() OVER (ORDER BY year DESC, current_month DESC) = 1
"""

PREDICTION_REGISTRY = """
SELECT rank() OVER (ORDER BY year DESC, current_month DESC, pair) AS position,
       pair, current_month, predicted_next_month_trend,
       strftime(forecast_generated_at::TIMESTAMP, '%Y-%m-%d %H:%M UTC') AS generated_text, year
FROM predictions ORDER BY position
"""

_WITH_OUTCOMES = f"""{WITH_MONTHLY}, outcomes AS (
    SELECT pair, year_month AS current_month, target_next_month_trend AS outcome
    FROM monthly WHERE target_next_month_trend IS NOT NULL
)"""

FORECAST_TRACK_RECORD = f"""{_WITH_OUTCOMES}
SELECT pair, year, count(*) AS n_forecasts, count(outcome) AS n_scored,
       avg(abs(predicted_next_month_trend - outcome)) AS mae, avg(abs(outcome)) AS zero_mae,
       avg(((predicted_next_month_trend > 0) = (outcome > 0))::DOUBLE) AS directional_accuracy
FROM (SELECT DISTINCT * FROM predictions) LEFT JOIN outcomes USING (pair, current_month)
GROUP BY ALL
"""

FORECAST_SIGNAL_RETURNS = f"""{_WITH_OUTCOMES}, calls AS (
    SELECT pair, current_month,
           if(arg_max(predicted_next_month_trend, forecast_generated_at) > 0, 1, -1) AS position
    FROM predictions GROUP BY ALL
), gains AS (
    SELECT pair, current_month, position, position * outcome AS gain,
           sum(position * outcome) OVER (PARTITION BY pair ORDER BY current_month)
               AS cumulative_gain
    FROM calls JOIN outcomes USING (pair, current_month)
)
SELECT *, greatest(0, max(cumulative_gain) OVER (PARTITION BY pair ORDER BY current_month))
              - cumulative_gain AS drawdown
FROM gains
"""
