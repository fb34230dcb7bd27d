"""SQL equivalents of the indicator jobs."""

from barloom.plans.market_sql import BARS_CTE, INDICATORS, features

_FROM_FEATURES = f"WITH {BARS_CTE}, {features()} FROM features SELECT symbol, bar_date"

MOVING_AVERAGES = f"{_FROM_FEATURES}, close_price, sma20, sma50, sma20_uptrend"

RETURNS_GAIN_LOSS = f"{_FROM_FEATURES}, returns, gain, loss"

RELATIVE_STRENGTH = f"{_FROM_FEATURES}, avg_gain, avg_loss, rsi"

TECHNICAL_FEATURES = f"{_FROM_FEATURES}, close_price, {INDICATORS}"

FORWARD_LABELS = f"{_FROM_FEATURES}, future_returns, label"

TECHNICAL_FEATURES_NEWEST_FIRST = f"""
WITH {BARS_CTE}, {features(direction="DESC")}
SELECT symbol, bar_date, close_price, {INDICATORS}, future_returns, label FROM features
"""

FEATURES_INCREMENTAL_UPDATE = f"""
WITH {BARS_CTE}, {features()},
arrivals AS (
    SELECT symbol, bar_date, min(loaded_at) >= TIMESTAMP '2024-12-24' AS is_new
    FROM deliveries
    GROUP BY ALL
)
SELECT symbol, bar_date, close_price, {INDICATORS}, is_new
FROM features JOIN arrivals USING (symbol, bar_date)
"""
