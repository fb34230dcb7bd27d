"""Reference SQL for the screen job outputs that do not depend on a trained model."""

from barloom.plans.market_sql import (
    BARS_CTE,
    IN_180_DAYS,
    IS_LISTED,
    VALUE_COLUMNS,
    features,
    file_bars,
)

_RECENT_FEATURES_CTE = (
    f"{BARS_CTE}, {features(f'(FROM bars WHERE {IN_180_DAYS} AND {IS_LISTED})')}"
)
_RECENT_FILE_BARS = f"(FROM file_bars WHERE {IN_180_DAYS} AND {IS_LISTED})"
_HAS_INDICATORS = "sma20 + sma50 + returns + rsi IS NOT NULL"
_IS_TRAINING_ROW = f"{_HAS_INDICATORS} AND {VALUE_COLUMNS.replace(',', ' +')} + future_returns IS NOT NULL"

SCREEN_TRAINING_ROWS = f"""
WITH {_RECENT_FEATURES_CTE}
SELECT symbol, bar_date, sma20_uptrend, returns, rsi, label FROM features WHERE {_IS_TRAINING_ROW}
"""

SMA_TOUCH_LATEST = f"""
WITH {_RECENT_FEATURES_CTE}
SELECT symbol, bar_date, close_price, sma20, abs(close_price - sma20) AS distance_to_sma20, is_touch
FROM features
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)
"""

SCORED_BARS = f"""
WITH {_RECENT_FEATURES_CTE}
SELECT symbol,
    count(*) FILTER ({_IS_TRAINING_ROW}) OVER (PARTITION BY symbol) AS n_rows,
    (n_rows + 4) // 5 AS n_test,
    bar_date AS closing_date, close_price, sma20, is_touch
FROM features
WHERE {_HAS_INDICATORS}
QUALIFY n_rows >= 2 AND bar_date = max(bar_date) OVER (PARTITION BY symbol)
"""

TOUCHES_NEWEST_FIRST = f"""
WITH {file_bars(indexed=False)}, {features(_RECENT_FILE_BARS, "DESC")}
SELECT symbol, close_price AS current_price, sma20, close_price > sma20 AS is_above_sma20,
    close_price - sma20 AS distance_to_sma20, bar_date::VARCHAR AS closing_date
FROM features
WHERE {_IS_TRAINING_ROW}
WINDOW w AS (PARTITION BY symbol)
QUALIFY count(*) OVER w >= 2 AND bar_date = min(bar_date) OVER w AND is_touch
"""

SCREEN_SYMBOL_STATUS = f"""
WITH {file_bars(indexed=False)}, {features(_RECENT_FILE_BARS)},
counts AS (
    SELECT symbol, count(bar_date) AS n_bars, count(*) FILTER ({_IS_TRAINING_ROW}) AS n_rows
    FROM (SELECT DISTINCT symbol FROM symbol_lists WHERE symbol IS NOT NULL)
    LEFT JOIN features USING (symbol)
    GROUP BY symbol
)
SELECT symbol,
    CASE WHEN symbol IN (SELECT symbol FROM file_lines WHERE is_bad) THEN 'bad_data'
         WHEN n_bars = 0 THEN 'no_data' WHEN n_rows < 2 THEN 'too_short' ELSE 'ok' END AS status,
    n_bars, n_rows
FROM counts
"""
