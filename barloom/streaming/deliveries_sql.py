"""Reference SQL for the output of the delivery streams after all input has been processed."""

from barloom.plans.market_sql import (
    BARS_CTE,
    CANDLE_AGGS,
    INDICATORS,
    features,
    touch_condition,
)

STREAM_BAR_UPSERT = f"WITH {BARS_CTE} SELECT * FROM bars"

STREAM_LATEST_INDICATORS = f"""
WITH {BARS_CTE}, {features()}
SELECT symbol, bar_date, close_price, {INDICATORS}, is_touch
FROM features
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)
"""

STREAM_TOUCH_ALERTS = f"""
WITH {BARS_CTE},
history AS (
    SELECT symbol, bar_date,
        list(close_price) OVER (
            PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        ) AS closes
    FROM bars
),
tested AS (
    SELECT symbol, bar_date, bar_id, close_price, (list_sum(closes[2:]) + close_price) / 20 AS average
    FROM deliveries JOIN history USING (symbol, bar_date)
    WHERE list_count(closes) = 20 AND close_price > closes[1]
)
SELECT symbol, bar_date, count(*) AS n_alerts, min(bar_id) AS first_bar_id,
    arg_min(close_price, bar_id) AS close_price, arg_min(average, bar_id) AS sma20
FROM tested
WHERE {touch_condition("tested.close_price", "average")}
GROUP BY symbol, bar_date
"""

STREAM_CANDLES = f"""
WITH {BARS_CTE}
SELECT symbol, time_bucket(INTERVAL 10 DAY, bar_date, DATE '1970-01-01') AS bucket_start, {CANDLE_AGGS}
FROM bars
GROUP BY ALL
"""

STREAM_LOAD_MONITOR = """
SELECT loaded_at::DATE AS load_date, hour(loaded_at)::INT AS load_hour,
    count(*) AS n_deliveries,
    count(*) FILTER (symbol IS NULL OR bar_date IS NULL) AS n_unkeyed,
    count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price)) AS n_unpriced,
    count(*) FILTER (loaded_at::DATE > bar_date) AS n_late,
    max(loaded_at::DATE - bar_date)::INT AS max_delay_days
FROM (SELECT DISTINCT * FROM daily_bars)
GROUP BY ALL
"""
