"""Reference SQL for the output of the download streams after all input has been processed."""

from barloom.plans.history_sql import LANDED_CTE
from barloom.plans.market_sql import features
from barloom.plans.screen_sql import SCORED_BARS

STREAM_FETCH_JOIN = """
SELECT f.fetch_id, symbol, outcome, count(DISTINCT row_id) AS n_rows,
    min(bar_date) AS first_date, max(bar_date) AS last_date
FROM fetch_log f
LEFT JOIN fetched_bars b
    ON b.fetch_id = f.fetch_id AND landed_at BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
GROUP BY ALL
"""

SCORED_DOWNLOADS = f"""
WITH trained AS ({SCORED_BARS}), {LANDED_CTE}, {features("landed", series="fetch_id")}
SELECT fetch_id, symbol, bar_date, sma20_uptrend, returns, rsi
FROM features
WHERE symbol IN (SELECT symbol FROM trained)
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY fetch_id) AND sma50 + returns + rsi IS NOT NULL
"""
