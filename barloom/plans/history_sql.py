"""SQL equivalents of the price store jobs."""

from barloom.plans.market_sql import (
    BARS_CTE,
    FINITE_VALUES,
    IN_180_DAYS,
    IN_1825_DAYS,
    IS_LISTED,
    VALUE_COLUMNS,
)

LANDED_CTE = f"""
landed AS (
    SELECT symbol, bar_date, {FINITE_VALUES}, fetch_id, lookback_days
    FROM fetched_bars JOIN fetch_log USING (fetch_id)
    WHERE outcome = 'ok' AND bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, bar_date ORDER BY row_id DESC) = 1
)"""

_SAME_VALUES = " AND ".join(
    f"s.{v} IS NOT DISTINCT FROM f.{v}" for v in VALUE_COLUMNS.split(", ")
)


def _latest_download_cte(lookback_days: int, date_predicate: str) -> str:
    return f"""
downloads AS (
    SELECT symbol, bar_date, {VALUE_COLUMNS}, fetch_id
    FROM landed
    WHERE lookback_days = {lookback_days} AND {date_predicate} AND {IS_LISTED}
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY symbol)
)"""


BAR_STORE_BUILD = f"""
WITH {BARS_CTE}
SELECT *
FROM bars
JOIN (SELECT symbol, bar_date, count(*) AS deliveries FROM deliveries GROUP BY ALL) USING (symbol, bar_date)
"""

HISTORY_REFRESH = f"""
WITH {BARS_CTE}, {LANDED_CTE}, {_latest_download_cte(180, IN_180_DAYS)}
SELECT * FROM downloads
UNION ALL
SELECT symbol, bar_date, {VALUE_COLUMNS}, NULL FROM bars WHERE symbol NOT IN (SELECT symbol FROM downloads)
"""

HISTORY_REFRESH_RESUME = f"""
WITH histories AS (
    SELECT symbol, max(fetch_id) AS fetch_id, count(*) AS n,
        min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM ({HISTORY_REFRESH})
    GROUP BY symbol
),
failures AS (
    SELECT symbol, count(DISTINCT fetch_id) AS n_failed
    FROM fetch_log
    WHERE lookback_days = 180 AND outcome IS DISTINCT FROM 'ok'
    GROUP BY symbol
)
SELECT symbol,
    CASE WHEN fetch_id IS NOT NULL THEN 'replaced' WHEN n > 0 THEN 'kept' ELSE 'missing' END AS result,
    fetch_id, coalesce(n_failed, 0) AS failed_fetches, coalesce(n, 0) AS n_bars, first_date, last_date
FROM (SELECT DISTINCT symbol FROM symbol_lists WHERE symbol IS NOT NULL)
LEFT JOIN histories USING (symbol)
LEFT JOIN failures USING (symbol)
"""

HISTORY_BACKFILL = f"""
WITH {LANDED_CTE}, {_latest_download_cte(1825, IN_1825_DAYS)}
SELECT * EXCLUDE (fetch_id) FROM downloads
"""

BARS_UPSERT = f"""
WITH {BARS_CTE}, {LANDED_CTE},
incoming AS (
    SELECT symbol, bar_date, {VALUE_COLUMNS}
    FROM landed
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetch_id DESC) = 1
)
SELECT f.*,
    CASE WHEN s.bar_id IS NULL THEN 'inserted' WHEN {_SAME_VALUES} THEN 'unchanged' ELSE 'updated' END
        AS change
FROM incoming f LEFT JOIN bars s USING (symbol, bar_date)
UNION ALL
SELECT symbol, bar_date, {VALUE_COLUMNS}, 'unchanged' FROM bars ANTI JOIN incoming USING (symbol, bar_date)
"""

FEED_RECONCILIATION = f"""
WITH {BARS_CTE}, {LANDED_CTE},
newest AS (SELECT symbol, max(fetch_id) AS fetch_id FROM fetch_log WHERE outcome = 'ok' GROUP BY symbol),
compared AS (
    SELECT symbol, abs(s.adjclose - f.adjclose) AS difference,
        CASE WHEN s.bar_id IS NULL THEN 'fetched' WHEN f.fetch_id IS NULL THEN 'stored'
             WHEN {_SAME_VALUES} THEN 'same' ELSE 'changed' END AS side
    FROM (SELECT * FROM bars WHERE {IN_180_DAYS}) s
    FULL JOIN (SELECT * FROM landed SEMI JOIN newest USING (fetch_id) WHERE {IN_180_DAYS}) f
        USING (symbol, bar_date)
)
SELECT symbol, fetch_id,
    count(*) FILTER (side = 'same') AS n_same,
    count(*) FILTER (side = 'changed') AS n_changed,
    count(*) FILTER (side = 'stored') AS n_only_stored,
    count(*) FILTER (side = 'fetched') AS n_only_fetched,
    max(difference) AS max_adjclose_diff
FROM newest LEFT JOIN compared USING (symbol)
GROUP BY symbol, fetch_id
"""

DOWNLOAD_QUEUE = f"""
WITH {LANDED_CTE}, {_latest_download_cte(180, IN_180_DAYS)},
listed AS (
    SELECT symbol, max(fetch_id) AS last_good_fetch_id
    FROM symbol_lists LEFT JOIN downloads USING (symbol)
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT listed.symbol,
    CASE WHEN fetch_id IS NULL THEN 'never_tried' WHEN outcome IS NULL THEN 'unfinished'
         WHEN outcome = 'ok' THEN 'no_rows' ELSE 'failed' END AS reason,
    count(DISTINCT fetch_id) OVER (PARTITION BY listed.symbol) AS n_attempts,
    error_text AS last_error,
    last_good_fetch_id
FROM listed
LEFT JOIN fetch_log f
    ON f.symbol = listed.symbol AND lookback_days = 180 AND coalesce(fetch_id > last_good_fetch_id, true)
WHERE fetch_id IS NOT NULL OR last_good_fetch_id IS NULL
QUALIFY row_number() OVER (PARTITION BY listed.symbol ORDER BY fetch_id DESC) = 1
"""
