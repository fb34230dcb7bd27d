"""Reference SQL for the price store's views and audits."""

from barloom.plans.market_sql import (
    BARS_CTE,
    CANDLE_AGGS,
    FINITE_VALUES,
    IN_180_DAYS,
    IS_LISTED,
    PRICES,
    VALUE_COLUMNS,
    ten_day_candles_cte,
)

_CHANGED_FIELDS = ", ".join(
    f"if({column} IS DISTINCT FROM lag({column}) OVER w, '{column}', NULL)"
    for column in VALUE_COLUMNS.split(", ")
)

LOOKBACK_BARS = f"""
WITH {BARS_CTE}
SELECT symbol, bar_date,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC)::INT AS recency, {VALUE_COLUMNS}
FROM bars
WHERE {IN_180_DAYS} AND {IS_LISTED}
"""

LATEST_BARS = f"""
WITH {BARS_CTE}
SELECT symbol, bar_date, {VALUE_COLUMNS}, (DATE '2024-12-31' - bar_date)::INT AS days_stale
FROM bars
WHERE bar_date <= DATE '2024-12-31'
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)
"""

RESAMPLE_CANDLES = (
    f"WITH {BARS_CTE}, {ten_day_candles_cte('bars')} SELECT * FROM candles"
)

CALENDAR_CANDLES = f"""
WITH {BARS_CTE}
SELECT symbol, grain, date_trunc(grain, bar_date)::DATE AS period_start, {CANDLE_AGGS}
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM bars)
GROUP BY ALL
"""

BAR_QUALITY_AUDIT = f"""
SELECT symbol,
    count(*) AS n_rows,
    count(DISTINCT bar_id) AS n_deliveries,
    count(DISTINCT bar_id) FILTER (bar_date IS NULL) AS n_undated,
    count(DISTINCT bar_id) FILTER ({" + ".join(PRICES)} + volume IS NULL) AS n_incomplete,
    count(DISTINCT bar_id) FILTER ({" <= 0 OR ".join(PRICES)} <= 0) AS n_non_positive,
    count(DISTINCT bar_id) FILTER (high_price < low_price) AS n_inverted,
    count(DISTINCT bar_id) FILTER (volume < 0) AS n_negative_volume,
    count(DISTINCT bar_id) FILTER (loaded_at::DATE > bar_date) AS n_late
FROM (SELECT bar_id, symbol, bar_date, loaded_at, {FINITE_VALUES} FROM daily_bars)
GROUP BY symbol
"""

HISTORY_GAPS = f"""
WITH {BARS_CTE},
priced AS (
    SELECT symbol, lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS earlier, bar_date AS later
    FROM bars
    WHERE close_price IS NOT NULL
)
SELECT symbol, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS n_sessions
FROM priced JOIN (SELECT DISTINCT bar_date FROM bars) ON earlier < bar_date AND bar_date < later
GROUP BY symbol, later
"""

BAR_REVISION_LOG = f"""
WITH {BARS_CTE}
SELECT bar_id, symbol, bar_date,
    row_number() OVER w AS version_no,
    lag(bar_id) OVER w AS previous_bar_id,
    concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields,
    lag(close_price) OVER w AS old_close,
    close_price AS new_close
FROM deliveries
WINDOW w AS (PARTITION BY symbol, bar_date ORDER BY bar_id)
QUALIFY version_no > 1 AND changed_fields <> ''
"""

ADJUSTMENT_EVENTS = f"""
WITH {BARS_CTE}
SELECT symbol, bar_date, lag(bar_date) OVER w AS previous_date, factor,
    factor / lag(factor) OVER w - 1 AS factor_change
FROM (SELECT *, adjclose / close_price AS factor FROM bars WHERE adjclose > 0 AND close_price > 0)
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
QUALIFY abs(factor_change) > 0.001
"""

EXACT_COVERAGE_COUNTS = """
SELECT period, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
    count(DISTINCT (symbol, bar_date)) AS n_bars
FROM (
    SELECT *, unnest([strftime(bar_date, '%Y-%m'), strftime(bar_date, '%Y'), 'all']) AS period
    FROM daily_bars
    WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
)
GROUP BY period
"""
