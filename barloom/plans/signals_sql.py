"""Reference SQL for the signal analysis jobs."""

from barloom.plans.market_sql import (
    PAYLOADS_CTE,
    BARS_CTE,
    MEMBERS_CTE,
    features,
    touch_condition,
)

_OUTCOME_AGGS = "sum(label)::BIGINT AS n_hits, avg(label) AS hit_rate, avg(future_returns) AS mean_return"


def _rule_variant_sql(sma_bars: int, horizon: int) -> str:
    return f"""
    SELECT {sma_bars} AS sma_bars, {horizon} AS horizon, close_price,
        avg(close_price) OVER (w ROWS {sma_bars - 1} PRECEDING) AS sma,
        count(close_price) OVER (w ROWS {sma_bars} PRECEDING) = {sma_bars + 1}
            AND close_price > lag(close_price, {sma_bars}) OVER w AS is_rising,
        lead(close_price, {horizon}) OVER w / nullif(close_price, 0) - 1 AS outcome
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)"""


SMA_TOUCH_HISTORY = f"""
WITH {BARS_CTE}, {features()}
SELECT symbol, bar_date, close_price, sma20, close_price - sma20 AS distance_to_sma20,
    (bar_no - lag(bar_no) OVER (PARTITION BY symbol ORDER BY bar_date))::INT AS bars_since_touch,
    future_returns
FROM features
WHERE is_touch
"""

TOUCH_SIGNAL_OUTCOMES = f"""
WITH {BARS_CTE}, {features()}
SELECT date_trunc('month', bar_date)::DATE AS month_start, is_touch, count(*) AS n_bars, {_OUTCOME_AGGS}
FROM features
WHERE future_returns IS NOT NULL
GROUP BY ALL
"""

TOUCH_RULE_SWEEP = f"""
WITH {BARS_CTE},
variants AS ({" UNION ALL".join(_rule_variant_sql(n, h) for n in (10, 20, 50) for h in (1, 5, 10))}),
settings AS (
    SELECT *, unnest([1, 5, 10]) AS horizon
    FROM (SELECT *, unnest([50, 100, 200]) AS proximity_bp FROM (SELECT unnest([10, 20, 50]) AS sma_bars))
)
SELECT s.*, count(outcome) AS n_signals, count(*) FILTER (outcome > 0.02) AS n_hits,
    avg(outcome) AS mean_return
FROM settings s
LEFT JOIN variants v ON v.sma_bars = s.sma_bars AND v.horizon = s.horizon AND is_rising
    AND {touch_condition("close_price", "sma", "proximity_bp / 10000")}
GROUP BY ALL
"""

RSI_BAND_HIT_RATES = f"""
WITH {BARS_CTE}, {features()}
SELECT least(floor(round(rsi, 6) / 10) * 10, 90)::INT AS rsi_band, sma20_uptrend,
    count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols, {_OUTCOME_AGGS}
FROM features
WHERE rsi IS NOT NULL AND future_returns IS NOT NULL
GROUP BY ALL
"""

SMA_CROSSOVERS = f"""
WITH {BARS_CTE}, {features()}
SELECT symbol, bar_date, if(is_above, 'up', 'down') AS direction, sma20, sma50
FROM (SELECT *, sma20 - sma50 > 1e-9 * abs(sma50) AS is_above FROM features)
QUALIFY is_above <> lag(is_above) OVER (PARTITION BY symbol ORDER BY bar_date)
"""

UPTREND_STREAKS = f"""
WITH {BARS_CTE}, {features()},
runs AS (
    SELECT *, max(bar_date) OVER (PARTITION BY symbol) AS newest,
        bar_no - row_number() OVER (PARTITION BY symbol, sma20_uptrend ORDER BY bar_date) AS run
    FROM features
)
SELECT symbol, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*) AS n_bars,
    arg_max(close_price, bar_date) / nullif(arg_min(close_price, bar_date), 0) - 1 AS streak_return,
    max(bar_date) = newest AS is_open
FROM runs
WHERE sma20_uptrend = 1
GROUP BY symbol, run, newest
"""

TOUCHES_BY_MEMBERSHIP = f"""
WITH {BARS_CTE}, {features()}, {PAYLOADS_CTE},
in_force AS (
    SELECT index_name, bar_date, max(payload_id) AS payload_id
    FROM usable JOIN (SELECT DISTINCT bar_date FROM bars) ON fetched_on < bar_date
    GROUP BY ALL
)
SELECT index_name, symbol, bar_date, payload_id, close_price, future_returns
FROM in_force JOIN holdings USING (index_name, payload_id) JOIN features USING (symbol, bar_date)
WHERE is_touch
"""

TOUCH_AS_KNOWN = f"""
WITH {BARS_CTE}, {features()},
known AS (
    SELECT t.symbol, t.bar_date, d.bar_date AS seen_date, arg_max_null(d.close_price, d.bar_id) AS seen_close
    FROM bars t
    JOIN deliveries d ON d.symbol = t.symbol AND d.bar_date <= t.bar_date AND d.loaded_at::DATE <= t.bar_date
    GROUP BY ALL
),
seen_then AS (
    SELECT symbol, bar_date,
        list(seen_close ORDER BY seen_date DESC)[:21] AS closes,
        closes[1] AS close_then,
        list_count(closes) = 21 AND closes[1] > closes[21]
            AND {touch_condition("closes[1]", "list_avg(closes[:20])")} AS was_touch
    FROM known
    GROUP BY symbol, bar_date
    HAVING max(seen_date) = bar_date
)
SELECT symbol, bar_date, coalesce(was_touch, false) AS touch_then, is_touch AS touch_now,
    close_then, close_price AS close_now
FROM features LEFT JOIN seen_then USING (symbol, bar_date)
WHERE was_touch OR is_touch
"""

SORTED_MONTHLY_FEATURES = f"""
WITH {BARS_CTE}, {features()}
SELECT date_trunc('month', bar_date)::DATE AS month_start, feature, list(value ORDER BY value) AS sorted
FROM (UNPIVOT features ON returns, rsi, future_returns INTO NAME feature VALUE value)
GROUP BY ALL
"""

_TRADES_CTE = f"""RECURSIVE {BARS_CTE}, {features()},
exits AS (
    SELECT t.symbol, t.bar_date AS entry_date, later.bar_date AS exit_date, later.close_price AS exit_price,
        (later.bar_no - t.bar_no)::INT AS bars_held,
        (later.close_price - t.close_price) / t.close_price AS trade_return,
        CASE WHEN trade_return > 0.02 THEN 'gain' WHEN trade_return < -0.02 THEN 'loss'
             WHEN bars_held >= 7 THEN 'time' END AS reason
    FROM features t JOIN features later ON later.symbol = t.symbol AND later.bar_no > t.bar_no
    WHERE t.is_touch AND later.close_price > 0 AND reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.symbol, t.bar_date ORDER BY later.bar_date) = 1
),
chances AS (
    SELECT symbol, entry_date, entry_price, exit_date, exit_price, coalesce(reason, 'open') AS exit_reason,
        bars_held, trade_return
    FROM (SELECT symbol, bar_date AS entry_date, close_price AS entry_price FROM features WHERE is_touch)
    LEFT JOIN exits USING (symbol, entry_date)
),
taken AS (
    SELECT symbol, min(entry_date) AS entry_date FROM chances GROUP BY symbol
    UNION ALL
    SELECT last.symbol, min(next.entry_date)
    FROM taken JOIN chances last USING (symbol, entry_date)
    JOIN chances next ON next.symbol = last.symbol AND next.entry_date > last.exit_date
    GROUP BY last.symbol
),
trades AS (SELECT * FROM chances JOIN taken USING (symbol, entry_date))"""

TOUCH_TRADE_LEDGER = f"WITH {_TRADES_CTE} SELECT * FROM trades"

LIST_PORTFOLIO_BACKTEST = f"""
WITH {_TRADES_CTE}, {MEMBERS_CTE},
growths AS (
    SELECT symbol, bar_date,
        close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS growth,
        EXISTS (
            FROM trades t
            WHERE t.symbol = bars.symbol
                AND bar_date > entry_date AND bar_date <= coalesce(exit_date, bar_date)
        ) AS is_held
    FROM bars
    WHERE close_price > 0
),
curves AS (
    SELECT list_name, bar_date, count(*) AS n_bars, count(*) FILTER (is_held) AS n_held,
        product(coalesce(avg(growth) FILTER (is_held), 1)) OVER w AS equity,
        product(avg(growth)) OVER w AS benchmark_equity
    FROM members JOIN growths USING (symbol)
    WHERE growth IS NOT NULL
    GROUP BY list_name, bar_date
    WINDOW w AS (PARTITION BY list_name ORDER BY bar_date)
)
SELECT list_name, bar_date, n_bars, n_held, equity,
    equity / greatest(1, max(equity) OVER (PARTITION BY list_name ORDER BY bar_date)) AS share_of_peak,
    benchmark_equity
FROM curves
"""
