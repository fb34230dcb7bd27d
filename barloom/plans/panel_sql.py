"""Reference SQL for the panel jobs."""

from barloom.plans.market_sql import MEMBERS_CTE, PANEL_CTE, file_bars


def _horizon_return_sql(days: int) -> str:
    future_price = f"lead(price, {days}) OVER w"
    return f"""
        CASE WHEN {future_price} IS NULL OR (price = 0 AND {future_price} = 0) THEN 0
             WHEN price = 0 THEN sign({future_price}) * 'infinity'::DOUBLE
             ELSE ({future_price} - price) / price END"""


LABELLED_PANEL_CTE = f"""{PANEL_CTE},
ahead AS (
    SELECT *, [{",".join(_horizon_return_sql(days) for days in range(1, 8))}] AS moves
    FROM panel
    WINDOW w AS (PARTITION BY list_name, symbol ORDER BY bar_date)
),
labelled AS (
    SELECT *,
        CASE WHEN moves[1] > 0.02 THEN 'buy' WHEN moves[1] < -0.02 THEN 'sell' ELSE 'hold' END AS label,
        list_position([abs(move) > 0.02 FOR move IN moves], true) AS deciding_horizon,
        list_bool_or([isinf(move) FOR move IN moves]) AS is_dropped
    FROM ahead
)"""

PRICE_PANEL_EXPORT = f"""
WITH {PANEL_CTE}
SELECT list_name, bar_date, symbol,
    dense_rank() OVER (PARTITION BY list_name ORDER BY member_no)::INT AS column_pos, adjclose
FROM panel
"""

PRICE_PANEL_BY_LINE = f"""
WITH {file_bars(indexed=False)}, {MEMBERS_CTE},
priced AS (SELECT * FROM members JOIN file_lines USING (symbol) WHERE list_contains(header, 'adjclose'))
SELECT list_name, line_no, symbol,
    dense_rank() OVER (PARTITION BY list_name ORDER BY member_no)::INT AS column_pos,
    if(isfinite(adjclose), adjclose, NULL) AS adjclose
FROM (SELECT DISTINCT list_name, symbol, member_no FROM priced)
JOIN (SELECT DISTINCT list_name, line_no FROM priced) USING (list_name)
LEFT JOIN file_lines USING (symbol, line_no)
"""

PANEL_ZERO_FILLED = f"""
WITH {PANEL_CTE}
SELECT list_name, symbol, bar_date, price, adjclose IS NULL AS was_missing FROM panel
"""

HORIZON_RETURNS = f"""
WITH {LABELLED_PANEL_CTE}
SELECT list_name, symbol, bar_date, {", ".join(f"moves[{n}] AS return_{n}" for n in range(1, 8))}
FROM labelled
"""

TRADE_LABELS = f"""
WITH {LABELLED_PANEL_CTE}
SELECT list_name, symbol, bar_date, label,
    CASE sign(moves[deciding_horizon]) WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' ELSE 'hold' END AS label_7,
    deciding_horizon
FROM labelled
"""

LABEL_SPREAD = f"""
WITH {LABELLED_PANEL_CTE}
SELECT list_name, symbol,
    count(*) FILTER (label = 'buy') AS n_buy,
    count(*) FILTER (label = 'sell') AS n_sell,
    count(*) FILTER (label = 'hold') AS n_hold,
    count(*) FILTER (is_dropped) AS n_dropped
FROM labelled
GROUP BY ALL
"""
