"""Brute-force reference SQL for the co-movement jobs."""

from barloom.plans.market_sql import (
    BARS_CTE,
    IN_180_DAYS,
    IN_1825_DAYS,
    MEMBERS_CTE,
    features,
)
from barloom.plans.panel_sql import PRICE_PANEL_BY_LINE, PRICE_PANEL_EXPORT


def _pearson_sql(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


def _correlation_matrix_sql(panel_query: str, join_key: str, count_alias: str) -> str:
    return f"""
WITH cells AS ({panel_query}),
columns_kept AS (SELECT DISTINCT list_name, symbol FROM cells),
priced AS (SELECT * FROM cells WHERE adjclose IS NOT NULL),
pairs AS (
    SELECT list_name, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
        {_pearson_sql("a.adjclose", "b.adjclose")} AS corr
    FROM priced a JOIN priced b USING (list_name, {join_key})
    GROUP BY ALL
)
SELECT list_name, symbol_a, symbol_b, coalesce(n, 0) AS {count_alias}, corr
FROM columns_kept a(list_name, symbol_a)
JOIN columns_kept b(list_name, symbol_b) USING (list_name)
LEFT JOIN pairs USING (list_name, symbol_a, symbol_b)
"""


def _member_returns_cte(date_filter: str) -> str:
    return f"""{BARS_CTE}, {MEMBERS_CTE},
moves AS (
    SELECT symbol, bar_date,
        adjclose / nullif(lag(adjclose) OVER w, 0) - 1 AS move,
        lead(adjclose) OVER w / nullif(adjclose, 0) - 1 AS next_move
    FROM bars
    WHERE {date_filter}
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
),
member_moves AS (SELECT * FROM members JOIN moves USING (symbol))"""


def _return_pairs_cte(return_col: str) -> str:
    return f"""
pairs AS (
    SELECT list_name, a.symbol, b.symbol AS partner, count(*) AS n_dates,
        {_pearson_sql(f"a.{return_col}", "b.move")} AS corr
    FROM member_moves a JOIN member_moves b USING (list_name, bar_date)
    WHERE a.{return_col} IS NOT NULL AND b.move IS NOT NULL
    GROUP BY ALL
    HAVING n_dates >= 60 AND corr IS NOT NULL
)"""


CORRELATION_MATRIX = _correlation_matrix_sql(PRICE_PANEL_EXPORT, "bar_date", "n_dates")

CORRELATION_MATRIX_BY_LINE = _correlation_matrix_sql(
    PRICE_PANEL_BY_LINE, "line_no", "n_lines"
)

TOP_CORRELATED_PEERS = f"""
WITH {_member_returns_cte(IN_1825_DAYS)}, {_return_pairs_cte("move")}
SELECT list_name, symbol,
    row_number() OVER (PARTITION BY list_name, symbol ORDER BY round(corr, 9) DESC, partner)::INT
        AS peer_rank,
    partner AS peer, n_dates, corr
FROM pairs
WHERE symbol <> partner
QUALIFY peer_rank <= 5
"""

LEAD_LAG_LEADERS = f"""
WITH {_member_returns_cte(IN_1825_DAYS)}, {_return_pairs_cte("next_move")}
SELECT list_name, symbol AS target,
    row_number() OVER (PARTITION BY list_name, symbol ORDER BY round(abs(corr), 9) DESC, partner)::INT
        AS leader_rank,
    partner AS leader, n_dates, corr
FROM pairs
QUALIFY leader_rank <= 3
"""

ROLLING_LIST_CORRELATION = f"""
WITH {_member_returns_cte(IN_1825_DAYS)},
against_list AS (
    SELECT *, avg(move) OVER (PARTITION BY list_name, bar_date) AS market
    FROM member_moves
    WHERE move IS NOT NULL
),
rolled AS (
    SELECT list_name, symbol, bar_date,
        min(move) OVER w < max(move) OVER w AND min(market) OVER w < max(market) OVER w AS both_vary,
        corr(move, market) OVER w AS pearson,
        covar_pop(move, market) OVER w / var_pop(market) OVER w AS slope
    FROM against_list
    WINDOW w AS (PARTITION BY list_name, symbol ORDER BY bar_date ROWS 49 PRECEDING)
    QUALIFY count(*) OVER w = 50
)
SELECT list_name, symbol, bar_date, if(both_vary, pearson, NULL) AS corr, if(both_vary, slope, NULL) AS beta
FROM rolled
"""

LIST_BREADTH = f"""
WITH {BARS_CTE}, {MEMBERS_CTE}, {features()}
SELECT list_name, bar_date,
    count(*) AS n_bars,
    count(*) FILTER (returns > 0) AS n_advancing,
    count(*) FILTER (returns < 0) AS n_declining,
    count(*) FILTER (sma20_uptrend = 1) AS n_uptrend,
    avg(returns) AS mean_return,
    median(returns) AS median_return
FROM members JOIN features USING (symbol)
GROUP BY ALL
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {_member_returns_cte(IN_180_DAYS)}, {_return_pairs_cte("move")},
links AS MATERIALIZED (SELECT DISTINCT symbol, partner FROM pairs WHERE corr >= 0.8),
reached AS (
    SELECT DISTINCT symbol AS origin, symbol FROM member_moves
    UNION
    SELECT origin, partner FROM reached JOIN links USING (symbol)
)
SELECT origin AS symbol, min(symbol) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY origin
"""

NON_CONSTANT_RETURNS = f"""
WITH {_member_returns_cte(IN_180_DAYS)}
SELECT symbol, bar_date, move
FROM moves
WHERE move IS NOT NULL
WINDOW w AS (PARTITION BY symbol)
QUALIFY count(*) OVER w >= 60 AND min(move) OVER w < max(move) OVER w
"""
