"""Reference SQL for the cross-asset training data."""

from barloom.plans.panel_sql import LABELLED_PANEL_CTE

_FEATURE_CELLS = f"""{LABELLED_PANEL_CTE},
examples AS (
    SELECT list_name, symbol AS target, bar_date, label FROM labelled WHERE member_no <= 4 AND NOT is_dropped
),
feature_cells AS (
    SELECT list_name, target, bar_date, label, symbol, member_no,
        CASE WHEN lag(price) OVER w <> 0 THEN price / lag(price) OVER w - 1
             WHEN lag(price) OVER w = 0 AND price <> 0 THEN 0 END AS move
    FROM examples JOIN panel USING (list_name, bar_date)
    WINDOW w AS (PARTITION BY list_name, target, symbol ORDER BY bar_date)
)"""

CROSS_ASSET_DATASET = f"""
WITH {_FEATURE_CELLS}
SELECT list_name, target, bar_date, label, list(move ORDER BY member_no) AS features
FROM feature_cells
GROUP BY ALL
"""

CROSS_ASSET_IMPUTED = f"""
WITH {_FEATURE_CELLS}
SELECT list_name, target, bar_date, symbol,
    coalesce(move, avg(move) OVER (PARTITION BY list_name, target, symbol)) AS feature_value,
    move IS NULL AS was_imputed
FROM feature_cells
QUALIFY feature_value IS NOT NULL
"""
