"""SQL definitions of the inputs to the market-wide models."""

from barloom.plans.market_sql import BARS_CTE, features

_COMPLETE_ROWS_CTE = f"{BARS_CTE}, {features()}, complete AS (FROM features WHERE sma50 + returns + rsi IS NOT NULL)"

POOLED_SCORING_ROWS = f"""
WITH {_COMPLETE_ROWS_CTE}
SELECT symbol, bar_date, if(future_returns IS NULL, NULL, label) AS label,
    (SELECT count(future_returns) FROM complete WHERE label_date < DATE '2024-10-01') AS n_train
FROM complete
WHERE bar_date >= DATE '2024-10-01'
"""

WALK_FORWARD_BASELINES = f"""
WITH {_COMPLETE_ROWS_CTE},
labelled AS (FROM complete WHERE future_returns IS NOT NULL),
quarters AS (
    SELECT symbol, date_trunc('quarter', bar_date)::DATE AS quarter_start,
        count(*) AS n_test, avg(label) AS gain_share
    FROM labelled
    GROUP BY ALL
)
SELECT symbol, quarter_start, count(*) AS n_train, n_test,
    if(avg(label) > 0.5, gain_share, 1 - gain_share) AS baseline_accuracy
FROM quarters JOIN labelled USING (symbol)
WHERE bar_date >= quarter_start - 180 AND label_date < quarter_start
GROUP BY symbol, quarter_start, n_test, gain_share
"""

BACKTESTED_TOUCHES = f"""
WITH folds AS ({WALK_FORWARD_BASELINES}), {_COMPLETE_ROWS_CTE}
SELECT quarter_start, count(*) AS n_signals, sum(label)::BIGINT AS n_hits
FROM complete JOIN folds USING (symbol)
WHERE date_trunc('quarter', bar_date) = quarter_start AND is_touch AND future_returns IS NOT NULL
GROUP BY quarter_start
"""

SYMBOL_PROFILES = f"""
WITH {_COMPLETE_ROWS_CTE}
SELECT symbol, stddev_samp(returns) AS volatility, avg(rsi) AS mean_rsi, avg(sma20_uptrend) AS uptrend_share
FROM complete
GROUP BY symbol
HAVING count(*) >= 2
"""
