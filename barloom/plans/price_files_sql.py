"""Reference SQL for the price file jobs."""

from barloom.plans.market_sql import IN_180_DAYS, file_bars, ten_day_candles_cte

BAR_FILES_LOAD = (
    f"WITH {file_bars(indexed=False)} SELECT * FROM file_bars WHERE {IN_180_DAYS}"
)

INDEXED_BAR_FILES_LOAD = f"WITH {file_bars(indexed=True)} SELECT * FROM file_bars"

CANDLES_FROM_FILES = f"""
WITH {file_bars(indexed=True)}, {ten_day_candles_cte("file_bars")}
SELECT * EXCLUDE (n_bars) FROM candles
"""
