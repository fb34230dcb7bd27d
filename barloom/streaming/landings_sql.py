"""Reference SQL for the output of the payload and price file streams after all input has been processed."""

from barloom.plans.market_sql import PAYLOADS_CTE, file_bars

STREAM_MEMBERSHIP = f"""
WITH {PAYLOADS_CTE}
SELECT index_name, symbol, min(payload_id) AS first_payload_id, max(payload_id) AS last_payload_id,
    count(*) AS n_payloads,
    max(payload_id) IN (SELECT max(payload_id) FROM usable GROUP BY index_name) AS is_current
FROM holdings
GROUP BY index_name, symbol
"""

STREAM_BAR_FILES = f"""
WITH {file_bars(indexed=True)}
SELECT file_name,
    CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
         WHEN file_name IN (SELECT file_name FROM file_lines WHERE is_bad) THEN 'rejected'
         WHEN count(bar_date) = 0 THEN 'empty' ELSE 'loaded' END AS verdict,
    count(bar_date) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date
FROM bar_files LEFT JOIN file_bars ON file_name = symbol || '.csv'
GROUP BY file_name
"""
