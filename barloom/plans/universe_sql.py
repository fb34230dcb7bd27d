"""Reference SQL for the index constituent and symbol list jobs."""

from barloom.plans.market_sql import PAYLOADS_CTE, BARS_CTE, MEMBERS_CTE

UNIVERSE_REFRESH = f"""
WITH {PAYLOADS_CTE}
SELECT index_name,
    row_number() OVER (PARTITION BY index_name ORDER BY record_no)::INT AS list_pos,
    symbol || '.NS' AS symbol,
    payload_id
FROM records
WHERE payload_id IN (SELECT max(payload_id) FROM usable GROUP BY index_name)
    AND records.symbol IS DISTINCT FROM index_name
"""

CONSTITUENT_RECORDS = f"""
WITH {PAYLOADS_CTE}
SELECT payload_id, record_no, index_name, symbol,
    symbol IS NOT DISTINCT FROM index_name AS is_index_row
FROM records
"""

PAYLOAD_VALIDATION = f"""
WITH {PAYLOADS_CTE},
counts AS (
    SELECT payload_id,
        count(*)::INT AS n_records,
        (count(*) FILTER (symbol = index_name))::INT AS n_index_rows,
        (count(*) - count(symbol))::INT AS n_unnamed,
        (count(symbol) - count(DISTINCT symbol))::INT AS n_repeats
    FROM records
    GROUP BY payload_id
)
SELECT payload_id, index_name, verdict, n_records, n_index_rows, n_unnamed, n_repeats
FROM answers LEFT JOIN counts USING (payload_id)
"""

FIRST_SYMBOLS = """
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY entry_id)::INT AS list_pos, symbol
FROM symbol_lists
QUALIFY list_pos <= 500
"""

LIST_COVERAGE = f"""
WITH {BARS_CTE}, {MEMBERS_CTE},
lists AS (SELECT list_name, count(*) AS n_entries FROM symbol_lists GROUP BY list_name),
histories AS (
    SELECT symbol, count(*) AS n, bool_or(bar_date = DATE '2024-12-31') AS is_current
    FROM bars
    GROUP BY symbol
)
SELECT list_name, n_entries,
    count(symbol) AS n_members,
    count(n) AS n_covered,
    count(*) FILTER (is_current) AS n_current,
    coalesce(sum(n), 0)::BIGINT AS n_bars,
    coalesce(list(symbol ORDER BY member_no) FILTER (symbol IS NOT NULL AND n IS NULL), [])
        AS missing_symbols
FROM lists LEFT JOIN members USING (list_name) LEFT JOIN histories USING (symbol)
GROUP BY list_name, n_entries
"""

MEMBERSHIP_INTERVALS = f"""
WITH {PAYLOADS_CTE},
runs AS (
    SELECT index_name, symbol,
        min(payload_id) AS from_payload_id,
        arg_min(fetched_on, payload_id) AS valid_from,
        max(answer_no) + 1 AS answer_no,
        count(*) AS n_payloads
    FROM (
        SELECT *, answer_no - row_number() OVER (PARTITION BY index_name, symbol ORDER BY answer_no) AS run
        FROM holdings
    )
    GROUP BY index_name, symbol, run
)
SELECT index_name, symbol, from_payload_id, valid_from, fetched_on AS valid_to, n_payloads
FROM runs LEFT JOIN usable USING (index_name, answer_no)
"""
