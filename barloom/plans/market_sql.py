"""Shared DuckDB common table expressions (CTEs) used to build the jobs' SQL equivalents."""

PRICES = ("open_price", "high_price", "low_price", "close_price", "adjclose")
VALUE_COLUMNS = ", ".join([*PRICES, "volume"])
FINITE_VALUES = ", ".join(
    [*(f"if(isfinite({p}), {p}, NULL) AS {p}" for p in PRICES), "volume"]
)
INDICATORS = "sma20, sma50, sma20_uptrend, returns, rsi"

IN_180_DAYS = "bar_date BETWEEN DATE '2024-07-05' AND DATE '2024-12-31'"
IN_1825_DAYS = "bar_date BETWEEN DATE '2020-01-03' AND DATE '2024-12-31'"
IS_LISTED = "symbol IN (SELECT symbol FROM symbol_lists)"

CANDLE_AGGS = """
    arg_min(adjclose, bar_date) FILTER (adjclose IS NOT NULL) AS open_price,
    max(adjclose) AS high_price,
    min(adjclose) AS low_price,
    arg_max(adjclose, bar_date) FILTER (adjclose IS NOT NULL) AS close_price,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    count(bar_date) AS n_bars"""

BARS_CTE = f"""
deliveries AS (
    SELECT DISTINCT symbol, bar_date, {FINITE_VALUES}, bar_id, loaded_at
    FROM daily_bars
    WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
),
bars AS (
    SELECT * EXCLUDE (loaded_at)
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY bar_id DESC) = 1
)"""

MEMBERS_CTE = """
members AS (
    SELECT list_name, symbol,
        row_number() OVER (PARTITION BY list_name ORDER BY min(entry_id)) AS member_no
    FROM symbol_lists
    WHERE symbol IS NOT NULL
    GROUP BY list_name, symbol
)"""

PANEL_CTE = f"""{BARS_CTE}, {MEMBERS_CTE},
member_bars AS (SELECT * FROM members JOIN bars USING (symbol) WHERE {IN_1825_DAYS}),
panel AS (
    SELECT list_name, symbol, member_no, bar_date, adjclose, coalesce(adjclose, 0) AS price
    FROM (SELECT DISTINCT list_name, symbol, member_no FROM member_bars)
    JOIN (SELECT DISTINCT list_name, bar_date FROM member_bars) USING (list_name)
    LEFT JOIN bars USING (symbol, bar_date)
)"""

PAYLOADS_CTE = r"""
documents_landed AS (
    SELECT *, if(json_valid(json_text), json_text, 'null')::JSON AS document
    FROM (SELECT DISTINCT * FROM index_payloads)
),
answers AS (
    SELECT *,
        CASE
            WHEN json_text IS NULL OR NOT regexp_matches(json_text, '\S') THEN 'empty'
            WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.data') = 'ARRAY'
                AND list_distinct(json_type(document, '$.data[*]')) = ['OBJECT'] THEN 'usable'
            ELSE 'no_records'
        END AS verdict
    FROM documents_landed
),
usable AS (
    SELECT payload_id, index_name, fetched_at::DATE AS fetched_on,
        row_number() OVER (PARTITION BY index_name ORDER BY payload_id) AS answer_no,
        json_extract(document, '$.data[*]') AS elements
    FROM answers
    WHERE verdict = 'usable'
),
records AS (
    SELECT * EXCLUDE (elements),
        generate_subscripts(elements, 1)::INT AS record_no,
        json_extract_string(unnest(elements), '$.symbol') AS symbol
    FROM usable
),
holdings AS (
    SELECT DISTINCT payload_id, index_name, fetched_on, answer_no, symbol || '.NS' AS symbol
    FROM records
    WHERE records.symbol <> index_name
)"""


def features(
    bars_table: str = "bars", direction: str = "ASC", series: str = "symbol"
) -> str:
    """Build the `features` CTE, which adds indicators, labels and the SMA touch flag to the bars."""
    window_spec = f"PARTITION BY {series} ORDER BY bar_date {direction}"
    return f"""
changes AS (
    SELECT *,
        row_number() OVER w AS bar_no,
        coalesce(close_price - lag(close_price) OVER w, 0) AS change,
        close_price / nullif(lag(close_price) OVER w, 0) - 1 AS returns,
        lead(close_price, 5) OVER w / nullif(close_price, 0) - 1 AS future_returns,
        lead(bar_date, 5) OVER w AS label_date,
        if(count(close_price) OVER w20 = 20, avg(close_price) OVER w20, NULL) AS sma20,
        if(count(close_price) OVER w50 = 50, avg(close_price) OVER w50, NULL) AS sma50,
        if(count(close_price) OVER w21 = 21 AND close_price > lag(close_price, 20) OVER w, 1, 0)
            AS sma20_uptrend
    FROM {bars_table}
    WINDOW w AS ({window_spec}), w20 AS ({window_spec} ROWS 19 PRECEDING),
        w21 AS ({window_spec} ROWS 20 PRECEDING), w50 AS ({window_spec} ROWS 49 PRECEDING)
),
strengths AS (
    SELECT *,
        greatest(change, 0) AS gain,
        greatest(-change, 0) AS loss,
        if(bar_no >= 14, avg(greatest(change, 0)) OVER w14, NULL) AS avg_gain,
        if(bar_no >= 14, avg(greatest(-change, 0)) OVER w14, NULL) AS avg_loss
    FROM changes
    WINDOW w14 AS ({window_spec} ROWS 13 PRECEDING)
),
features AS (
    SELECT *,
        CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
             WHEN avg_gain > 0 THEN 100 END AS rsi,
        if(future_returns > 0.02, 1, 0) AS label,
        coalesce(sma20_uptrend = 1 AND {touch_condition("close_price", "sma20")}, false) AS is_touch
    FROM strengths
)"""


def touch_condition(close: str, average: str, proximity: str = "0.01") -> str:
    """Build a predicate for a close that exceeds a positive average by at most the fraction `proximity`."""
    return f"{close} > {average} AND {average} > 0 AND ({close} - {average}) / {average} <= {proximity}"


def file_bars(indexed: bool) -> str:
    """Build the `file_lines` and `file_bars` CTEs.

    Dates are read from the first column if `indexed`, otherwise from the `date` column.
    """

    def extract_numeric_field(column_name: str) -> str:
        field = f"cells[list_position(header, '{column_name}')]"
        return rf"if(regexp_full_match({field}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), {field}, NULL)"

    price_exprs = ", ".join(
        f"try_cast({extract_numeric_field(price.removesuffix('_price'))} AS DOUBLE) AS {price}"
        for price in PRICES
    )
    return rf"""
file_rows AS (
    SELECT file_name, file_name[:-5] AS symbol,
        [
            [regexp_replace(cell, '^\s+|\s+$', '', 'g') FOR cell IN string_split(line, ',')]
            FOR line IN string_split(csv_text, chr(10)) IF regexp_matches(line, '\S')
        ] AS lines
    FROM bar_files
    WHERE ends_with(file_name, '.csv')
),
file_cells AS (
    SELECT file_name, symbol, {"['date'] || lines[1][2:]" if indexed else "lines[1]"} AS header,
        generate_subscripts(lines, 1)::INT - 2 AS line_no, unnest(lines) AS cells
    FROM file_rows
),
file_lines AS (
    SELECT file_name, symbol, header, line_no, {price_exprs},
        trunc(try_cast({extract_numeric_field("volume")} AS DECIMAL(38, 18)))::BIGINT AS volume,
        coalesce(cells[list_position(header, 'date')], '') AS date_text,
        if(regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d'), try_cast(date_text AS DATE), NULL)
            AS bar_date,
        NOT list_contains(header, 'date') OR (date_text <> '' AND bar_date IS NULL) AS is_bad
    FROM file_cells
    WHERE line_no >= 0
),
file_bars AS (
    SELECT symbol, bar_date, {FINITE_VALUES}
    FROM file_lines
    WHERE bar_date IS NOT NULL AND symbol NOT IN (SELECT symbol FROM file_lines WHERE is_bad)
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY line_no DESC) = 1
)"""


def ten_day_candles_cte(bars_table: str) -> str:
    """Build the `candles` CTE, which resamples the bars into 10-day candles, including empty ones."""
    return f"""
bins AS (
    SELECT symbol, unnest(generate_series(first_date, last_date, INTERVAL 10 DAY))::DATE AS bucket_start
    FROM (SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date FROM {bars_table} GROUP BY symbol)
),
candles AS (
    SELECT bins.symbol, bucket_start, {CANDLE_AGGS}
    FROM bins
    LEFT JOIN {bars_table} b ON b.symbol = bins.symbol AND bar_date BETWEEN bucket_start AND bucket_start + 9
    GROUP BY bins.symbol, bucket_start
)"""
