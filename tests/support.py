"""Helpers for building input tables and comparing results."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.inputs import PRICES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_folder(scale: str) -> Path:
    """Return the sample data directory for a scale factor such as "sf0.001"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


def weekdays(count: int, last: date = date(2024, 12, 31)) -> list[date]:
    """Return the latest `count` weekdays on or before `last`, in ascending order."""
    days = (last - timedelta(offset) for offset in range(2 * count + 7))
    return sorted([day for day in days if day.weekday() < 5][:count])


def make_bars_df(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build current bars on consecutive weekdays, with all five price columns set to the given closes."""
    rows = [
        (symbol, day, *[None if close is None else float(close)] * 5, 100)
        for symbol, closes in series.items()
        for day, close in zip(weekdays(len(closes)), closes)
    ]
    price_ddl = (
        "open_price double, high_price double, low_price double, close_price double"
    )
    return make_df(
        spark,
        rows,
        f"symbol string, bar_date date, {price_ddl}, adjclose double, volume bigint",
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame from flat rows, using Arrow so that reading it needs no Python worker."""
    arrow_schema = _arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), _arrow_schema(SCHEMAS[name]))


def write_market(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all six raw tables and return their directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def append_parquet_file(folder: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a raw table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_input_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def deliveries(symbol: str, prices: Sequence[float], first_id: int = 0) -> list[dict]:
    """Build valid `daily_bars` rows for the weekdays up to the as-of date, each loaded at 19:00 that day."""
    return [
        {"bar_id": first_id + n, "symbol": symbol, "bar_date": day, "volume": 100}
        | {
            "loaded_at": datetime.combine(day, time(19)),
            **dict.fromkeys(PRICES, float(price)),
        }
        for n, (day, price) in enumerate(zip(weekdays(len(prices)), prices))
    ]


def make_symbol_list_rows(**lists: Sequence[str | None]) -> list[dict]:
    """Build `symbol_lists` rows from symbols keyed by list name."""
    entries = [(name, symbol) for name, symbols in lists.items() for symbol in symbols]
    return [
        {"entry_id": n, "list_name": name, "symbol": symbol}
        for n, (name, symbol) in enumerate(entries)
    ]


def payload(payload_id: int, index_name: str, text: str) -> dict:
    """Build an `index_payloads` row."""
    fetched_at = datetime(2024, 1, 1)
    return {
        "payload_id": payload_id,
        "index_name": index_name,
        "fetched_at": fetched_at,
        "json_text": text,
    }


def make_symbols_response(*symbols: str) -> str:
    """Build a valid JSON response body listing the given symbols."""
    return json.dumps({"data": [{"symbol": symbol} for symbol in symbols]})


def get_file_mtimes(folder: Path | str, pattern: str = "*") -> dict[Path, int]:
    """Map each matching file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def count_parquet_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet part files under a directory, including superseded rows."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in get_file_mtimes(folder, "part-*.parquet")
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name, tolerance)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that `actual` matches the query result, ignoring columns the query does not return."""
    expected = run_sql(data_dir, sql)
    assert len(expected), "the comparison would be empty"
    assert_same_rows(actual.select(expected.column_names), expected)


def _assert_same_values(actual, expected, name: str, tolerance: float) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other places"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    elif not actual.equals(expected):
        np.testing.assert_array_equal(
            actual.to_pylist(), expected.to_pylist(), err_msg=name
        )


def _arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(","))
    return pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
