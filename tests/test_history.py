from collections.abc import Sequence
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from barloom.plans import history
from barloom.plans.bars import lookback_bars
from barloom.plans.bars_sql import LOOKBACK_BARS
from barloom.plans.history_sql import HISTORY_REFRESH
from barloom.sources.bar_files import read_bars, read_indexed_bars
from barloom.sources.inputs import SchemaMismatch
from barloom.sources.tables import read_table
from barloom.sources.text_files import read_text_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    deliveries,
    get_file_mtimes,
    make_input_table,
    make_symbol_list_rows,
    rows_of,
    count_parquet_rows,
    run_sql,
    write_market,
)


def downloads(
    symbols: Sequence[str], lookback_days: int, price: float
) -> dict[str, list[dict]]:
    """Build input rows for a symbol list and one successful three-bar fetch per symbol."""
    attempt = {
        "fetched_at": datetime(2025, 1, 1),
        "lookback_days": lookback_days,
        "outcome": "ok",
    }
    return {
        "symbol_lists": make_symbol_list_rows(ALL=symbols),
        "fetch_log": [
            attempt | {"fetch_id": n, "symbol": symbol}
            for n, symbol in enumerate(symbols)
        ],
        "fetched_bars": [
            bar
            | {
                "row_id": bar["bar_id"],
                "fetch_id": n,
                "landed_at": attempt["fetched_at"],
            }
            for n, symbol in enumerate(symbols)
            for bar in deliveries(symbol, [price] * 3, first_id=10 * n)
        ],
    }


def test_bar_store_build_is_idempotent_and_stores_or_quarantines_every_delivery(
    spark, outcome, market
):
    first_run = outcome(history.bar_store_build)
    rerun_df = history.bar_store_build(spark, market, out_dir=str(first_run.out_dir))
    assert_same_rows(rerun_df.toArrow(), first_run.table)

    rejected = read_table(spark, f"{first_run.out_dir}/rejected_bars").toPandas()
    n_distinct = len(run_sql(market, "SELECT DISTINCT bar_id FROM daily_bars"))
    assert first_run.rows.deliveries.sum() + len(rejected) == n_distinct
    assert set(rejected.reason) == {"no_symbol", "no_date"}


def test_bar_store_in_data_dir_is_read_instead_of_raw_inputs(spark, tmp_path):
    data_dir = write_market(
        tmp_path,
        daily_bars=deliveries("A", range(300)),
        symbol_lists=make_symbol_list_rows(ALL="A"),
    )
    history.bar_store_build(spark, data_dir, out_dir=data_dir)
    recent_df = lookback_bars(spark, data_dir)
    assert sorted(path.split("/")[-2] for path in recent_df.inputFiles()) == [
        "part=2024q3",
        "part=2024q4",
        "symbol_lists.parquet",
    ]
    assert_matches_sql(recent_df.toArrow(), data_dir, LOOKBACK_BARS)


def test_missing_column_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(
        make_input_table("daily_bars", []).drop("adjclose"),
        tmp_path / "daily_bars.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="adjclose should be double but is missing"
    ):
        history.bar_store_build(spark, str(tmp_path))


def test_refresh_export_is_sorted_newest_first_and_round_trips(spark, outcome):
    refresh = outcome(history.history_refresh)
    (export_path,) = (refresh.out_dir / "price_files/file_name=TWIN1.NS.csv").glob(
        "*.csv"
    )
    header, *lines = export_path.read_text().splitlines()
    assert header == "date,open,high,low,close,adjclose,volume,ticker"
    assert lines == sorted(lines, reverse=True)

    loaded_df = read_bars(
        read_text_files(spark, f"{refresh.out_dir}/price_files", "csv_text")
    )
    refreshed_bars = refresh.table.filter(refresh.table["fetch_id"].is_valid())
    assert_same_rows(loaded_df.toArrow(), refreshed_bars.drop("fetch_id"))


def test_failed_downloads_are_reported_with_their_errors(spark, outcome):
    failures_df = read_table(
        spark, f"{outcome(history.history_refresh).out_dir}/failed_fetches"
    )
    assert rows_of(
        failures_df.filter("symbol LIKE 'TWIN%'"), "symbol", "outcome", "error_text"
    ) == [
        ("TWIN1.NS", "failed", 'made-up "error",\nover two lines'),
        ("TWIN2.NS", None, None),
        ("TWIN2.NS", "OK", None),
    ]


def test_interrupted_refresh_is_atomic_per_symbol_and_resumes_without_reprocessing(
    spark, tmp_path
):
    stored_bars = [
        bar
        for n, symbol in enumerate("ABCDEF")
        for bar in deliveries(symbol, [1] * 100, 100 * n)
    ]
    data_dir = write_market(
        tmp_path / "in", daily_bars=stored_bars, **downloads("ABCDEF", 180, price=2)
    )
    options = {"out_dir": str(tmp_path / "out"), "shards": 2}

    partial_df = history.history_refresh(spark, data_dir, max_shards=1, **options)
    bar_counts_df = partial_df.groupBy("symbol", "close_price").count()
    assert set(rows_of(bar_counts_df, "close_price", "count")) == {(1, 100), (2, 3)}
    assert bar_counts_df.count() == 6
    mtimes_before = get_file_mtimes(tmp_path / "out", "part-*")

    assert_matches_sql(
        history.history_refresh(spark, data_dir, **options).toArrow(),
        data_dir,
        HISTORY_REFRESH,
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "out", "part-*").items()
    assert count_parquet_rows(tmp_path / "out/price_store") == 6 * (100 + 3)

    rerun_df = history.history_refresh(spark, data_dir, out_dir=options["out_dir"])
    assert_matches_sql(rerun_df.toArrow(), data_dir, HISTORY_REFRESH)


def test_backfill_exports_indexed_csv_sorted_oldest_first(spark, outcome):
    backfill = outcome(history.history_backfill)
    (export_path,) = (backfill.out_dir / "backfill_files/file_name=HOLES.NS.csv").glob(
        "*.csv"
    )
    header, *lines = export_path.read_text().splitlines()
    assert header == ",open,high,low,close,adjclose,volume,ticker"
    assert lines == sorted(lines)

    loaded_df = read_indexed_bars(
        read_text_files(spark, f"{backfill.out_dir}/backfill_files", "csv_text")
    )
    assert_same_rows(loaded_df.toArrow(), backfill.table, tolerance=0)


def test_backfill_overwrites_only_fetched_symbols(spark, tmp_path):
    for price, symbols in enumerate(["AB", "BC"]):
        data_dir = write_market(tmp_path / symbols, **downloads(symbols, 1825, price))
        saved_df = history.history_backfill(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
    assert rows_of(saved_df.groupBy("symbol", "close_price").count()) == [
        ("A", 0, 3),
        ("B", 1, 3),
        ("C", 1, 3),
    ]


def test_symbol_exceeding_file_name_limit_round_trips(spark, tmp_path):
    symbols = ["X" * 75, "X" * 76, "é/" * 400]
    data_dir = write_market(tmp_path / "in", **downloads(symbols, 1825, price=1))
    saved_df = history.history_backfill(spark, data_dir, out_dir=str(tmp_path))
    loaded_df = read_indexed_bars(
        read_text_files(spark, f"{tmp_path}/backfill_files", "csv_text")
    )
    assert (
        rows_of(saved_df, "symbol")
        == rows_of(loaded_df, "symbol")
        == sorted(zip(symbols * 3))
    )


def test_bars_upsert_is_idempotent(spark, outcome, market):
    first_run = outcome(history.bars_upsert)
    rerun_table = history.bars_upsert(
        spark, market, out_dir=str(first_run.out_dir)
    ).toArrow()
    assert_same_rows(
        rerun_table.drop("change"), first_run.table.drop("change"), tolerance=0
    )
    assert set(first_run.rows.change) == {"inserted", "updated", "unchanged"}
    assert set(rerun_table["change"].to_pylist()) == {"unchanged"}

    rejected_df = read_table(spark, f"{first_run.out_dir}/stray_rows")
    assert set(rows_of(rejected_df, "reason")) == {("no_date",), ("no_ok_fetch",)}
