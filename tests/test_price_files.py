from datetime import date

import pytest

from barloom.plans.imports import import_files
from barloom.plans.panel import price_panel_by_line
from barloom.plans.price_files import bar_files_load, candles_from_files
from barloom.plans.screen import screen_buy_report_newest_first, screen_symbol_status
from barloom.plans.universe import list_coverage
from barloom.sources.tables import read_table
from barloom.sources.text_files import list_files, read_text_files
from tests.support import (
    append_parquet_file,
    make_symbol_list_rows,
    rows_of,
    write_market,
)


@pytest.fixture
def plain_folder(tmp_path):
    prices_dir = tmp_path / "prices"
    prices_dir.mkdir()
    for symbol in ("M&M.NS", "A+B 5%.NS"):
        (prices_dir / f"{symbol}.csv").write_text(
            "date,close\n2024-12-31,2\n2020-01-01,1\n"
        )
    (prices_dir / "OLD.NS.csv.tmp").write_text("date,close\n2024-12-31,2\n")
    return str(prices_dir)


def test_ragged_csv_rows_parse_to_expected_values(outcome):
    loaded_bars = outcome(bar_files_load).table.sort_by("bar_date").to_pylist()
    ragged_bars = [bar for bar in loaded_bars if bar["symbol"] == "RAGGED.NS"]
    assert [
        (bar["bar_date"].day, bar["close_price"], bar["adjclose"], bar["volume"])
        for bar in ragged_bars
    ] == [
        (2, 4.0, None, None),
        (3, None, 100.0, -7),
        (4, None, None, 9007199254740993),
        (5, 0.5, None, 1000),
        (30, None, None, 6),
    ]


def test_skipped_files_are_listed_with_a_reason(spark, outcome):
    reasons = dict(
        rows_of(read_table(spark, f"{outcome(bar_files_load).out_dir}/skipped_files"))
    )
    assert "HOT.NS.csv" not in reasons
    assert reasons.items() >= {
        ("BADDATE.NS.csv", "invalid_date"),
        ("SHORTDATE.NS.csv", "invalid_date"),
        ("TWIN1.NS.csv", "no_date_column"),
        ("HTML.NS.csv", "no_date_column"),
        ("HEADER.NS.csv", "empty"),
        ("NULLS.NS.csv", "empty"),
        ("TWIN2.NS.csv.tmp", "ignored"),
    }


def test_symbols_are_derived_from_file_names_in_unpartitioned_directory(
    spark, tmp_path, plain_folder
):
    bars_df = bar_files_load(spark, str(tmp_path), files_dir=plain_folder)
    day = date(2024, 12, 31)
    assert rows_of(bars_df, "symbol", "bar_date", "close_price") == [
        ("A+B 5%.NS", day, 2),
        ("M&M.NS", day, 2),
    ]


def test_imported_files_serve_as_input_tables(spark, tmp_path, plain_folder):
    (tmp_path / "mine.csv").write_text("symbol\nZED.NS\nM&M.NS\nOLD.NS\n")
    data_dir = str(tmp_path / "tables")
    import_log_df = import_files(
        spark, data_dir, lists_path=str(tmp_path / "mine.csv"), files_dir=plain_folder
    )
    assert rows_of(import_log_df, "verdict", "n_bars") == [
        ("ignored", 0),
        ("loaded", 2),
        ("loaded", 2),
    ]
    assert rows_of(list_coverage(spark, data_dir)) == [
        ("mine", 3, 3, 1, 1, 2, ["ZED.NS", "OLD.NS"])
    ]

    (tmp_path / "prices" / "ZED.NS.csv").write_text("date,close\n2024-12-31,2\n")
    import_files(
        spark, data_dir, lists_path=str(tmp_path / "mine.csv"), files_dir=plain_folder
    )
    assert rows_of(list_coverage(spark, data_dir)) == [
        ("mine", 3, 3, 2, 2, 3, ["OLD.NS"])
    ]


def test_loads_file_with_max_length_name(spark, tmp_path):
    symbols = ["%" * 246, "A"]
    files = [
        {"file_name": f"{symbol}.csv", "csv_text": "date,close\n2024-12-31,2"}
        for symbol in symbols
    ]
    assert rows_of(
        bar_files_load(spark, write_market(tmp_path, bar_files=files)), "symbol"
    ) == list(zip(symbols))


def test_price_file_jobs_accept_unpartitioned_directory(spark, tmp_path, plain_folder):
    append_parquet_file(
        tmp_path, "symbol_lists", make_symbol_list_rows(L=["M&M.NS", "OLD.NS"])
    )
    args = (spark, str(tmp_path))
    options = {"files_dir": plain_folder, "out_dir": str(tmp_path / "out")}
    assert set(rows_of(candles_from_files(*args, **options), "symbol")) == {
        ("A+B 5%.NS",),
        ("M&M.NS",),
    }
    assert rows_of(screen_symbol_status(*args, **options), "status") == [
        ("no_data",),
        ("too_short",),
    ]
    assert screen_buy_report_newest_first(*args, **options).isEmpty()

    (tmp_path / "prices" / "OLD.NS.csv").write_text(",adjclose\n2020-01-01,4\n")
    assert rows_of(price_panel_by_line(*args, **options)) == [("L", 0, "OLD.NS", 1, 4)]


def test_listing_and_reading_many_small_files_uses_bounded_task_count(
    spark, tmp_path, stages
):
    for n in range(200):
        (tmp_path / f"file_name=S{n}.csv").mkdir()
        (tmp_path / f"file_name=S{n}.csv/part-0.csv").write_text(
            "date,close\n2024-12-31,2\n"
        )
    session = spark.newSession()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(conf_key, 10_000)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    assert len(list_files(session, str(tmp_path)).toArrow()) == 200
    assert len(read_text_files(session, str(tmp_path), "csv_text").toArrow()) == 200
    assert max(stage.numTasks() for stage in stages()) <= 16
    assert session.conf.get(conf_key) == "10000"
