"""Test incremental job runs that reuse an output directory as new synthetic input arrives."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.plans import history, indicators, screen
from barloom.plans.bars import latest_bars
from barloom.plans.history_sql import BARS_UPSERT, HISTORY_REFRESH
from barloom.plans.indicators_sql import TECHNICAL_FEATURES
from barloom.plans.price_files import sync_price_folder
from barloom.sources.tables import read_table
from barloom.streaming import deliveries as streams
from tests.support import (
    make_symbols_response,
    assert_matches_sql,
    assert_same_rows,
    deliveries,
    get_file_mtimes,
    append_parquet_file,
    make_symbol_list_rows,
    payload,
    rows_of,
    count_parquet_rows,
    write_market,
)


def append_fetched_bars(
    folder: str,
    fetch_id: int,
    bars: list[dict],
    fetched_at: datetime = datetime(2024, 12, 30),
) -> None:
    attempt = {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "lookback_days": 180,
        "outcome": "ok",
    }
    append_parquet_file(folder, "fetch_log", [bars[0] | attempt])
    append_parquet_file(
        folder,
        "fetched_bars",
        [bar | attempt | {"row_id": 1000 * fetch_id + n} for n, bar in enumerate(bars)],
    )


def test_refresh_writes_only_new_deliveries_and_same_day_retry(spark, tmp_path):
    a, b, c = (
        deliveries(symbol, [1] * 200, 1000 * n) for n, symbol in enumerate("ABC")
    )
    data_dir = write_market(
        tmp_path / "in",
        daily_bars=a + b + c[:-1],
        symbol_lists=make_symbol_list_rows(L="ABC"),
    )
    out_dir = tmp_path / "out"
    append_fetched_bars(data_dir, 1, deliveries("A", [2] * 5))
    history.history_refresh(spark, data_dir, out_dir=str(out_dir), shards=4)
    assert count_parquet_rows(out_dir / "price_store") == 599 + 5
    export_mtimes = get_file_mtimes(out_dir / "price_files", "part-*")

    append_parquet_file(data_dir, "daily_bars", c[-1:])
    append_fetched_bars(data_dir, 2, deliveries("B", [3] * 7))
    assert_matches_sql(
        history.history_refresh(spark, data_dir, out_dir=str(out_dir)).toArrow(),
        data_dir,
        HISTORY_REFRESH,
    )
    assert count_parquet_rows(out_dir / "price_store") == 600 + 5 + 7
    assert (
        export_mtimes.items()
        < get_file_mtimes(out_dir / "price_files", "part-*").items()
    )


def test_upsert_applies_new_deliveries_without_overwriting_fetched_bars(
    spark, tmp_path
):
    data_dir = write_market(tmp_path / "in", daily_bars=deliveries("A", [1] * 3))
    append_fetched_bars(data_dir, 1, deliveries("A", [2]))
    history.bars_upsert(spark, data_dir, out_dir=str(tmp_path / "out"))
    append_parquet_file(data_dir, "daily_bars", deliveries("A", [3] * 4, first_id=10))
    merged = history.bars_upsert(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert_matches_sql(
        merged.toArrow(), data_dir, f"SELECT * EXCLUDE (change) FROM ({BARS_UPSERT})"
    )


def test_stale_bar_store_is_ignored_after_new_deliveries(spark, tmp_path, caplog):
    bars = deliveries("A", [1, 2])
    data_dir = write_market(tmp_path, daily_bars=bars[:1])
    history.bar_store_build(spark, data_dir, out_dir=data_dir)
    append_parquet_file(data_dir, "daily_bars", bars[1:])
    assert rows_of(indicators.moving_averages(spark, data_dir), "bar_date")[
        -1:
    ] == rows_of(latest_bars(spark, data_dir), "bar_date")
    assert "is not used" in caplog.text


def test_journal_tracks_signal_changes_and_matches_full_recompute(spark, tmp_path):
    days = [date(2024, 12, 27), date(2024, 12, 30), date(2024, 12, 31)]
    final_closes = {
        "STAYS": [101, 101, 101],
        "LEAVES": [101, 99, 101],
        "DROPPED": [101, 101, 101],
        "LATE": [100, 101, 101],
    }
    bars = {
        symbol: deliveries(f"{symbol}.NS", [100, 100.2] * 30 + closes, 100 * n)
        for n, (symbol, closes) in enumerate(final_closes.items())
    }
    bars["LATE"] = [
        bar | {"loaded_at": datetime(2024, 12, 31, 20)} for bar in bars["LATE"]
    ]
    newer_payload = payload(
        2, "I", make_symbols_response("STAYS", "LEAVES", "LATE")
    ) | {"fetched_at": datetime(2024, 12, 30, 9)}
    data_dir = write_market(
        tmp_path / "in",
        daily_bars=sum(bars.values(), []),
        index_payloads=[
            payload(1, "I", make_symbols_response(*final_closes)),
            newer_payload,
        ],
    )
    # The only fetched bar falls outside the 180-day lookback window after the second of the three run dates.
    append_fetched_bars(data_dir, 1, [bars["LATE"][0] | {"bar_date": date(2024, 7, 4)}])

    journal = screen.daily_signal_journal(
        spark, data_dir, out_dir=str(tmp_path / "out"), days=days
    )
    assert rows_of(
        journal, "symbol", F.day("as_of"), "status", "refreshed", "touch_change"
    ) == [
        *[
            ("DROPPED.NS", 27, "ok", False, "entered"),
            ("DROPPED.NS", 30, "unlisted", False, "left"),
        ],
        *[
            ("LATE.NS", 27, "no_data", False, None),
            ("LATE.NS", 30, "too_short", True, None),
        ],
        ("LATE.NS", 31, "ok", False, "entered"),
        *[
            ("LEAVES.NS", day.day, "ok", False, change)
            for day, change in zip(days, ["entered", "left", "entered"])
        ],
        *[
            ("STAYS.NS", day.day, "ok", False, change)
            for day, change in zip(days, ["entered", "stayed", "stayed"])
        ],
    ]
    recomputed = screen.daily_screen_run(spark, data_dir, as_of=days[-1]).drop(
        "accuracy"
    )
    assert_same_rows(
        journal.filter(col("as_of") == days[-1]).select(recomputed.columns).toArrow(),
        recomputed.toArrow(),
    )

    rerun = screen.daily_signal_journal(
        spark, data_dir, out_dir=str(tmp_path / "out"), days=days[-1:], per_list=1
    )
    assert rerun.count() == 11
    assert rows_of(
        rerun.filter("day(as_of) = 31 AND status <> 'unlisted'"), "symbol"
    ) == [("STAYS.NS",)]


def test_folder_sync_parses_only_changed_files(spark, tmp_path):
    prices_dir = tmp_path / "prices"
    store_dir = tmp_path / "store"
    prices_dir.mkdir()

    def sync() -> list[tuple]:
        return rows_of(
            sync_price_folder(spark, str(store_dir), files_dir=str(prices_dir)),
            "symbol",
            "close_price",
            "import_no",
        )

    assert sync() == []
    for symbol in ("KEPT", "SHORTER", "SPOILT", "GONE"):
        (prices_dir / f"{symbol}.csv").write_text(
            "date,close\n2024-12-30,1\n2024-12-31,2\n"
        )
    assert len(sync()) == 8 and len(sync()) == 8 and count_parquet_rows(store_dir) == 4

    (prices_dir / "SHORTER.csv").write_text(",close\n2020-01-01,7\n")
    (prices_dir / "SPOILT.csv").write_text("date,close\n2024-13-01,1\n")
    assert ("SHORTER", 7, 2) in sync() and count_parquet_rows(store_dir) == 6
    (prices_dir / "GONE.csv").unlink()
    assert sync() == [("KEPT", 1, 1), ("KEPT", 2, 1), ("SHORTER", 7, 2)]
    unloaded_files = read_table(spark, f"{store_dir}/synced_files").filter(
        "verdict <> 'loaded'"
    )
    assert rows_of(unloaded_files, "file_name", "verdict", "reason") == [
        ("GONE.csv", "gone", None),
        ("SPOILT.csv", "rejected", "invalid_date"),
    ]


def test_incremental_feature_update_prunes_quarter_partitions(
    spark, tmp_path, monkeypatch
):
    active_bars, paused_bars = (
        deliveries(symbol, 100 + np.sin(np.arange(750)), 1000 * n)
        for n, symbol in enumerate("AB")
    )
    data_dir = write_market(tmp_path / "in", daily_bars=active_bars + paused_bars[:200])
    out_dir = str(tmp_path / "out")
    original_revise = indicators.features.revised_feature_rows
    quarters_read = []

    def spy_revise(stored, *args):
        quarters_read.append(
            {path.split("part=")[1][:6] for path in stored.inputFiles()}
        )
        return original_revise(stored, *args)

    monkeypatch.setattr(indicators.features, "revised_feature_rows", spy_revise)
    indicators.features_incremental_update(spark, data_dir, out_dir=out_dir)
    assert quarters_read == [{"2024q3", "2024q4"}]

    restated = active_bars[480] | {
        "bar_id": 9000,
        "close_price": 7.0,
        "loaded_at": datetime(2024, 12, 31),
    }
    append_parquet_file(
        data_dir,
        "daily_bars",
        [restated, paused_bars[-1], *deliveries("NEW", [1, 2], 5000)],
    )
    assert_matches_sql(
        indicators.features_incremental_update(
            spark, data_dir, out_dir=out_dir
        ).toArrow(),
        data_dir,
        TECHNICAL_FEATURES,
    )
    assert "2022q3" in quarters_read[1] and not {"2022q1", "2023q1"} & quarters_read[1]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_bar_upsert,
        streams.stream_latest_indicators,
        streams.stream_candles,
    ],
)
def test_single_bar_micro_batch_writes_one_row(spark, tmp_path, job):
    bars = [bar for n in range(30) for bar in deliveries(f"S{n}", [1] * 20, 100 * n)]
    data_dir = write_market(tmp_path / "in", daily_bars=bars[:-1])
    out_dir = tmp_path / "out"
    job(spark, data_dir, out_dir=str(out_dir), follow=True)
    initial_row_count = count_parquet_rows(out_dir)
    append_parquet_file(data_dir, "daily_bars", bars[-1:])
    job(spark, data_dir, out_dir=str(out_dir), follow=True)
    assert count_parquet_rows(out_dir) == initial_row_count + 1
