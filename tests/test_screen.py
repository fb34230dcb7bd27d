import numpy as np
import pandas as pd
import pytest

from barloom.models.screen import (
    ScreenRules,
    evaluate_symbols,
    signal_report,
    symbol_status,
)
from barloom.models.split import split_train_test
from barloom.plans import screen
from barloom.plans.history_sql import HISTORY_REFRESH
from barloom.plans.screen_sql import SCORED_BARS, TOUCHES_NEWEST_FIRST
from barloom.plans.universe_sql import UNIVERSE_REFRESH
from barloom.sources.tables import read_table
from tests.support import (
    make_symbols_response,
    assert_matches_sql,
    assert_same_rows,
    make_bars_df,
    deliveries,
    get_file_mtimes,
    make_df,
    append_parquet_file,
    make_symbol_list_rows,
    payload,
    rows_of,
    run_sql,
    weekdays,
    write_market,
)

# Both series end just above a rising SMA. Until then, CLIMBER gains 2.5% every five bars; CREEPER never does.
CLIMBER = [*(100 * 1.005 ** np.arange(99)), 100 * 1.005**90]
CREEPER = 100 * 1.0001 ** np.arange(100)


@pytest.fixture
def two_touches(tmp_path):
    bars = deliveries("CLIMBER.NS", CLIMBER) + deliveries("CREEPER.NS", CREEPER, 100)
    return write_market(
        tmp_path / "in",
        daily_bars=bars + deliveries("NEW.NS", [1], 200),
        symbol_lists=make_symbol_list_rows(
            ALL=["CREEPER.NS", "CLIMBER.NS", "NEW.NS", "NONE.NS"]
        ),
        index_payloads=[
            payload(
                1, "ALL", make_symbols_response("CREEPER", "CLIMBER", "NEW", "NONE")
            )
        ],
    )


def read_buy_reports(out_dir) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, get_file_mtimes(out_dir / "buy_reports", "*.csv"))
    )


def test_symbol_requires_at_least_56_bars(spark):
    bars_df = make_bars_df(
        spark, **{f"S{n}": 100 + np.sin(np.arange(n)) for n in (54, 55, 56)}
    )
    status_df = symbol_status(
        make_df(spark, zip(["S0", "S54", "S55", "S56"]), "symbol string"), bars_df
    )
    assert rows_of(status_df, "status", "n_bars", "n_rows") == [
        ("no_data", 0, 0),
        ("ok", 56, 2),
        ("too_short", 54, 0),
        ("too_short", 55, 1),
    ]


@pytest.mark.parametrize(
    ("newest_first", "score_labelled", "scored_bar"),
    [(False, False, 60), (False, True, 55), (True, True, 6)],
)
def test_screen_rules_determine_scored_bar(
    spark, newest_first, score_labelled, scored_bar
):
    rules = ScreenRules(newest_first=newest_first, score_labelled=score_labelled)
    result_df = evaluate_symbols(
        make_bars_df(spark, A=100 + np.sin(np.arange(60))), rules
    )
    assert rows_of(result_df, "n_rows", "closing_date") == [
        (6, weekdays(60)[scored_bar - 1])
    ]


def test_train_test_split_has_exact_sizes_and_no_position_bias(spark):
    df = make_df(
        spark,
        [(size, n) for size in range(1, 201) for n in range(size)],
        "size int, n int",
    )
    holdout = (
        split_train_test(df, ["size"], "n", one_in=5).filter("role = 'test'").toPandas()
    )
    assert holdout.groupby("size").n.count().to_dict() == {
        size: (size + 4) // 5 for size in range(1, 201)
    }
    position_counts = np.histogram(
        (holdout.n + 0.5) / holdout["size"], bins=4, range=(0, 1)
    )[0]
    np.testing.assert_allclose(position_counts / len(holdout), 0.25, atol=0.03)


def test_learns_synthetic_cycle_regardless_of_row_order_or_other_symbols(spark):
    rng = np.random.default_rng(0)
    cyclical_prices = 100 + 10 * np.sin(np.arange(400) / 6) + rng.normal(0, 0.02, 400)
    noise_prices = {f"N{n}": 100 + rng.normal(0, 2, 90) for n in range(40)}
    single_symbol_df = evaluate_symbols(make_bars_df(spark, CYCLE=cyclical_prices))
    multi_symbol_df = evaluate_symbols(
        make_bars_df(spark, CYCLE=cyclical_prices, **noise_prices).repartition(7)
    )
    assert single_symbol_df.first().accuracy > 0.9
    assert rows_of(single_symbol_df)[0] in rows_of(multi_symbol_df)


def test_scored_bars_match_reference_sql(outcome, market):
    assert_matches_sql(
        outcome(screen.screen_evaluate_symbols).table, market, SCORED_BARS
    )
    assert_matches_sql(
        outcome(screen.screen_buy_report_newest_first).table,
        market,
        TOUCHES_NEWEST_FIRST,
    )


def test_split_scores_and_evaluations_are_consistent(outcome):
    split_cols = ["symbol", "bar_date", "role"]
    scores = outcome(screen.symbol_forest_scores)
    assert_same_rows(
        scores.table.select(split_cols),
        outcome(screen.holdout_split).table.select(split_cols),
    )

    rows = scores.rows.assign(is_right=lambda pdf: pdf.prediction == pdf.label)
    evaluations = outcome(screen.screen_evaluate_symbols).rows.set_index("symbol")
    holdout_by_symbol = rows.query("role == 'test'").groupby("symbol")
    assert holdout_by_symbol.is_right.mean().to_dict() == evaluations.accuracy.to_dict()
    assert rows.query("role == 'train'").is_right.mean() >= 0.95
    assert rows.prediction.eq(rows.confidence > 0.5).all()
    assert evaluations.is_buy.eq(
        evaluations.is_touch & (evaluations.confidence > 0.5)
    ).all()
    single_class_rows = evaluations.loc[["BOOM.NS", "CREEP.NS"]]
    assert single_class_rows[["confidence", "accuracy"]].values.tolist() == [
        [1, 1],
        [0, 1],
    ]


def test_training_only_symbols_with_touch_signal_gives_same_report(spark, outcome):
    evaluated_df = spark.createDataFrame(outcome(screen.screen_evaluate_symbols).table)
    assert_same_rows(
        outcome(screen.screen_buy_report).table,
        signal_report(evaluated_df).toArrow(),
        tolerance=0,
    )


def test_report_writes_buy_signals_and_lists_skipped_symbols(
    spark, two_touches, tmp_path
):
    report_df = screen.screen_buy_report(spark, two_touches, out_dir=str(tmp_path))
    assert rows_of(report_df, "symbol", "prediction") == [
        ("CLIMBER.NS", "Buy"),
        ("CREEPER.NS", None),
    ]
    assert list(read_buy_reports(tmp_path)) == report_df.columns
    assert read_buy_reports(tmp_path)[["symbol", "closing_date"]].values.tolist() == [
        ["CLIMBER.NS", "2024-12-31"]
    ]
    skipped_df = read_table(spark, f"{tmp_path}/screened_symbols").filter(
        "status != 'ok'"
    )
    assert rows_of(skipped_df, "symbol", "status") == [
        ("NEW.NS", "too_short"),
        ("NONE.NS", "no_data"),
    ]


def test_report_is_not_written_without_buy_signals(spark, two_touches, tmp_path):
    report_df = screen.screen_buy_report(
        spark, two_touches, out_dir=str(tmp_path), per_list=1
    )
    assert rows_of(report_df, "symbol", "prediction") == [("CREEPER.NS", None)]
    assert not (tmp_path / "buy_reports").exists()


def test_report_is_empty_without_symbol_lists(spark, tmp_path):
    append_parquet_file(tmp_path, "daily_bars", deliveries("CLIMBER.NS", CLIMBER))
    assert screen.screen_buy_report(spark, str(tmp_path)).isEmpty()


def test_daily_run_screens_updated_lists_against_refreshed_store(
    spark, outcome, market, tmp_path
):
    def query_rows(data_dir, sql):
        return run_sql(data_dir, sql).to_pylist()

    list_rows = query_rows(
        market, f"FROM ({UNIVERSE_REFRESH}) AS lists(list_name, entry_id)"
    )
    input_tables = {
        name: query_rows(market, f"FROM {name}")
        for name in ("daily_bars", "fetch_log", "fetched_bars")
    }
    pre_refresh_dir = write_market(
        tmp_path / "before", symbol_lists=list_rows, **input_tables
    )
    bars = query_rows(
        pre_refresh_dir,
        f"SELECT row_number() OVER () AS bar_id, * FROM ({HISTORY_REFRESH})",
    )
    post_refresh_dir = write_market(
        tmp_path / "after", symbol_lists=list_rows, daily_bars=bars
    )
    expected_df = screen.screen_evaluate_symbols(spark, post_refresh_dir).drop(
        "n_rows", "n_test", "prediction"
    )

    daily_run = outcome(screen.daily_screen_run)
    screened = daily_run.table.filter(daily_run.rows.status.eq("ok").to_numpy())
    assert_same_rows(screened.select(expected_df.columns), expected_df.toArrow())
    assert sorted(daily_run.rows.symbol) == sorted(
        {row["symbol"] for row in list_rows} - {None}
    )
    assert set(daily_run.rows.query("refreshed").symbol) == {
        bar["symbol"] for bar in bars if bar["fetch_id"]
    }


def test_daily_run_resumes_from_failed_stage(spark, two_touches, tmp_path, monkeypatch):
    out_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(screen, "write_report", lambda rows, folder: 1 / 0)
        screen.daily_screen_run(spark, two_touches, out_dir=str(out_dir))
    mtimes_before = get_file_mtimes(out_dir)

    result_df = screen.daily_screen_run(spark, two_touches, out_dir=str(out_dir))
    assert rows_of(
        result_df, "symbol", "status", "is_touch", "confidence", "is_buy"
    ) == [
        ("CLIMBER.NS", "ok", True, pytest.approx(1, abs=0.01), True),
        ("CREEPER.NS", "ok", True, 0, False),
        ("NEW.NS", "too_short", False, None, False),
        ("NONE.NS", "no_data", False, None, False),
    ]
    changed_files = dict(get_file_mtimes(out_dir).items() ^ mtimes_before.items())
    assert {path.relative_to(out_dir).parts[0] for path in changed_files} == {
        "buy_reports",
        "progress",
    }
    assert read_buy_reports(out_dir).symbol.tolist() == ["CLIMBER.NS"]


def test_daily_run_recomputes_indicators_only_for_symbols_without_a_model(
    spark, two_touches, monkeypatch
):
    recomputed_symbols = []

    def symbol_status_spy(symbols, bars, **options):
        recomputed_symbols.extend(rows_of(bars.select("symbol").distinct()))
        return symbol_status(symbols, bars, **options)

    monkeypatch.setattr("barloom.models.screen.symbol_status", symbol_status_spy)
    status = dict(
        rows_of(screen.daily_screen_run(spark, two_touches), "symbol", "status")
    )
    assert status == {
        "CLIMBER.NS": "ok",
        "CREEPER.NS": "ok",
        "NEW.NS": "too_short",
        "NONE.NS": "no_data",
    }
    assert recomputed_symbols == [("NEW.NS",)]
