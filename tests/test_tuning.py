"""Tests for window length tuning and random forest confidence reports."""

import pytest

from barloom.cli import parse_arguments
from barloom.models.tuning import accuracy_by_spans, confidence_report
from barloom.operators.features import WindowLengths
from barloom.plans import indicators, screen
from barloom.plans.market_models import forest_confidence_report, pooled_forest_scores
from barloom.sources.tables import read_table
from tests.support import (
    make_bars_df,
    deliveries,
    make_df,
    make_symbol_list_rows,
    rows_of,
    write_market,
)


def test_custom_window_lengths_apply_to_features_labels_and_screen(spark, tmp_path):
    data_dir = write_market(
        tmp_path,
        daily_bars=deliveries("A", [10, 12, 11, 15, 15, 30]),
        symbol_lists=make_symbol_list_rows(L="A"),
    )
    lengths = parse_arguments(
        ["technical_features", data_dir, "--spans", "2,3,2,1"]
    ).spans
    assert lengths == WindowLengths(sma_bars=2, slow_sma_bars=3, rsi_bars=2, horizon=1)

    features = rows_of(
        indicators.technical_features(spark, data_dir, spans=lengths),
        "bar_date",
        "sma20",
        "sma50",
        "sma20_uptrend",
        "rsi",
    )
    assert features[3][1:] == pytest.approx((13, 38 / 3, 1, 80))
    assert [
        row[-1]
        for row in rows_of(indicators.forward_labels(spark, data_dir, spans=lengths))
    ] == [1, 0, 1, 0, 1, 0]
    assert rows_of(
        screen.screen_evaluate_symbols(spark, data_dir, spans=lengths),
        "n_rows",
        "sma20",
    ) == [(3, 22.5)]


def test_tuning_matches_screen_at_default_window_lengths_and_ranks_by_mean_accuracy(
    spark, outcome
):
    tuning_result = outcome(screen.screen_span_tuning)
    columns = ["symbol", "n_rows", "n_test", "accuracy"]
    default_metrics = tuning_result.rows.query(
        "sma_bars == 20 and rsi_bars == 14 and horizon == 5"
    )[columns]
    assert sorted(default_metrics.values.tolist()) == sorted(
        outcome(screen.screen_evaluate_symbols).rows[columns].values.tolist()
    )

    accuracy_by_setting = (
        tuning_result.rows.groupby(["horizon", "sma_bars", "rsi_bars", "setting_rank"])
        .accuracy.mean()
        .round(9)
        .reset_index()
    )
    ranked_settings = accuracy_by_setting.sort_values(
        ["horizon", "accuracy", "sma_bars", "rsi_bars"],
        ascending=[True, False, True, True],
    )
    assert ranked_settings.setting_rank.tolist() == [1, 2, 3, 4, 5, 6] * 2
    assert read_table(spark, f"{tuning_result.out_dir}/span_ranking").count() == 12


def test_confidence_report_matches_hand_computed_metrics(spark):
    rows = [
        ("a", 1, 0.9),
        ("a", 1, 0.5),
        ("a", 0, 0.5),
        ("a", 0, 0.1),
        ("a", 0, 0.7),
        ("b", 0, 0.0),
    ]
    assert rows_of(
        confidence_report(
            make_df(spark, rows, "model string, label int, confidence double"), [50]
        )
    ) == [
        ("a", 50, 5, 2, 2, 1, pytest.approx(0.8), 0.5, 0.5, 4.5 / 6),
        ("b", 50, 1, 0, 0, 0, None, None, None, None),
    ]


def test_confidence_report_covers_holdout_rows_of_both_models(outcome):
    report = outcome(forest_confidence_report).rows.set_index(["model", "cutoff_pct"])
    holdout_by_model = {
        "symbol": outcome(screen.symbol_forest_scores).rows.query("role == 'test'"),
        "pooled": outcome(pooled_forest_scores).rows.dropna(),
    }
    for model, rows in holdout_by_model.items():
        margins = (
            rows.query("label == 1").confidence.values[:, None]
            - rows.query("label == 0").confidence.values
        )
        expected = (
            len(rows),
            (rows.confidence > 0.2).sum(),
            (margins > 0).mean() + (margins == 0).mean() / 2,
        )
        assert tuple(
            report.loc[(model, 20), ["n_rows", "n_flagged", "auc"]]
        ) == pytest.approx(expected)


def test_tuning_settings_share_window_operators_and_one_shuffle(spark, capsys):
    def get_physical_plan(settings: list[WindowLengths]) -> str:
        accuracy_by_spans(make_bars_df(spark, A=range(1, 80)), settings).explain()
        return capsys.readouterr().out

    param_grid = [
        WindowLengths(sma_bars=sma, rsi_bars=rsi) for sma in (10, 20) for rsi in (7, 14)
    ]
    full_plan = get_physical_plan(param_grid)
    subset_plan = get_physical_plan([param_grid[0], param_grid[-1]])
    assert full_plan.count("Window [") == subset_plan.count("Window [")
    assert [section.count("Exchange") for section in full_plan.split("MapInArrow")] == [
        1,
        1,
    ]
