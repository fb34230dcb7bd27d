"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from barloom.operators.features import with_indicators
from barloom.plans import bars, comovement, indicators, panel, screen, signals
from barloom.plans.market import MarketData


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (bars.latest_bars, 1),
        (bars.resample_candles, 2),
        (bars.calendar_candles, 2),
        (indicators.technical_features_newest_first, 2),
        (signals.sma_touch_history, 2),
        (signals.uptrend_streaks, 2),
        (signals.touch_as_known, 2),
        (signals.touch_rule_sweep, 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_map_side_aggregation(
    spark, market, capsys, job, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(job(spark, market), capsys), re.MULTILINE
    )
    assert operators.count("Exchange") == shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_indicator_scan_prunes_unused_columns(spark, market, capsys):
    read_schema = "ReadSchema: struct<bar_id:bigint,symbol:string,bar_date:date,close_price:double>"
    assert read_schema in get_query_plan(
        indicators.relative_strength(spark, market), capsys
    )


@pytest.mark.parametrize(
    ("job", "first_day"),
    [
        (screen.screen_evaluate_symbols, "2024-07-05"),
        (panel.trade_labels, "2020-01-03"),
        (comovement.top_correlated_peers, "2020-01-03"),
    ],
)
def test_lookback_filter_is_pushed_down_and_all_joins_are_equi_joins(
    spark, market, capsys, job, first_day
):
    plan = get_query_plan(job(spark, market), capsys)
    assert f"GreaterThanOrEqual(bar_date,{first_day})" in plan
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


def test_moving_averages_and_uptrend_reuse_one_close_price_sum(spark, market, capsys):
    features_df = with_indicators(MarketData(spark, market).bars())
    assert get_query_plan(features_df, capsys).count("sum(close_price") == 1
