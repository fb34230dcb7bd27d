from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from barloom.functions import indicators
from barloom.functions.labels import binary_label
from barloom.operators import features
from barloom.operators.bars import current_bars, filter_date_range
from barloom.plans.indicators import features_incremental_update
from barloom.plans.indicators_sql import TECHNICAL_FEATURES
from tests.support import (
    assert_matches_sql,
    make_bars_df,
    deliveries,
    get_file_mtimes,
    make_df,
    make_input_table,
    rows_of,
    count_parquet_rows,
    weekdays,
    write_market,
)

PRICE = st.integers(-4, 400).map(lambda quarters: quarters / 4)
PRICE_SEGMENT = st.one_of(
    st.lists(PRICE, min_size=15, max_size=60),
    st.just([None]),
    PRICE.map(lambda p: [p] * 22),
)
PRICE_HISTORY = st.lists(PRICE_SEGMENT, min_size=1, max_size=5).map(
    lambda segments: sum(segments, [])
)


def test_short_window_indicators_match_expected_values(spark):
    close = col("close_price")
    window = indicators.bar_window()
    gain, loss = indicators.gain_loss(close - lag(close).over(window))
    bars_df = make_bars_df(spark, A=[10, 11, 12, 11, 13, 13, 13, 13]).withColumns(
        {"gain": gain, "loss": loss}
    )
    result_df = bars_df.select(
        "bar_date",
        F.round(indicators.sma(close, window, 3), 3),
        indicators.sma_uptrend(close, window, 3),
        F.round(
            indicators.rsi(
                *[indicators.sma(col(column), window, 3) for column in ("gain", "loss")]
            ),
            3,
        ),
        binary_label(indicators.forward_return(close, window, 2)),
    )
    assert [row[1:] for row in rows_of(result_df)] == [
        (None, 0, None, 1),
        (None, 0, None, 0),
        (11, 0, 100, 1),
        (11.333, 1, 66.667, 1),
        (12, 1, 75, 0),
        (12.333, 1, 66.667, 0),
        (13, 1, 100, 0),
        (13, 0, None, 0),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(history=PRICE_HISTORY)
def test_indicators_match_pandas_reference(spark, history):
    result = (
        features.with_indicators(make_bars_df(spark, A=history).repartition(3))
        .orderBy("bar_date")
        .toPandas()
    )
    close = pd.Series(history, dtype=float)
    change = close.diff().fillna(0)
    gains = change.clip(lower=0).rolling(14).sum()
    losses = change.clip(upper=0).rolling(14).sum()

    np.testing.assert_allclose(result.sma20, close.rolling(20).mean(), atol=1e-9)
    np.testing.assert_allclose(result.sma50, close.rolling(50).mean(), atol=1e-9)
    np.testing.assert_allclose(result.rsi, 100 * gains / (gains - losses), atol=1e-9)
    assert result.sma20_uptrend.eq(close.rolling(20).sum().diff() > 0).all()
    assert result.rsi.dropna().between(0, 100).all()


def test_indicators_have_no_lookahead_bias(spark):
    history = list(100 + np.sin(np.arange(70)))
    bars_df = features.with_indicators(
        make_bars_df(spark, A=[*history, 100], B=[*history, None])
    )
    earlier_df = bars_df.filter(col("bar_date") < weekdays(1)[0])
    assert earlier_df.select(
        "bar_date", *features.INDICATORS
    ).distinct().count() == len(history)


def test_return_from_100_to_102_exceeds_two_percent_label_threshold(spark):
    labelled_df = features.with_labels(make_bars_df(spark, A=[100, None, 0, 1, 1, 102]))
    assert [label for _, label in rows_of(labelled_df, "bar_date", "label")] == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_is_touch_requires_close_above_sma_by_at_most_one_percent(spark):
    prices_df = make_df(
        spark, [(99.5,), (100.0,), (101.0,), (101.01,), (None,)], "close double"
    )
    result_df = prices_df.withColumn(
        "passes", indicators.is_touch(col("close"), lit(100.0), lit(1))
    )
    assert rows_of(result_df) == [
        (None, False),
        (99.5, False),
        (100, False),
        (101, True),
        (101.01, False),
    ]


def test_lookback_includes_as_of_date_and_previous_179_days(spark):
    days = [date(2024, 7, 4), date(2024, 7, 5), date(2024, 12, 31), date(2025, 1, 1)]
    filtered_df = filter_date_range(
        make_df(spark, zip(days), "bar_date date"), date(2024, 12, 31), 180
    )
    assert rows_of(filtered_df) == list(zip(days[1:3]))


@pytest.mark.parametrize(("bar_id", "n_revised"), [(1000, 50), (-1, 0)])
def test_restated_bar_revises_only_dependent_rows(spark, bar_id, n_revised):
    history = deliveries("A", 100 + np.sin(np.arange(250)))
    stored_df = features.build_feature_rows(
        current_bars(spark.createDataFrame(make_input_table("daily_bars", history)))
    )
    batch = make_input_table(
        "daily_bars", [history[100] | {"bar_id": bar_id, "close_price": 7.0}]
    )
    revised_df = features.revised_feature_rows(
        stored_df, spark.createDataFrame(batch), update_no=2
    )
    assert rows_of(revised_df, "bar_date") == list(
        zip(weekdays(250)[100 : 100 + n_revised])
    )


def test_incremental_update_preserves_old_partitions_and_is_idempotent(spark, tmp_path):
    data_dir = write_market(
        tmp_path / "in", daily_bars=deliveries("A", 100 + np.sin(np.arange(250)))
    )
    first_run_df = features_incremental_update(
        spark, data_dir, out_dir=str(tmp_path / "out")
    )
    mtimes = get_file_mtimes(tmp_path / "out", "part-*.parquet")
    assert first_run_df.filter("is_new").count() == 6
    quarters = [
        path.parent.name[-2:]
        for path in mtimes
        if path.is_relative_to(tmp_path / "out/features")
    ]
    assert sorted(quarters) == ["q1", "q2", "q3", "q4", "q4"]
    assert count_parquet_rows(tmp_path / "out/features") == 250

    rerun_df = features_incremental_update(
        spark, data_dir, out_dir=str(tmp_path / "out")
    )
    assert get_file_mtimes(tmp_path / "out", "part-*.parquet") == mtimes
    assert_matches_sql(rerun_df.toArrow(), data_dir, TECHNICAL_FEATURES)
