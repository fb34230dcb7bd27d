from datetime import date

from barloom.operators.candles import fixed_candles
from barloom.plans.bars import calendar_candles, resample_candles
from barloom.plans.history import bar_store_build
from tests.support import make_df, rows_of


def test_fixed_candles_match_expected_ohlcv(spark):
    bars = [
        ("A", date(2024, 1, 3), 10, 100),
        ("A", date(2024, 1, 5), 12, 200),
        ("A", date(2024, 1, 12), 9, 300),
        ("A", date(2024, 1, 13), None, 50),
        ("A", date(2024, 1, 15), 11, 400),
        ("A", date(2024, 2, 2), 14, None),
    ]
    schema = "symbol string, bar_date date, adjclose double, volume bigint"
    assert rows_of(fixed_candles(make_df(spark, bars, schema)).drop("symbol")) == [
        (date(2024, 1, 3), 10, 12, 9, 9, 600, 3),
        (date(2024, 1, 13), 11, 11, 11, 11, 450, 2),
        (date(2024, 1, 23), None, None, None, None, 0, 0),
        (date(2024, 2, 2), 14, 14, 14, 14, 0, 1),
    ]


def test_every_grain_preserves_total_volume_per_symbol(outcome):
    total_volumes = outcome(bar_store_build).rows.groupby("symbol").volume.sum()
    candles_by_grain = [
        candles for _, candles in outcome(calendar_candles).rows.groupby("grain")
    ]
    for candles in [outcome(resample_candles).rows, *candles_by_grain]:
        assert candles.groupby("symbol").volume.sum().eq(total_volumes).all()
