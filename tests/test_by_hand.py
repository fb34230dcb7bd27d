"""Test jobs on two small synthetic market datasets against manually computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from barloom.plans import bars, comovement, history, panel, signals, universe
from barloom.streaming import deliveries as bar_streams
from barloom.streaming import downloads as fetch_streams
from tests.support import (
    make_symbols_response,
    deliveries,
    make_symbol_list_rows,
    payload,
    rows_of,
    write_market,
)


def december_date(day: int) -> date:
    return date(2024, 12, day)


@pytest.fixture(scope="module")
def rally(tmp_path_factory) -> str:
    """Write 50 closes at 100, touch signals at 101 on December 23 and 24, four closes at 104 and one at 50.

    The second touch bar is first delivered as 100 and later restated. The symbol is removed from the
    index on December 23 and added back on December 24.
    """
    raw_bars = deliveries("A.NS", [100] * 50 + [101, 100, 104, 104, 104, 104, 50])
    restated = {
        "bar_id": 99,
        "close_price": 101.0,
        "adjclose": 101.0,
        "loaded_at": datetime(2024, 12, 26),
    }
    responses = {
        date(2024, 11, 1): make_symbols_response("I", "A", "B"),
        december_date(10): "{",
        december_date(23): make_symbols_response("B"),
        december_date(24): make_symbols_response("A", "B"),
    }
    return write_market(
        tmp_path_factory.mktemp("rally"),
        daily_bars=[*raw_bars, raw_bars[51] | restated],
        symbol_lists=make_symbol_list_rows(L=["A.NS"]),
        index_payloads=[
            payload(n, "I", text)
            | {"fetched_at": datetime(2024, day.month, day.day, 8)}
            for n, (day, text) in enumerate(responses.items(), 1)
        ],
    )


@pytest.fixture(scope="module")
def dirty(tmp_path_factory) -> str:
    """Write four trading days of market data with quality issues.

    Includes a duplicate, a late restatement, a dividend adjustment, a gap, invalid values and two
    fetch attempts.
    """
    b = deliveries("B", [10] * 4)
    c = deliveries("C", [5, math.nan, 0, -1], 20)
    start = datetime(2025, 1, 1)
    restated = {
        "bar_id": 10,
        "close_price": 11.0,
        "adjclose": 11.0,
        "loaded_at": b[2]["loaded_at"],
    }
    attempt = {"fetched_at": start, "lookback_days": 180}
    return write_market(
        tmp_path_factory.mktemp("dirty"),
        daily_bars=[
            *(b[0], *b[:3], b[3] | {"adjclose": 5.0}, b[1] | restated),
            *(*c[:2], c[3] | {"high_price": -2.0, "volume": -1}),
            {"bar_id": 30, "loaded_at": b[3]["loaded_at"]},
        ],
        symbol_lists=make_symbol_list_rows(L="BCD"),
        fetch_log=[
            attempt | {"fetch_id": 1, "symbol": "B", "outcome": "ok"},
            attempt
            | {
                "fetch_id": 2,
                "symbol": "C",
                "outcome": "failed",
                "error_text": "timeout",
            },
        ],
        fetched_bars=[
            b[0]
            | {
                "row_id": day,
                "fetch_id": 1,
                "bar_date": december_date(day),
                "landed_at": start + timedelta(seconds=delay),
            }
            for day, delay in {25: 3601, 26: 3600, 27: 0}.items()
        ],
    )


RETURN_AFTER_TOUCHES = (104 / 101 + 50 / 101) / 2 - 1
DROP_RETURN = 50 / 104 - 1

RALLY_CASES = [
    (
        universe.constituent_records,
        "payload_id < 4",
        [
            (1, 1, "I", "I", True),
            (1, 2, "I", "A", False),
            (1, 3, "I", "B", False),
            (3, 1, "I", "B", False),
        ],
    ),
    (
        universe.membership_intervals,
        "true",
        [
            ("I", "A.NS", 1, date(2024, 11, 1), december_date(23), 1),
            ("I", "A.NS", 4, december_date(24), None, 1),
            ("I", "B.NS", 1, date(2024, 11, 1), None, 3),
        ],
    ),
    (
        signals.touch_signal_outcomes,
        "true",
        [
            (date(2024, 10, 1), False, 14, 0, 0.0, 0.0),
            (date(2024, 11, 1), False, 21, 0, 0.0, 0.0),
            (december_date(1), False, 15, 3, 0.2, 0.14 / 15),
            (december_date(1), True, 2, 1, 0.5, RETURN_AFTER_TOUCHES),
        ],
    ),
    (
        signals.touch_rule_sweep,
        "sma_bars = 10 AND proximity_bp < 200 AND horizon < 10",
        [
            (10, 50, 1, 0, 0, None),
            (10, 50, 5, 0, 0, None),
            (10, 100, 1, 2, 1, 1.5 / 101),
            (10, 100, 5, 2, 1, RETURN_AFTER_TOUCHES),
        ],
    ),
    (signals.rsi_band_hit_rates, "true", [(90, 1, 2, 1, 1, 0.5, RETURN_AFTER_TOUCHES)]),
    (
        signals.sma_crossovers,
        "true",
        [
            ("A.NS", december_date(23), "up", 100.05, 100.02),
            ("A.NS", december_date(31), "down", 98.4, 99.36),
        ],
    ),
    (
        signals.uptrend_streaks,
        "true",
        [("A.NS", december_date(23), december_date(30), 6, 3 / 101, False)],
    ),
    (
        signals.touches_by_membership,
        "true",
        [("I", "A.NS", december_date(23), 1, 101.0, 3 / 101)],
    ),
    (
        signals.touch_as_known,
        "true",
        [
            ("A.NS", december_date(23), True, True, 101, 101),
            ("A.NS", december_date(24), False, True, 100, 101),
        ],
    ),
    (
        signals.touch_trade_ledger,
        "true",
        [("A.NS", december_date(23), 101, december_date(25), 104, "gain", 2, 3 / 101)],
    ),
    (
        signals.list_portfolio_backtest,
        "n_held > 0 OR bar_date = '2024-12-31'",
        [
            ("L", december_date(24), 1, 1, 1.0, 1.0, 1.01),
            ("L", december_date(25), 1, 1, 104 / 101, 1.0, 1.04),
            ("L", december_date(31), 1, 0, 104 / 101, 1.0, 0.5),
        ],
    ),
    (panel.label_spread, "true", [("L", "A.NS", 1, 1, 55, 0)]),
    (
        comovement.rolling_list_correlation,
        "true",
        [
            ("L", "A.NS", december_date(day), 1.0, 1.0)
            for day in (23, 24, 25, 26, 27, 30, 31)
        ],
    ),
    (
        comovement.list_breadth,
        "bar_date IN ('2024-10-14', '2024-12-23', '2024-12-31')",
        [
            ("L", date(2024, 10, 14), 1, 0, 0, 0, None, None),
            ("L", december_date(23), 1, 1, 0, 1, 0.01, 0.01),
            ("L", december_date(31), 1, 0, 1, 0, DROP_RETURN, DROP_RETURN),
        ],
    ),
    (
        bar_streams.stream_latest_indicators,
        "true",
        [("A.NS", december_date(31), 50, 98.4, 99.36, 0, DROP_RETURN, 400 / 58, False)],
    ),
    (
        bar_streams.stream_candles,
        "bucket_start > '2024-12-10'",
        [
            ("A.NS", december_date(13), 100, 100, 100, 100, 600, 6),
            ("A.NS", december_date(23), 101, 104, 50, 50, 700, 7),
        ],
    ),
]

DIRTY_MARKET_CASES = [
    (
        bars.bar_quality_audit,
        [
            (None, 1, 1, 1, 1, 0, 0, 0, 0),
            ("B", 6, 5, 0, 0, 0, 0, 0, 1),
            ("C", 3, 3, 0, 1, 1, 1, 1, 0),
        ],
    ),
    (bars.history_gaps, [("C", december_date(27), december_date(30), 2)]),
    (
        bars.bar_revision_log,
        [(10, "B", december_date(27), 2, 1, "close_price,adjclose", 10, 11)],
    ),
    (bars.adjustment_events, [("B", december_date(31), december_date(30), 0.5, -0.5)]),
    (history.feed_reconciliation, [("B", 1, 1, 1, 2, 1, 1.0)]),
    (
        history.download_queue,
        [("C", "failed", 1, "timeout", None), ("D", "never_tried", 0, None, None)],
    ),
    (
        bar_streams.stream_load_monitor,
        [
            (december_date(26), 19, 2, 0, 0, 0, 0),
            (december_date(27), 19, 2, 0, 1, 0, 0),
            (december_date(30), 19, 2, 0, 0, 1, 3),
            (december_date(31), 19, 3, 1, 1, 0, 0),
        ],
    ),
    (
        fetch_streams.stream_fetch_join,
        [
            (1, "B", "ok", 2, december_date(26), december_date(27)),
            (2, "C", "failed", 0, None, None),
        ],
    ),
]


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "shown", "rows"), RALLY_CASES, ids=[job.__name__ for job, *_ in RALLY_CASES]
)
def test_job_returns_expected_rows_for_rally(spark, rally, job, shown, rows):
    assert rows_of(job(spark, rally).filter(shown)) == approx_rows(rows)


@pytest.mark.parametrize(
    ("job", "rows"),
    DIRTY_MARKET_CASES,
    ids=[job.__name__ for job, _ in DIRTY_MARKET_CASES],
)
def test_job_returns_expected_rows_for_dirty_data(spark, dirty, job, rows):
    assert rows_of(job(spark, dirty)) == approx_rows(rows)
