from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from barloom.functions.labels import TRADE_LABELS, hard_vote
from barloom.sources.folders import checkpoint_to_shared_folder
from barloom.sources.tables import read_table
from tests.support import (
    deliveries,
    make_df,
    make_symbol_list_rows,
    rows_of,
    write_market,
)


@pytest.fixture(scope="module")
def follower_market(tmp_path_factory) -> str:
    """Write bars, price files and symbol lists in which FOLLOWER's returns lag LEADER's by one day."""
    rng = np.random.default_rng(0)
    returns = {"LEADER": rng.choice([-0.15, 0, 0.18], size=160)}
    returns = {"FOLLOWER": np.roll(returns["LEADER"], 1), **returns}
    returns |= {f"NOISE{n}": rng.normal(0, 0.01, 160) for n in range(10)}
    bars = {
        s: deliveries(s, np.cumprod(1 + returns[s]), 1000 * n)
        for n, s in enumerate(returns)
    }
    csv_bodies = {
        s: "".join(f"\n{bar['bar_date']},{bar['adjclose']}" for bar in bars[s])
        for s in bars
    }
    return write_market(
        tmp_path_factory.mktemp("follower"),
        daily_bars=sum(bars.values(), []),
        bar_files=[
            {"file_name": f"{s}.csv", "csv_text": f",adjclose{body}"}
            for s, body in csv_bodies.items()
        ],
        symbol_lists=make_symbol_list_rows(
            WIDE=list(returns), PAIR=["FOLLOWER", "LEADER"]
        ),
    )


def most_common_label(labels) -> str:
    return max(sorted(labels), key=Counter(labels).get)


def predict_5nn(x, y, query) -> str:
    return most_common_label(
        y[np.argsort(((x - query) ** 2).sum(axis=1), kind="stable")[:5]]
    )


def test_hard_vote_resolves_three_way_tie_to_buy(spark):
    votes = make_df(
        spark,
        [("sell", "hold", "buy"), ("sell", "sell", "buy")],
        "a string, b string, c string",
    )
    assert rows_of(votes, "b", hard_vote([col(c) for c in "abc"])) == [
        ("hold", "buy"),
        ("sell", "sell"),
    ]
