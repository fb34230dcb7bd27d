from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from barloom.models.pooled import fit_pooled_forest, score_pooled
from barloom.models.segments import PROFILE_FEATURES, segment_profiles
from barloom.plans.market_models import (
    buy_signal_backtest,
    pooled_forest_scores,
    symbol_segments,
    walk_forward_accuracy,
)
from barloom.plans.market_models_sql import (
    BACKTESTED_TOUCHES,
    POOLED_SCORING_ROWS,
    SYMBOL_PROFILES,
    WALK_FORWARD_BASELINES,
)
from tests.support import (
    assert_matches_sql,
    deliveries,
    make_df,
    append_parquet_file,
    rows_of,
    write_market,
)


def make_cyclical_bars(n_symbols: int) -> list[dict]:
    """Generate bars with long-period sinusoidal prices so that trends tend to persist."""
    prices = [100 + 20 * np.sin(np.arange(400) / 9 + n) for n in range(n_symbols)]
    return [
        bar
        for n in range(n_symbols)
        for bar in deliveries(f"S{n}", prices[n], 1000 * n)
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(pooled_forest_scores, POOLED_SCORING_ROWS, id="pooled"),
        pytest.param(walk_forward_accuracy, WALK_FORWARD_BASELINES, id="walk forward"),
        pytest.param(symbol_segments, SYMBOL_PROFILES, id="segments"),
    ],
)
def test_model_input_rows_match_reference_sql(outcome, market, job, sql):
    assert_matches_sql(outcome(job).table, market, sql)


def test_pooled_forest_learns_trends_without_lookahead_bias(spark, tmp_path):
    data_dir = write_market(tmp_path, daily_bars=make_cyclical_bars(6))
    scores = (
        pooled_forest_scores(spark, data_dir)
        .toPandas()
        .set_index(["symbol", "bar_date"])
    )
    labelled = scores.dropna()
    assert labelled.prediction.eq(labelled.label).mean() > 0.9

    append_parquet_file(
        data_dir,
        "daily_bars",
        deliveries("NEWCOMER", 100 + 50 * np.cos(np.arange(60)), first_id=10_000),
    )
    rerun_scores = (
        pooled_forest_scores(spark, data_dir)
        .toPandas()
        .set_index(["symbol", "bar_date"])
    )
    assert len(rerun_scores) == len(scores) + 11
    assert rerun_scores.loc[scores.index].equals(scores)


def test_pooled_confidence_matches_positive_label_rate(spark):
    row_id = col("id")
    features = {
        "sma20_uptrend": row_id % 2,
        "returns": row_id % 4 / 100,
        "rsi": lit(50.0),
        "label": (row_id % 40 < 4).cast("int"),
    }
    train_df = spark.range(40_000).withColumns(
        features | {"symbol": row_id, "bar_date": lit(date(2024, 1, 1))}
    )
    scored_df = score_pooled(
        fit_pooled_forest(train_df, 40_000, max_depth=3), train_df.limit(4)
    )
    assert [
        confidence for confidence, in rows_of(scored_df, "confidence")
    ] == pytest.approx([0.1] * 4, abs=0.01)


def test_pooled_scores_are_empty_without_labels_before_cutoff(spark, market):
    assert pooled_forest_scores(spark, market, cutoff=date(2000, 1, 1)).isEmpty()


def test_walk_forward_beats_baseline_on_cyclical_prices_and_ties_on_single_class(
    spark, tmp_path
):
    steady_bars = deliveries("STEADY", 1.01 ** np.arange(200), first_id=10_000)
    metrics = walk_forward_accuracy(
        spark, write_market(tmp_path, daily_bars=make_cyclical_bars(3) + steady_bars)
    ).toPandas()
    cyclical_metrics = metrics.query("symbol != 'STEADY' and n_train > 100")
    assert (
        cyclical_metrics.accuracy.mean()
        > 0.9
        > 0.7
        > cyclical_metrics.baseline_accuracy.mean()
    )
    assert set(
        metrics.query("symbol == 'STEADY'")[
            ["accuracy", "baseline_accuracy"]
        ].values.flat
    ) == {1}


def test_backtest_buy_and_rejected_signals_sum_to_all_touches(outcome, market):
    by_quarter = outcome(buy_signal_backtest).table.group_by("quarter_start")
    totals = by_quarter.aggregate([("n_signals", "sum"), ("n_hits", "sum")])
    totals = totals.rename_columns(["quarter_start", "n_signals", "n_hits"])
    assert_matches_sql(totals, market, BACKTESTED_TOUCHES)


def test_buy_signals_outperform_rejected_signals_on_cyclical_prices(spark, tmp_path):
    backtest_df = buy_signal_backtest(
        spark, write_market(tmp_path, daily_bars=make_cyclical_bars(3)), proximity=0.2
    )
    totals = backtest_df.toPandas().groupby("is_buy")[["n_signals", "n_hits"]].sum()
    rejected_hit_rate, buy_hit_rate = totals.n_hits / totals.n_signals
    assert buy_hit_rate > 0.9 and rejected_hit_rate < 0.1


def test_segments_converge_and_are_numbered_by_min_symbol(outcome):
    rows = outcome(symbol_segments).rows.sort_values("symbol")
    profiles = rows[list(PROFILE_FEATURES)]
    scaled_profiles = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled_profiles.groupby(rows.segment).mean().to_numpy()
    distances = np.linalg.norm(scaled_profiles.to_numpy()[:, None] - centroids, axis=2)
    assert rows.segment.unique().tolist() == [1, 2, 3, 4, 5]
    assert rows.segment.eq(distances.argmin(axis=1) + 1).all()
    np.testing.assert_allclose(rows.distance, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize("n_profiles", [1, 3])
def test_segment_count_is_capped_at_distinct_profile_count(spark, n_profiles):
    rows = [(f"S{n}", n % n_profiles / 10, 0.1, 0.3) for n in range(9)]
    schema = "symbol string, " + ", ".join(
        f"{feature} double" for feature in PROFILE_FEATURES
    )
    segments_df = segment_profiles(make_df(spark, rows, schema), n_segments=5)
    expected = [
        (f"S{n}", n % n_profiles + 1, pytest.approx(0, abs=1e-9)) for n in range(9)
    ]
    assert rows_of(segments_df, "symbol", "segment", "distance") == expected
