"""Modelling jobs over the price history of all symbols, whether or not they are on a list."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from barloom.defaults import (
    AS_OF,
    POOLED_CUTOFF,
    POOLED_DEPTH,
    SCREEN_LOOKBACK_DAYS,
    TOUCH_PROXIMITY,
)
from barloom.models import pooled
from barloom.models.segments import segment_profiles, build_symbol_profiles
from barloom.models.split import TEST
from barloom.models.tuning import confidence_report
from barloom.models.walk_forward import fold_accuracy, backtest_signals
from barloom.operators.features import (
    INDICATORS,
    MODEL_INPUTS,
    all_not_null,
    build_labelled_features,
)
from barloom.partitioning import repartition_by_keys
from barloom.plans import screen
from barloom.plans.market import MarketData
from barloom.sources.folders import (
    checkpoint_to_shared_folder,
    generate_folder_name,
    resolve_output_folder,
)
from barloom.sources.inputs import BAR_KEY


def pooled_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = POOLED_CUTOFF,
    max_depth: int = POOLED_DEPTH,
) -> DataFrame:
    """Train a pooled random forest on all labels known before `cutoff` and score bars from that date on.

    This covers symbols with too little history for a per-symbol model. The model is saved under
    `pooled_forest/` and reloaded for scoring.
    """
    df = _load_complete_rows(spark, data_dir)
    df = checkpoint_to_shared_folder(
        df.select(*BAR_KEY, *MODEL_INPUTS, "future_returns", "label", "label_date")
    )
    is_labelled = col("future_returns").isNotNull()
    train_df = df.filter(is_labelled & (col("label_date") < cutoff))
    n_train = train_df.count()
    inference_df = df.filter(col("bar_date") >= cutoff)
    if n_train:
        model_path = f"{resolve_output_folder(spark, out_dir)}/pooled_forest/{generate_folder_name()}"
        pooled.fit_pooled_forest(train_df, n_train, max_depth).save(model_path)
        scores = pooled.score_pooled(
            RandomForestClassificationModel.load(model_path), inference_df
        )
    else:
        scores = inference_df.limit(0).withColumns(
            {"confidence": lit(0.0), "prediction": lit(0)}
        )
    return scores.select(
        *BAR_KEY,
        when(is_labelled, col("label")).alias("label"),
        lit(n_train).cast("bigint").alias("n_train"),
        "confidence",
        "prediction",
    )


def forest_confidence_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    cutoff: date = POOLED_CUTOFF,
    cutoffs_pct: Sequence[int] = tuple(range(0, 100, 10)),
) -> DataFrame:
    """Evaluate the per-symbol and pooled forests on held-out bars at each confidence threshold."""
    symbol_scores = screen.symbol_forest_scores(
        spark, data_dir, as_of=as_of, tests_only=True
    )
    pooled_scores = pooled_forest_scores(spark, data_dir, cutoff=cutoff).dropna(
        subset="label"
    )
    test_scores = symbol_scores.filter(col("role") == TEST).select(
        lit("symbol").alias("model"), "label", "confidence"
    )
    return confidence_report(
        test_scores.union(pooled_scores.select(lit("pooled"), "label", "confidence")),
        cutoffs_pct,
    )


def walk_forward_accuracy(
    spark: SparkSession, data_dir: str, *, lookback_days: int = SCREEN_LOOKBACK_DAYS
) -> DataFrame:
    """Backtest the per-symbol forests quarter by quarter against a majority-class baseline.

    Unlike the screen's accuracy, which uses a random train/test split, this avoids look-ahead bias.
    """
    return fold_accuracy(
        _load_complete_rows(spark, data_dir).dropna(subset="future_returns"),
        lookback_days,
    )


def buy_signal_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
    proximity: float = TOUCH_PROXIMITY,
) -> DataFrame:
    """Backtest the full screen, comparing the SMA touch signals the forests accepted and rejected."""
    labelled_df = _load_complete_rows(spark, data_dir).dropna(subset="future_returns")
    return backtest_signals(labelled_df, lookback_days, proximity)


def symbol_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster symbols by volatility, mean RSI and share of bars in an uptrend."""
    return segment_profiles(
        build_symbol_profiles(MarketData(spark, data_dir).bars()), segments
    )


def _load_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = repartition_by_keys(MarketData(spark, data_dir).bars(), "symbol")
    return build_labelled_features(bars).filter(all_not_null(*INDICATORS))
