"""Evaluation of the screen's forests: grid search over window lengths and confidence threshold metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from barloom.defaults import SCREEN_HOLDOUT_DIVISOR
from barloom.functions.labels import accuracy
from barloom.models.screen import MIN_TRAINING_ROWS
from barloom.models.split import split_train_test
from barloom.models.symbol_forests import fit_and_score
from barloom.operators.features import (
    MODEL_INPUTS,
    WindowLengths,
    is_training_row,
    build_labelled_features,
)
from barloom.partitioning import repartition_by_keys

PARAM_COLUMNS = ("sma_bars", "rsi_bars", "horizon")

_COLUMNS_BY_SPAN = {
    "sma_bars": ("sma20", "sma20_uptrend"),
    "slow_sma_bars": ("sma50", "returns"),
    "rsi_bars": ("rsi",),
    "horizon": ("future_returns", "label"),
}


def accuracy_by_spans(
    bars: DataFrame, param_grid: Sequence[WindowLengths]
) -> DataFrame:
    """Return training row statistics and holdout accuracy per parameter set and symbol.

    The bars are shuffled once for the whole grid, and all forests are trained in a single stage.
    """
    features_df = _build_training_rows(repartition_by_keys(bars, "symbol"), param_grid)
    split_df = split_train_test(
        features_df,
        ["symbol"],
        "bar_date",
        SCREEN_HOLDOUT_DIVISOR,
        variants=PARAM_COLUMNS,
    )
    trainable_df = split_df.filter(col("n_rows") >= MIN_TRAINING_ROWS)
    return (
        fit_and_score(trainable_df, ["symbol", *PARAM_COLUMNS], tests_only=True)
        .groupBy(*PARAM_COLUMNS, "symbol", "n_rows", "n_test")
        .agg(
            F.sum("sma20_uptrend").alias("n_uptrend"),
            F.sum("label").alias("n_hits"),
            avg("rsi").alias("mean_rsi"),
            accuracy(col("prediction")).alias("accuracy"),
        )
    )


def rank_settings(scores: DataFrame) -> DataFrame:
    """Rank parameter sets within each horizon by mean accuracy across symbols. Ties go to shorter windows."""
    rank_window = Window.partitionBy("horizon").orderBy(
        desc("mean_accuracy"), "sma_bars", "rsi_bars"
    )
    mean_scores = scores.groupBy(*PARAM_COLUMNS).agg(
        count("*").alias("n_symbols"),
        F.round(avg("accuracy"), 9).alias("mean_accuracy"),
    )
    return mean_scores.withColumn("setting_rank", row_number().over(rank_window))


def confidence_report(scored_df: DataFrame, cutoffs_pct: Sequence[int]) -> DataFrame:
    """Compute precision (`hit_rate`) and recall per `model` and cutoff, flagging rows above that `confidence`.

    `auc` is the exact probability that a positive row has a higher confidence than a negative one, with
    ties counting half. Rows are pre-aggregated by confidence, as a forest's votes yield few distinct values.
    """
    counts_df = scored_df.groupBy("model", "confidence").agg(
        count("*").alias("n"), F.sum("label").alias("gains")
    )
    n = col("n")
    positives = col("gains")
    negatives = col("n") - col("gains")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("model").orderBy("confidence"))
        - negatives / 2
    )
    is_flagged = (col("confidence") > col("cutoff_pct") / 100).cast("int")
    n_flagged = F.sum(is_flagged * n)
    n_true_positives = F.sum(is_flagged * positives)
    return (
        counts_df.withColumn("wins", positives * negatives_below)
        .withColumn("cutoff_pct", explode(lit(sorted(set(cutoffs_pct)))))
        .groupBy("model", "cutoff_pct")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(positives).alias("n_gains"),
            n_flagged.alias("n_flagged"),
            n_true_positives.alias("n_hits"),
            try_divide(F.sum(is_flagged * n * col("confidence")), n_flagged).alias(
                "mean_confidence"
            ),
            try_divide(n_true_positives, n_flagged).alias("hit_rate"),
            try_divide(n_true_positives, F.sum(positives)).alias("recall"),
            try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def _build_training_rows(
    bars: DataFrame, param_grid: Sequence[WindowLengths]
) -> DataFrame:
    """Build training rows for every parameter set, computing each column once per distinct window length."""
    df = bars
    for param_name, columns in _COLUMNS_BY_SPAN.items():
        for length in sorted({getattr(params, param_name) for params in param_grid}):
            suffixed_cols = [
                col(column).alias(f"{column}_{length}") for column in columns
            ]
            df = build_labelled_features(
                df, spans=WindowLengths(**{param_name: length})
            ).select(*df.columns, *suffixed_cols)

    def build_feature_struct(params: WindowLengths) -> Column:
        feature_cols = [
            col(f"{column}_{getattr(params, param_name)}").alias(column)
            for param_name, columns in _COLUMNS_BY_SPAN.items()
            for column in columns
        ]
        return struct(
            *[lit(getattr(params, name)).alias(name) for name in PARAM_COLUMNS],
            *feature_cols,
        )

    training_df = df.select(
        *bars.columns, inline(array(*map(build_feature_struct, param_grid)))
    ).filter(is_training_row())
    return training_df.select(
        *PARAM_COLUMNS, "symbol", "bar_date", "label", *MODEL_INPUTS
    )
