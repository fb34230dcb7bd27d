"""Walk-forward backtests: each quarter is scored by a forest trained only on earlier data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    trunc,
    when,
)

from barloom.functions.labels import accuracy
from barloom.models.split import TEST, TRAIN
from barloom.models.symbol_forests import fit_and_score
from barloom.operators.features import MODEL_INPUTS, is_sma20_touch
from barloom.operators.signals import outcome_aggs
from barloom.partitioning import repartition_by_keys

FOLD_KEYS = ("symbol", "quarter_start")

_MIN_QUARTER_DAYS = 90


def build_quarterly_folds(
    df: DataFrame, lookback_days: int, is_tested: Column
) -> DataFrame:
    """Build a fold of 'test' rows and earlier 'train' rows per symbol and quarter, where both exist.

    To avoid look-ahead bias, a row is used for training only if its `label_date` precedes the quarter.
    """
    quarter_start = col("quarter_start")
    quarters_ahead = col("quarters_ahead")
    quarter_offsets = sequence(lit(0), lit(lookback_days // _MIN_QUARTER_DAYS + 1))
    is_train = (datediff(quarter_start, "bar_date") <= lookback_days) & (
        col("label_date") < quarter_start
    )
    folds = (
        df.withColumn("quarters_ahead", explode(quarter_offsets))
        .withColumn(
            "quarter_start",
            add_months(trunc("bar_date", "quarter"), 3 * quarters_ahead),
        )
        .withColumn(
            "role", when((quarters_ahead == 0) & is_tested, TEST).when(is_train, TRAIN)
        )
        .dropna(subset="role")
        .select(
            *FOLD_KEYS, "bar_date", "role", "label", "future_returns", *MODEL_INPUTS
        )
    )
    fold_window = Window.partitionBy(*FOLD_KEYS)
    has_both_roles = F.min("role").over(fold_window) != F.max("role").over(fold_window)
    return (
        repartition_by_keys(folds, *FOLD_KEYS)
        .withColumn("is_whole", has_both_roles)
        .filter("is_whole")
        .drop("is_whole")
    )


def fold_accuracy(df: DataFrame, lookback_days: int) -> DataFrame:
    """Return the forest's accuracy and the majority-class baseline accuracy per symbol and quarter."""
    is_train = col("role") == TRAIN
    is_majority_positive = avg(when(is_train, col("label"))) > 0.5
    baseline = when(is_majority_positive, accuracy(lit(1))).otherwise(accuracy(lit(0)))
    return (
        fit_and_score(
            build_quarterly_folds(df, lookback_days, is_tested=lit(True)),
            FOLD_KEYS,
            tests_only=True,
        )
        .groupBy(*FOLD_KEYS)
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(~is_train).alias("n_test"),
            baseline.alias("baseline_accuracy"),
            accuracy(col("prediction")).alias("accuracy"),
        )
    )


def backtest_signals(df: DataFrame, lookback_days: int, proximity: float) -> DataFrame:
    """Aggregate the outcomes of SMA touches per quarter, split by whether the forest predicted a buy."""
    folds = build_quarterly_folds(df, lookback_days, is_sma20_touch(proximity))
    scored_df = fit_and_score(folds, FOLD_KEYS, tests_only=True)
    return (
        scored_df.filter(col("role") == TEST)
        .groupBy("quarter_start", (col("prediction") == 1).alias("is_buy"))
        .agg(count("*").alias("n_signals"), *outcome_aggs())
    )
