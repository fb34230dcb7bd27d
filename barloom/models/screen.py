"""Stock screen: a price rule selects candidates, and a per-symbol forest confirms or rejects them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from barloom.defaults import SCREEN_HOLDOUT_DIVISOR, TOUCH_PROXIMITY
from barloom.functions.labels import accuracy
from barloom.models.split import split_train_test
from barloom.models.symbol_forests import fit_and_score
from barloom.operators.features import (
    INDICATORS,
    MODEL_INPUTS,
    STANDARD_SPANS,
    WindowLengths,
    all_not_null,
    is_training_row,
    build_labelled_features,
    is_sma20_touch,
)
from barloom.partitioning import repartition_by_keys

BUY = "Buy"
UNLISTED = "unlisted"

# At least one train row and one test row.
MIN_TRAINING_ROWS = 2


@dataclass(frozen=True)
class ScreenRules:
    """Settings for which bar is scored per symbol and how close it must be to its moving average.

    By default, the latest bar with all indicators is scored. `score_labelled` uses the last training
    row instead. `newest_first` reverses the time order throughout, so the last bar is the oldest.
    """

    proximity: float = TOUCH_PROXIMITY
    newest_first: bool = False
    score_labelled: bool = False
    spans: WindowLengths = STANDARD_SPANS

    def of_scored_bar(self, value: Column) -> Column:
        """Return an aggregate expression that selects `value` from the scored bar."""
        is_candidate = (
            is_training_row() if self.score_labelled else all_not_null(*INDICATORS)
        )
        last_by = min_by if self.newest_first else max_by
        return last_by(value, when(is_candidate, col("bar_date")))


DEFAULT_RULES = ScreenRules()


def prepare_train_test_rows(
    bars: DataFrame, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Return all bars of trainable symbols, with features added and `role` set on training rows."""
    features_df = build_labelled_features(
        repartition_by_keys(bars, "symbol"), rules.newest_first, rules.spans
    )
    split_df = split_train_test(
        features_df, ["symbol"], "bar_date", SCREEN_HOLDOUT_DIVISOR, is_training_row()
    )
    return split_df.filter(col("n_rows") >= MIN_TRAINING_ROWS)


def evaluate_symbols(bars: DataFrame, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Train and test a forest per symbol, then apply it and the price rule to the scored bar."""
    closing_date = rules.of_scored_bar(col("bar_date")).over(
        Window.partitionBy("symbol")
    )
    is_scored = col("bar_date") == col("closing_date")
    prepared_df = (
        prepare_train_test_rows(bars, rules)
        .withColumns(
            {"closing_date": closing_date, "is_touch": is_sma20_touch(rules.proximity)}
        )
        .filter(is_scored | col("role").isNotNull())
    )

    def agg_on_closing_date(*columns: str) -> list[Column]:
        return [F.max(when(is_scored, col(column))).alias(column) for column in columns]

    group_cols = ["symbol", "n_rows", "n_test", "closing_date"]
    price_rule_cols = ["close_price", "sma20", "is_touch"]
    input_df = prepared_df.select(
        *group_cols, *price_rule_cols, "bar_date", "role", "label", *MODEL_INPUTS
    )
    return (
        fit_and_score(input_df, tests_only=True, also=is_scored)
        .groupBy(*group_cols)
        .agg(
            *agg_on_closing_date(*price_rule_cols),
            accuracy(col("prediction")).alias("accuracy"),
            *agg_on_closing_date("confidence", "prediction"),
        )
        .withColumn("is_buy", col("is_touch") & (col("prediction") == 1))
    )


def signal_report(evaluated_df: DataFrame) -> DataFrame:
    """Return a report row per symbol passing the price rule. `prediction` is null if the forest rejects it."""
    close = col("close_price")
    sma20 = col("sma20")
    return evaluated_df.filter("is_touch").select(
        "symbol",
        bround("accuracy", 2).alias("accuracy"),
        when(col("is_buy"), BUY).alias("prediction"),
        "confidence",
        close.alias("current_price"),
        "sma20",
        (close > sma20).alias("is_above_sma20"),
        F.abs(close - sma20).alias("distance_to_sma20"),
        col("closing_date").cast("string").alias("closing_date"),
    )


def signal_changes(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add the `touch_change` since the previous day's results, and mark dropped symbols as 'unlisted'."""
    previous_touches = previous_df.filter(col("status") != UNLISTED).select(
        "symbol", col("is_touch").alias("was_touch")
    )
    touched = col("is_touch")
    was_touch = col("was_touch")
    return (
        current_df.join(previous_touches, "symbol", "full")
        .fillna(
            {"status": UNLISTED}
            | dict.fromkeys(["refreshed", "is_touch", "is_buy"], False)
        )
        .withColumn(
            "touch_change",
            when(touched & was_touch, "stayed")
            .when(touched, "entered")
            .when(was_touch, "left"),
        )
        .drop("accuracy", "was_touch")
    )


def screen_universe(
    bars: DataFrame, status_df: DataFrame, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Build the `signal_report`, training only the few symbols whose `symbol_status` shows a touch."""
    candidates = status_df.filter((col("status") == "ok") & col("is_touch"))
    return signal_report(
        evaluate_symbols(bars.join(candidates, "symbol", "left_semi"), rules)
    )


def symbol_status(
    symbols: DataFrame,
    bars: DataFrame,
    invalid_symbols: DataFrame | None = None,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Check whether each symbol can be screened and passes the price rule, without training a model.

    `status` is 'bad_data' for `invalid_symbols`, and otherwise 'no_data', 'too_short' or 'ok'.
    """
    invalid_symbols = symbols.limit(0) if invalid_symbols is None else invalid_symbols
    symbol_stats = (
        build_labelled_features(bars, rules.newest_first, rules.spans)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            count_if(is_training_row()).alias("n_rows"),
            rules.of_scored_bar(is_sma20_touch(rules.proximity)).alias("is_touch"),
        )
    )
    status = (
        when(col("is_spoilt"), "bad_data")
        .when(col("n_bars") == 0, "no_data")
        .when(col("n_rows") < MIN_TRAINING_ROWS, "too_short")
        .otherwise("ok")
    )
    return (
        symbols.join(symbol_stats, "symbol", "left")
        .join(
            invalid_symbols.select("symbol", lit(True).alias("is_spoilt")),
            "symbol",
            "left",
        )
        .fillna({"n_bars": 0, "n_rows": 0, "is_touch": False})
        .select("symbol", status.alias("status"), "n_bars", "n_rows", "is_touch")
    )
