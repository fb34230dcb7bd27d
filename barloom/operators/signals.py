"""Detect trading signals in price history and measure their forward returns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from barloom.defaults import MOVE_THRESHOLD, TOUCH_PROXIMITY
from barloom.functions import indicators
from barloom.functions.indicators import bar_window
from barloom.operators.features import (
    build_labelled_features,
    is_sma20_touch,
    with_indicators,
)
from barloom.sources.inputs import BAR_KEY

# Relative tolerance for comparing SMAs, so that floating-point error cannot cause false crossovers.
_CROSSING_TOLERANCE = 1e-9


def outcome_aggs() -> list[Column]:
    """Return aggregate expressions over `future_returns`: hit count, hit rate and mean return."""
    hit_count = count_if(col("future_returns") > MOVE_THRESHOLD)
    return [
        hit_count.alias("n_hits"),
        try_divide(hit_count, count("future_returns")).alias("hit_rate"),
        avg("future_returns").alias("mean_return"),
    ]


def sma_touch_filter(bars: DataFrame, proximity: float = TOUCH_PROXIMITY) -> DataFrame:
    """Return SMA touches with their forward returns and the number of bars since the previous touch."""
    bar_no = col("bar_no")
    return (
        build_labelled_features(bars)
        .withColumn("bar_no", row_number().over(bar_window()))
        .filter(is_sma20_touch(proximity))
        .select(
            *BAR_KEY,
            "close_price",
            "sma20",
            (col("close_price") - col("sma20")).alias("distance_to_sma20"),
            (bar_no - lag(bar_no).over(bar_window())).alias("bars_since_touch"),
            "future_returns",
        )
    )


def sweep_touch_rule(
    bars: DataFrame,
    sma_lengths: Sequence[int],
    proximities_bp: Sequence[int],
    horizons: Sequence[int],
) -> DataFrame:
    """Backtest the SMA touch rule for every parameter combination in a single pass over the bars."""
    close, window = col("close_price"), bar_window()
    windowed = bars.select(
        close,
        *[indicators.sma(close, window, n).alias(f"sma_{n}") for n in sma_lengths],
        *[
            (close > lag(close, n).over(window)).cast("int").alias(f"rose_{n}")
            for n in sma_lengths
        ],
        *[
            indicators.forward_return(close, window, n).alias(f"ahead_{n}")
            for n in horizons
        ],
    )

    def build_premium_struct(n: int) -> Column:
        premium = indicators.premium_over_rising_sma(
            close, col(f"sma_{n}"), col(f"rose_{n}")
        )
        return struct(lit(n).alias("sma_bars"), premium.alias("premium"))

    def build_return_struct(n: int) -> Column:
        return struct(
            lit(n).alias("horizon"), col(f"ahead_{n}").alias("future_returns")
        )

    param_cols = ["sma_bars", "proximity_bp", "horizon"]
    signals = (
        windowed.select("*", inline(array(*map(build_premium_struct, sma_lengths))))
        .withColumn("proximity_bp", explode(lit(list(proximities_bp))))
        .filter(col("premium") <= col("proximity_bp") / 10_000)
        .select(
            "sma_bars",
            "proximity_bp",
            inline(array(*map(build_return_struct, horizons))),
        )
    )
    # Add a row with a null return per combination so that those with no signals stay in the result.
    param_grid = [
        struct(*map(lit, values))
        for values in product(sma_lengths, proximities_bp, horizons)
    ]
    placeholders = bars.sparkSession.range(1).select(
        inline(array(*param_grid)).alias(*param_cols)
    )
    return (
        signals.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(count("future_returns").alias("n_signals"), *outcome_aggs())
        .drop("hit_rate")
    )


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where the fast SMA crosses above the slow SMA, or falls back to or below it."""
    is_above = col("sma20") - col("sma50") > _CROSSING_TOLERANCE * F.abs("sma50")
    direction = when(is_above, "up").otherwise("down")
    return (
        with_indicators(bars)
        .withColumn("was_above", lag(is_above).over(bar_window()))
        .filter(is_above != col("was_above"))
        .select(*BAR_KEY, direction.alias("direction"), "sma20", "sma50")
    )


def find_streaks(bars: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive uptrend bars for each symbol."""
    is_uptrend = col("sma20_uptrend") == 1
    first_close = min_by("close_price", "bar_date")
    last_close = max_by("close_price", "bar_date")
    return (
        with_indicators(bars)
        .withColumns(
            {
                "breaks_so_far": count_if(~is_uptrend).over(bar_window()),
                "is_newest": lead("bar_date").over(bar_window()).isNull(),
            }
        )
        .filter(is_uptrend)
        .groupBy("symbol", "breaks_so_far")
        .agg(
            F.min("bar_date").alias("start_date"),
            F.max("bar_date").alias("end_date"),
            count("*").alias("n_bars"),
            (try_divide(last_close, first_close) - 1).alias("streak_return"),
            bool_or("is_newest").alias("is_open"),
        )
        .drop("breaks_so_far")
    )
