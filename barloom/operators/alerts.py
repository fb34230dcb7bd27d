"""Evaluate the price rule on individual deliveries against precomputed history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode_outer,
    lag,
    lead,
    sequence,
    when,
)

from barloom.defaults import FAST_SMA_BARS
from barloom.functions.indicators import bar_window, is_touch, trailing
from barloom.partitioning import LOOKUPS_PER_SALT, salted_join
from barloom.sources.inputs import BAR_KEY

# Gaps up to this length, such as weekends, are exploded to one row per day to allow an equi-join on date.
_MAX_SHORT_GAP_DAYS = 7


def build_alert_context(bars: DataFrame) -> DataFrame:
    """Precompute the price rule's inputs from the previous 20 bars, per symbol and calendar day `for_date`.

    A null `for_date` covers every day of a long gap, from `after_date` (exclusive) through `next_date`,
    and is open-ended after the last bar. Days without 20 preceding closes are omitted.
    """
    close = col("close_price")
    window = bar_window()
    n_retained_bars = FAST_SMA_BARS - 1
    context_df = bars.select(
        "symbol",
        col("bar_date").alias("after_date"),
        lead("bar_date").over(window).alias("next_date"),
        count(close).over(trailing(window, FAST_SMA_BARS)).alias("n_closes"),
        F.sum(close).over(trailing(window, n_retained_bars)).alias("kept_total"),
        lag(close, n_retained_bars).over(window).alias("leaving_close"),
    )
    is_short_gap = datediff("next_date", "after_date") <= _MAX_SHORT_GAP_DAYS
    gap_dates = when(is_short_gap, sequence(date_add("after_date", 1), "next_date"))
    full_window_df = context_df.filter(col("n_closes") == FAST_SMA_BARS).drop(
        "n_closes"
    )
    return full_window_df.withColumn("for_date", explode_outer(gap_dates))


def find_alert_deliveries(deliveries: DataFrame, context_df: DataFrame) -> DataFrame:
    """Return the deliveries whose close would make their bar a touch, with the resulting `sma20`.

    The context is joined once per distinct bar (symbol and date). Bars with a single distinct close
    are filtered out early unless that close is a touch. Bars with many deliveries are then salted
    by `bar_id` to mitigate skew.
    """
    join_keys = list(BAR_KEY)
    bar_date = col("bar_date")
    close = col("close_price")
    min_close = col("lowest")
    max_close = col("highest")
    context_cols = ["kept_total", "leaving_close"]

    def compute_sma(price: Column) -> Column:
        return (col("kept_total") + price) / FAST_SMA_BARS

    def is_touch_at(price: Column) -> Column:
        return is_touch(
            price, compute_sma(price), (price > col("leaving_close")).cast("int")
        )

    close_ranges = deliveries.groupBy(join_keys).agg(
        F.min(close).alias("lowest"), F.max(close).alias("highest")
    )
    daily_context = context_df.select(
        "symbol", col("for_date").alias("bar_date"), *context_cols
    )
    long_gap_bars = close_ranges.join(
        context_df.filter(col("for_date").isNull()), "symbol"
    ).filter(
        (bar_date > col("after_date")) & (bar_date <= coalesce("next_date", bar_date))
    )
    bars = close_ranges.join(daily_context, join_keys).unionByName(
        long_gap_bars.select(*close_ranges.columns, *context_cols)
    )
    candidate_bars = bars.filter(
        (min_close != max_close) | is_touch_at(min_close)
    ).select(*join_keys, *context_cols)
    joined_df = salted_join(
        deliveries, candidate_bars, join_keys, "bar_id", rows_per_task=LOOKUPS_PER_SALT
    )
    return joined_df.filter(is_touch_at(close)).select(
        *deliveries.columns, compute_sma(close).alias("sma20")
    )
