"""Backtest the SMA20 touch rule and compute the resulting equity curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lag,
    lit,
    product,
    row_number,
    sort_array,
    struct,
    when,
)

from barloom.defaults import MOVE_THRESHOLD, TOUCH_PROXIMITY, TRADE_BARS
from barloom.functions.indicators import bar_window
from barloom.operators.features import is_sma20_touch, with_indicators
from barloom.operators.universe import join_to_members

_BAR_STRUCT_TYPE = (
    "struct<bar_date: date, close_price: double, bar_no: int, is_touch: boolean>"
)


def simulate_touch_trades(
    bars: DataFrame,
    proximity: float = TOUCH_PROXIMITY,
    move_threshold: float = MOVE_THRESHOLD,
    max_bars: int = TRADE_BARS,
) -> DataFrame:
    """Return one row per trade. An SMA20 touch opens one unless the symbol has one open or closing on that bar.

    A trade exits on the first positive close with an absolute return above `move_threshold`, or at
    least `max_bars` bars after entry. Each entry depends on the previous trade, so a symbol's bars
    are collected and folded in date order. The calendar bounds the size of that array.
    """

    def trade_return(entry_bar: Column, bar: Column) -> Column:
        return (bar["close_price"] - entry_bar["close_price"]) / entry_bar[
            "close_price"
        ]

    def exit_reason(entry_bar: Column, bar: Column) -> Column:
        change = trade_return(entry_bar, bar)
        reason = when(change > move_threshold, "gain").when(
            change < -move_threshold, "loss"
        )
        return when(
            bar["close_price"] > 0,
            reason.when(bar["bar_no"] - entry_bar["bar_no"] >= max_bars, "time"),
        )

    def make_state(closed_trades: Column, entry_bar: Column) -> Column:
        return struct(closed_trades.alias("closed"), entry_bar.alias("entry"))

    def append_trade(state: Column, exit_bar: Column) -> Column:
        return array_append(
            state["closed"],
            struct(state["entry"].alias("entry"), exit_bar.alias("exit")),
        )

    def update_state(state: Column, bar: Column) -> Column:
        return (
            when(
                state["entry"].isNull(),
                make_state(state["closed"], when(bar["is_touch"], bar)),
            )
            .when(
                exit_reason(state["entry"], bar).isNotNull(),
                make_state(append_trade(state, bar), null_bar),
            )
            .otherwise(state)
        )

    def finalize_trades(state: Column) -> Column:
        return when(state["entry"].isNull(), state["closed"]).otherwise(
            append_trade(state, null_bar)
        )

    null_bar = lit(None).cast(_BAR_STRUCT_TYPE)
    initial_state = make_state(
        array().cast(
            f"array<struct<entry: {_BAR_STRUCT_TYPE}, exit: {_BAR_STRUCT_TYPE}>>"
        ),
        null_bar,
    )
    history = sort_array(
        collect_list(struct("bar_date", "close_price", "bar_no", "is_touch"))
    )
    entry_bar = col("entry")
    exit_bar = col("exit")
    return (
        with_indicators(bars)
        .withColumns(
            {
                "bar_no": row_number().over(bar_window()),
                "is_touch": is_sma20_touch(proximity),
            }
        )
        .groupBy("symbol")
        .agg(
            aggregate(history, initial_state, update_state, finalize_trades).alias(
                "trades"
            )
        )
        .select("symbol", inline("trades"))
        .select(
            "symbol",
            entry_bar["bar_date"].alias("entry_date"),
            entry_bar["close_price"].alias("entry_price"),
            exit_bar["bar_date"].alias("exit_date"),
            exit_bar["close_price"].alias("exit_price"),
            coalesce(exit_reason(entry_bar, exit_bar), lit("open")).alias(
                "exit_reason"
            ),
            (exit_bar["bar_no"] - entry_bar["bar_no"]).alias("bars_held"),
            trade_return(entry_bar, exit_bar).alias("trade_return"),
        )
    )


def equity_curves(members: DataFrame, bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute equal-weighted equity per list and date, for open trades and for an all-member benchmark."""
    close = col("close_price")
    symbol_window = bar_window()
    holding_periods = trades.select(
        "symbol",
        col("entry_date").alias("bar_date"),
        coalesce("exit_date", lit(date.max)).alias("until"),
    )
    held_until = F.max("until").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    histories = (
        bars.filter(close > 0)
        .join(holding_periods, ["symbol", "bar_date"], "left")
        .withColumns(
            {
                "growth": close / lag(close).over(symbol_window),
                "is_held": col("bar_date") <= held_until,
            }
        )
        .filter(col("growth").isNotNull())
        .groupBy("symbol")
        .agg(collect_list(struct("bar_date", "growth", "is_held")).alias("days"))
    )
    held_growth = when(col("is_held"), col("growth"))
    list_window = bar_window("list_name")
    return (
        join_to_members(members, histories)
        .select("list_name", inline("days"))
        .groupBy("list_name", "bar_date")
        .agg(
            count("*").alias("n_bars"),
            count(held_growth).alias("n_held"),
            coalesce(avg(held_growth), lit(1.0)).alias("held_growth"),
            avg("growth").alias("growth"),
        )
        .withColumn("equity", product("held_growth").over(list_window))
        .withColumn(
            "share_of_peak",
            col("equity") / greatest(F.max("equity").over(list_window), lit(1.0)),
        )
        .withColumn("benchmark_equity", product("growth").over(list_window))
        .drop("held_growth", "growth")
    )
