"""Resample daily bars into multi-day candles. All OHLC prices are derived from the adjusted close."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

CANDLE_DAYS = 10
CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")


def resample_ohlc() -> list[Column]:
    """Return aggregate expressions for the first, highest, lowest and last non-null adjusted close."""
    price_date = when(col("adjclose").isNotNull(), col("bar_date"))
    return [
        min_by("adjclose", price_date).alias("open_price"),
        F.max("adjclose").alias("high_price"),
        F.min("adjclose").alias("low_price"),
        max_by("adjclose", price_date).alias("close_price"),
    ]


def resample_volume() -> list[Column]:
    """Return aggregate expressions for the total volume (0 if all null) and the bar count."""
    return [
        coalesce(F.sum("volume"), lit(0)).alias("volume"),
        count("*").alias("n_bars"),
    ]


def fixed_candles(bars: DataFrame, days: int = CANDLE_DAYS) -> DataFrame:
    """Build candles of `days` calendar days from each symbol's first bar to its last, including empty ones."""
    first_date = F.min("bar_date").over(Window.partitionBy("symbol"))
    bucket_start = date_sub("bar_date", datediff("bar_date", first_date) % days)
    candles = (
        bars.withColumn("start", bucket_start)
        .groupBy("symbol", "start")
        .agg(*resample_ohlc(), *resample_volume())
    )
    # Fill gaps by exploding each candle up to the next one, which avoids a join with a date spine.
    next_start = lead("start").over(Window.partitionBy("symbol").orderBy("start"))
    n_empty = coalesce((datediff(next_start, "start") / days).cast("int") - 1, lit(0))
    has_bars = col("step") == 0
    return (
        candles.withColumn("n_empty", n_empty)
        .withColumn("step", explode(sequence(lit(0), "n_empty")))
        .select(
            "symbol",
            date_add("start", col("step") * days).alias("bucket_start"),
            *[when(has_bars, col(price)).alias(price) for price in CANDLE_PRICES],
            *[
                when(has_bars, col(name)).otherwise(0).alias(name)
                for name in ("volume", "n_bars")
            ],
        )
    )


def period_candles(bars: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Build candles per calendar period at each grain, using a single shuffle for all grains."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("bar_date", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(*resample_ohlc(), *resample_volume())
    )
