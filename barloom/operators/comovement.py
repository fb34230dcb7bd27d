"""Co-movement metrics for the members of a list: returns, market breadth and beta."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    row_number,
    sqrt,
    struct,
    var_pop,
    when,
)

from barloom.functions.indicators import bar_window, returns, stride_of, trailing
from barloom.functions.numbers import clamp
from barloom.functions.series import standardise_array
from barloom.operators.features import with_indicators
from barloom.operators.panel import zero_fill
from barloom.operators.universe import join_to_members
from barloom.partitioning import repartition_by_keys
from barloom.sources.inputs import BAR_KEY


def adjusted_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's `returns` from the adjusted close, or null where undefined."""
    return bars.select(
        *BAR_KEY, returns(col("adjclose"), bar_window()).alias("returns")
    )


def filter_eligible_returns(bars: DataFrame, min_returns: int) -> DataFrame:
    """Keep the non-null returns of symbols with at least `min_returns` of them and non-zero variance."""
    symbol_window = Window.partitionBy("symbol")
    is_eligible = (count("*").over(symbol_window) >= min_returns) & (
        F.min("returns").over(symbol_window) < F.max("returns").over(symbol_window)
    )
    returns_df = adjusted_returns(bars).filter(col("returns").isNotNull())
    return (
        returns_df.withColumn("is_lively", is_eligible)
        .filter("is_lively")
        .drop("is_lively")
    )


def build_return_vectors(panel: DataFrame) -> DataFrame:
    """Convert each series in a returns panel to standardised `values`, treating missing returns as 0."""
    return (
        zero_fill(panel)
        .withColumn("values", standardise_array(col("prices")))
        .drop("keys", "prices")
    )


def market_breadth(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Count advancing, declining and uptrending members per list and date, with mean and median return."""
    daily_return = col("returns")
    returns_df = with_indicators(bars).select(*BAR_KEY, "returns", "sma20_uptrend")
    # Spark's median holds a group's values in memory, whereas a sorted window can spill to disk.
    day_window = Window.partitionBy("list_name", "bar_date")
    return_rank = (
        row_number()
        .over(day_window.orderBy(daily_return.asc_nulls_last()))
        .cast("bigint")
    )
    is_median_row = (
        F.abs(2 * return_rank - 1 - count(daily_return).over(day_window)) <= 1
    )
    return (
        join_to_members(members.drop("entry_id"), returns_df)
        .withColumn("middle_return", when(is_median_row, daily_return))
        .groupBy("list_name", "bar_date")
        .agg(
            count("*").alias("n_bars"),
            count_if(daily_return > 0).alias("n_advancing"),
            count_if(daily_return < 0).alias("n_declining"),
            F.sum("sma20_uptrend").alias("n_uptrend"),
            avg(daily_return).alias("mean_return"),
            avg("middle_return").alias("median_return"),
        )
    )


def rolling_beta(members: DataFrame, bars: DataFrame, window_size: int) -> DataFrame:
    """Compute each member's `corr` and `beta` against its list's mean return over `window_size` returns."""
    returns_df = adjusted_returns(bars).filter(col("returns").isNotNull())
    market_return = avg("returns").over(Window.partitionBy("list_name", "bar_date"))
    member_returns = join_to_members(members.drop("entry_id"), returns_df).withColumn(
        "market", market_return
    )
    window = Window.partitionBy("list_name", "symbol").orderBy("bar_date")
    moments_df = _rolling_moments(
        repartition_by_keys(member_returns, "list_name", "symbol"),
        "returns",
        "market",
        window,
        window_size,
    )

    both_have_variance = (col("xx") > 0) & (col("yy") > 0)
    return moments_df.dropna(subset="xy").select(
        "list_name",
        *BAR_KEY,
        when(
            both_have_variance, clamp(col("xy") / sqrt("xx") / sqrt("yy"), -1.0, 1.0)
        ).alias("corr"),
        when(both_have_variance, col("xy") / col("yy")).alias("beta"),
    )


def _rolling_moments(
    df: DataFrame, x: str, y: str, window: WindowSpec, window_size: int
) -> DataFrame:
    """Add rolling variances `xx` and `yy` and covariance `xy`, null until `window_size` rows are available.

    As with long moving averages, the window is assembled from short strides: the total variance is
    the within-stride variance plus the variance of the stride means. Unlike the sum-of-squares formula,
    this avoids catastrophic cancellation and gives exactly 0 for a constant series.
    """
    stride = stride_of(window_size)
    stride_aggs = {
        "x": avg(x),
        "y": avg(y),
        "xx": var_pop(x),
        "yy": var_pop(y),
        "xy": covar_pop(x, y),
    }
    current_stride = struct(
        *[
            agg.over(trailing(window, stride)).alias(name)
            for name, agg in stride_aggs.items()
        ]
    )
    lagged_strides = {
        f"stride_{lag}": F.lag("stride", lag).over(window)
        for lag in range(0, window_size, stride)
    }

    def mean_over_strides(func: Callable[[Column], Column]) -> Column:
        return sum(func(col(name)) for name in lagged_strides) / len(lagged_strides)

    def covariance(a: str, b: str) -> Column:
        def offset(stats: Column, field: str) -> Column:
            return stats[field] - col("stride")[field]

        shifted_moment = mean_over_strides(
            lambda stats: stats[a + b] + offset(stats, a) * offset(stats, b)
        )
        return shifted_moment - mean_over_strides(
            lambda stats: offset(stats, a)
        ) * mean_over_strides(lambda stats: offset(stats, b))

    strided_df = df.withColumn(
        "stride", when(row_number().over(window) >= stride, current_stride)
    )
    return strided_df.withColumns(lagged_strides).withColumns(
        {name: covariance(*name) for name in ("xx", "yy", "xy")}
    )
