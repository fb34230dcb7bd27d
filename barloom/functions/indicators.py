"""Technical indicators as window expressions. Window lengths are in bars, not calendar days.

Windows run over current bars, which are unique per symbol and date. Partition size is therefore
bounded by the number of dates, regardless of how many deliveries a symbol receives.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lead, lit, try_divide, when

from barloom.defaults import FORWARD_BARS, TOUCH_PROXIMITY

_STRIDE = 10


def bar_window(
    partition_column: str = "symbol", newest_first: bool = False
) -> WindowSpec:
    """Return a window partitioned by `partition_column` and ordered by bar date, optionally descending."""
    return Window.partitionBy(partition_column).orderBy(
        desc("bar_date") if newest_first else "bar_date"
    )


def trailing(window: WindowSpec, bars: int) -> WindowSpec:
    """Return a frame over the last `bars` rows, including the current row."""
    return window.rowsBetween(1 - bars, Window.currentRow)


def stride_of(bars: int) -> int:
    """Return the frame length of the partial sums that make up a frame of `bars` rows."""
    return _STRIDE if bars % _STRIDE == 0 else bars


def sma(value: Column, window: WindowSpec, bars: int) -> Column:
    """Return the simple moving average, or null unless the frame has `bars` non-null values.

    Spark recomputes a sliding frame's sum for every row, so long averages are built from lagged
    ten-bar partial sums.
    """
    return sma_from_partial_sums(
        trailing_sum(value, window, stride_of(bars)), window, bars
    )


def trailing_sum(value: Column, window: WindowSpec, bars: int) -> Column:
    """Return the rolling sum of the last `bars` values, or null if any are missing."""
    frame = trailing(window, bars)
    return when(count(value).over(frame) == bars, F.sum(value).over(frame))


def sma_from_partial_sums(partial_sum: Column, window: WindowSpec, bars: int) -> Column:
    """Compute `sma` from the `trailing_sum` over its stride.

    Several averages can reuse the partial sum only if it is first added as a DataFrame column.
    """
    stride = stride_of(bars)
    return (
        sum(
            (
                F.lag(partial_sum, lag).over(window)
                for lag in range(stride, bars, stride)
            ),
            partial_sum,
        )
        / bars
    )


def sma_uptrend(
    price: Column, window: WindowSpec, bars: int, average: Column | None = None
) -> Column:
    """Return 1 if the moving `average` strictly increased since the previous bar, else 0.

    Consecutive averages differ only in the prices entering and leaving the frame. Comparing those
    directly prevents floating-point error in the sums from turning a tie into an increase.
    """
    is_complete = (sma(price, window, bars) if average is None else average).isNotNull()
    return when(is_complete & (price > F.lag(price, bars).over(window)), 1).otherwise(0)


def returns(price: Column, window: WindowSpec) -> Column:
    """Compute the return since the previous bar; null if either price is null or the base price is 0."""
    return try_divide(price, F.lag(price).over(window)) - 1


def forward_return(
    price: Column, window: WindowSpec, bars: int = FORWARD_BARS
) -> Column:
    """Compute the return over the next `bars` bars; null if either price is null or the base price is 0."""
    return try_divide(lead(price, bars).over(window), price) - 1


def gain_loss(change: Column) -> tuple[Column, Column]:
    """Split a price change into a non-negative gain and loss. A null change gives 0 for both."""
    return when(change > 0, change).otherwise(0.0), when(change < 0, -change).otherwise(
        0.0
    )


def rsi(mean_gain: Column, mean_loss: Column) -> Column:
    """Return the relative strength index: 100 if there are only gains, null if the price is flat."""
    return when(mean_loss > 0, 100 - 100 / (1 + mean_gain / mean_loss)).when(
        mean_gain > 0, 100.0
    )


def premium_over_rising_sma(price: Column, average: Column, uptrend: Column) -> Column:
    """Return the relative premium of a price that is above a rising, positive average, else null."""
    return when(
        (uptrend == 1) & (price > average) & (average > 0), (price - average) / average
    )


def is_touch(
    price: Column, average: Column, uptrend: Column, proximity: float = TOUCH_PROXIMITY
) -> Column:
    """Check the screen's price rule: the price is above a rising average by at most `proximity`. Never null."""
    return coalesce(
        premium_over_rising_sma(price, average, uptrend) <= proximity, lit(False)
    )
