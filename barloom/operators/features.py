"""The screen's indicators and labels on current bars. All steps share one partitioning."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from barloom.defaults import (
    FAST_SMA_BARS,
    FORWARD_BARS,
    RSI_BARS,
    SLOW_SMA_BARS,
    TOUCH_PROXIMITY,
)
from barloom.functions import indicators
from barloom.functions.indicators import bar_window, stride_of
from barloom.functions.labels import binary_label
from barloom.operators.bars import current_bars, add_recency_rank
from barloom.sources.inputs import BAR_KEY, BAR_VALUES

INDICATORS = ("sma20", "sma50", "sma20_uptrend", "returns", "rsi")
MODEL_INPUTS = ("sma20_uptrend", "returns", "rsi")


class WindowLengths(NamedTuple):
    """The bars behind each indicator and ahead of the label. Columns keep their names under any spans."""

    sma_bars: int = FAST_SMA_BARS
    slow_sma_bars: int = SLOW_SMA_BARS
    rsi_bars: int = RSI_BARS
    horizon: int = FORWARD_BARS

    @property
    def reach(self) -> int:
        """How many earlier bars a bar's indicators rest on."""
        return max(self.sma_bars, self.slow_sma_bars - 1, self.rsi_bars)


STANDARD_SPANS = WindowLengths()


def all_not_null(*columns: str) -> Column:
    """Whether none of the columns is null."""
    return least(lit(True), *[col(column).isNotNull() for column in columns])


def is_training_row() -> Column:
    """Whether a labelled bar is complete in every column, also those that no model reads."""
    return all_not_null(*BAR_VALUES, *INDICATORS, "future_returns")


def is_sma20_touch(proximity: float = TOUCH_PROXIMITY) -> Column:
    """The price rule on a row that has its indicators."""
    return indicators.is_touch(
        col("close_price"), col("sma20"), col("sma20_uptrend"), proximity
    )


def with_indicators(
    bars: DataFrame,
    order: WindowSpec | None = None,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Add the five `INDICATORS`, and `gain`, `loss` and their means. Unused ones cost nothing."""
    order = order or bar_window()
    close = col("close_price")
    lengths = spans.sma_bars, spans.slow_sma_bars
    shared = {
        f"close_sum_{n}": indicators.trailing_sum(close, order, n)
        for n in map(stride_of, lengths)
    }
    shared["close_change"] = close - lag(close).over(order)
    fast, slow = (
        indicators.sma_from_partial_sums(col(f"close_sum_{stride_of(n)}"), order, n)
        for n in lengths
    )
    gain, loss = indicators.gain_loss(col("close_change"))
    return (
        bars.withColumns(shared)
        .withColumns(
            {
                "sma20": fast,
                "sma50": slow,
                "sma20_uptrend": indicators.sma_uptrend(
                    close, order, spans.sma_bars, fast
                ),
                "returns": indicators.returns(close, order),
                "gain": gain,
                "loss": loss,
                "avg_gain": indicators.sma(gain, order, spans.rsi_bars),
                "avg_loss": indicators.sma(loss, order, spans.rsi_bars),
            }
        )
        .withColumn("rsi", indicators.rsi(col("avg_gain"), col("avg_loss")))
        .drop(*shared)
    )


def with_labels(
    bars: DataFrame,
    order: WindowSpec | None = None,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Add `future_returns` until `label_date`, a horizon on, and `label`: 1 for more than 2%."""
    order = order or bar_window()
    ahead = {
        "future_returns": indicators.forward_return(
            col("close_price"), order, spans.horizon
        ),
        "label_date": lead("bar_date", spans.horizon).over(order),
    }
    return bars.withColumns(ahead).withColumn(
        "label", binary_label(col("future_returns"))
    )


def build_labelled_features(
    bars: DataFrame, newest_first: bool = False, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """Bars with indicators and labels. With `newest_first`, both are formed against time."""
    order = bar_window(newest_first=newest_first)
    return with_labels(with_indicators(bars, order, spans), order, spans)


def build_training_rows(
    bars: DataFrame, newest_first: bool = False, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """The complete, labelled rows: under the standard spans, n clean bars give n - 54 of them."""
    return build_labelled_features(bars, newest_first, spans).filter(is_training_row())


def compute_latest_indicators(bars: DataFrame, series: str, version: str) -> DataFrame:
    """Each series' newest bar with its indicators, and the `recent` bars that those rest on.

    Bars are restated but never withdrawn, so an older bar can never matter again. That makes
    `recent` all the state a stream needs to keep the row current.
    """
    recent = add_recency_rank(bars, series).filter(
        col("recency") <= STANDARD_SPANS.reach + 1
    )
    newest = struct("bar_date", "close_price", *INDICATORS)
    return (
        with_indicators(recent, bar_window(series))
        .groupBy(series)
        .agg(
            max_by(newest, "bar_date").alias("newest"),
            collect_list(struct("bar_date", "close_price", version)).alias("recent"),
        )
        .select(series, "newest.*", "recent")
    )


def build_feature_rows(
    bars: DataFrame, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """The rows of the stored feature table.

    `bar_id` lets a later load tell what it supersedes. `added_in` is the update that added a row.
    """
    rows = with_indicators(bars, spans=spans).withColumn("added_in", lit(0))
    return rows.select(*BAR_KEY, "close_price", *INDICATORS, "bar_id", "added_in")


def find_affected_quarters(
    sizes: DataFrame, changed: DataFrame, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """Per `symbol`, each stored `quarter` that changes in some quarters can rest on or affect.

    `sizes` has the `n_bars` of every stored symbol and quarter, so gaps of any length are bridged.
    """
    extent = changed.groupBy("symbol").agg(
        F.min("quarter").alias("first"), F.max("quarter").alias("last")
    )
    quarter = col("quarter")
    symbol = Window.partitionBy("symbol")

    def bars_between(is_outside: Column, outwards: Column) -> Column:
        nearer = symbol.orderBy(outwards).rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(when(is_outside, col("n_bars"))).over(nearer), lit(0))

    distance = bars_between(quarter < col("first"), quarter.desc()) + bars_between(
        quarter > col("last"), quarter
    )
    near = (
        sizes.join(extent, "symbol")
        .withColumn("distance", distance)
        .filter(col("distance") < spans.reach)
    )
    return near.select("symbol", "quarter")


def revised_feature_rows(
    stored: DataFrame,
    load: DataFrame,
    update_no: int,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """The `feature_rows` that a load of deliveries adds to the stored ones or changes.

    A new or restated bar reaches 49 bars ahead, and those need 49 bars of context. Only such
    stretches are computed again, and a load that was applied before gives no rows.
    """
    loaded = current_bars(load, ["close_price"])
    history = stored.join(loaded.select("symbol").distinct(), "symbol", "left_semi")
    bars = (
        history.select(*loaded.columns, "added_in", col("bar_id").alias("stored_id"))
        .unionByName(loaded, allowMissingColumns=True)
        .repartition("symbol")
        .groupBy(*BAR_KEY)
        .agg(
            max_by("close_price", "bar_id").alias("close_price"),
            F.max("bar_id").alias("bar_id"),
            coalesce(F.max("added_in"), lit(update_no)).alias("added_in"),
            (~F.max("bar_id").eqNullSafe(F.max("stored_id"))).alias("is_changed"),
        )
    )
    order, reach = bar_window(), spans.reach
    so_far = col("changes_so_far")
    counted = bars.withColumn("changes_so_far", count_if("is_changed").over(order))
    before_reach = lag(so_far, reach + 1, 0).over(order)
    through_reach = coalesce(
        lead(so_far, reach).over(order),
        F.max(so_far).over(Window.partitionBy("symbol")),
    )
    stretches = counted.withColumns(
        {"is_stale": so_far > before_reach, "is_needed": through_reach > before_reach}
    ).filter("is_needed")
    return (
        with_indicators(stretches, spans=spans)
        .filter("is_stale")
        .select(*stored.columns)
    )
