"""The price rule as it looked on the day, before late and restated bars changed the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    max_by,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from barloom.defaults import FAST_SMA_BARS
from barloom.functions.indicators import bar_window, is_touch, trailing
from barloom.operators.bars import has_bar_key, get_latest_versions
from barloom.operators.features import is_sma20_touch, with_indicators
from barloom.partitioning import repartition_by_keys
from barloom.sources.inputs import BAR_KEY


def compare_point_in_time_touches(deliveries: DataFrame) -> DataFrame:
    """The bars that pass the price rule now, or did so on what had been loaded by their own day."""
    day = col("bar_date")
    close_then = col("close_then")
    closes = col("closes_then")
    is_punctual = col("first_known_on") == day
    was_unsettled = (
        F.max("settled_on").over(trailing(bar_window(), FAST_SMA_BARS + 1)) > day
    )
    bars = with_indicators(_collect_daily_versions(deliveries)).withColumns(
        {
            "touch_now": is_sma20_touch(),
            "needs_replay": close_then.isNotNull() & was_unsettled,
            "punctual_before": count_if(is_punctual).over(bar_window())
            - is_punctual.cast("int"),
        }
    )

    # Only bars that arrived on their own day can be tested, and each is known to all later tests.
    # So the bars a test needs lie no further back than 20 punctual ones, however many came late.
    by_punctual = Window.partitionBy("symbol").orderBy("punctual_before")
    is_needed = bool_or("needs_replay").over(by_punctual.rangeBetween(0, FAST_SMA_BARS))
    needed = when(col("is_needed"), struct("bar_date", "versions"))
    nearby = collect_list(needed).over(by_punctual.rangeBetween(-FAST_SMA_BARS, 0))

    average = sum(get(closes, back) for back in range(FAST_SMA_BARS)) / FAST_SMA_BARS
    replayed = is_touch(
        close_then, average, (close_then > get(closes, FAST_SMA_BARS)).cast("int")
    )
    as_now = close_then.isNotNull() & col("touch_now")
    return (
        bars.withColumn("is_needed", is_needed)
        .withColumn("nearby", nearby)
        .filter(col("needs_replay") | col("touch_now"))
        # As a generator's output the closes are worked out once, not again in every use and filter.
        .withColumn("closes_then", explode(array(_closes_as_of(col("nearby"), day))))
        .withColumn("touch_then", when(col("needs_replay"), replayed).otherwise(as_now))
        .filter(col("touch_then") | col("touch_now"))
        .select(
            *BAR_KEY,
            "touch_then",
            "touch_now",
            close_then,
            col("close_price").alias("close_now")
        )
    )


def _collect_daily_versions(deliveries: DataFrame) -> DataFrame:
    """Current bars with their `versions`, of which only the newest per day of loading can matter."""
    known_on = greatest(to_date("loaded_at"), "bar_date")
    dated = deliveries.filter(has_bar_key()).withColumn("known_on", known_on)
    versions = get_latest_versions(
        dated, [*BAR_KEY, "known_on"], "bar_id", ["close_price"]
    )
    on_the_day = when(col("known_on") == col("bar_date"), col("close_price"))
    return (
        repartition_by_keys(versions, "symbol")
        .groupBy(*BAR_KEY)
        .agg(
            collect_list(struct("bar_id", "known_on", "close_price")).alias("versions"),
            F.min("known_on").alias("first_known_on"),
            max_by("known_on", "bar_id").alias("settled_on"),
            max_by("close_price", "bar_id").alias("close_price"),
            F.max(on_the_day).alias("close_then"),
        )
    )


def _closes_as_of(bars: Column, day: Column) -> Column:
    """The closes, newest bar first, of those bars that had any version by the end of the day."""

    def newest_known(versions: Column) -> Column:
        return array_max(F.filter(versions, lambda version: version["known_on"] <= day))

    newest_first = sort_array(bars, asc=False)["versions"]
    return array_compact(transform(newest_first, newest_known))["close_price"]
