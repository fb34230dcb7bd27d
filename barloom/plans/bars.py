"""Views and audits of the price store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from barloom.defaults import AS_OF, SCREEN_LOOKBACK_DAYS
from barloom.operators import quality
from barloom.operators.bars import (
    has_bar_key,
    get_last_row_per_key,
    normalize_bars,
    add_recency_rank,
)
from barloom.operators.candles import CANDLE_DAYS, fixed_candles, period_candles
from barloom.plans.market import MarketData
from barloom.sources.inputs import BAR_KEY, BAR_VALUES


def lookback_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS
) -> DataFrame:
    """Return the listed symbols' bars within the lookback window, ranked most recent first."""
    bars = MarketData(spark, data_dir).listed_bars(as_of, lookback_days)
    return add_recency_rank(bars).select(*BAR_KEY, "recency", *BAR_VALUES)


def latest_bars(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each symbol's latest bar on or before `as_of`, with its age in days."""
    deliveries = (
        MarketData(spark, data_dir)
        .deliveries()
        .filter(has_bar_key() & (col("bar_date") <= as_of))
    )
    latest = normalize_bars(
        get_last_row_per_key(
            deliveries.drop("loaded_at"), "symbol", "bar_date", "bar_id"
        )
    )
    return latest.select(
        *BAR_KEY, *BAR_VALUES, datediff(lit(as_of), "bar_date").alias("days_stale")
    )


def resample_candles(
    spark: SparkSession, data_dir: str, *, days: int = CANDLE_DAYS
) -> DataFrame:
    """Resample each symbol's history into fixed candles (10 days by default) anchored at its first bar."""
    return fixed_candles(MarketData(spark, data_dir).bars(), days)


def calendar_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Resample all history into calendar-period candles, aligned across symbols."""
    return period_candles(MarketData(spark, data_dir).bars(), grains)


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undated, incomplete, invalid and late-arriving deliveries per symbol."""
    return quality.count_defects(MarketData(spark, data_dir).deliveries())


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing trading sessions within each symbol's history."""
    return quality.find_gaps(MarketData(spark, data_dir).bars())


def bar_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivery that changed an existing bar, with the fields it changed."""
    return quality.find_revisions(MarketData(spark, data_dir).deliveries())


def adjustment_events(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Detect dividends and splits from changes in the ratio of adjusted to unadjusted close."""
    return quality.find_adjustments(MarketData(spark, data_dir).bars(), tolerance)


def coverage_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of delivered symbols and bars per month, per year and overall."""
    return quality.estimate_coverage(MarketData(spark, data_dir).deliveries())
