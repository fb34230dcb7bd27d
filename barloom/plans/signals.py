"""Jobs that analyse the screen's SMA touch rule and features over the full price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_distinct,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    trunc,
)

from barloom.defaults import MOVE_THRESHOLD, TOUCH_PROXIMITY, TRADE_BARS
from barloom.operators import signals
from barloom.operators.features import build_labelled_features, is_sma20_touch
from barloom.operators.hindsight import compare_point_in_time_touches
from barloom.operators.membership import join_index_membership, build_member_sets
from barloom.operators.trades import equity_curves, simulate_touch_trades
from barloom.operators.universe import restrict_to_universe
from barloom.plans.market import MarketData
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.inputs import BAR_KEY
from barloom.sources.payloads import usable
from barloom.sources.tables import save_table

# This accuracy bounds the quantile sketch's relative rank error at 1/10,000.
_QUANTILE_ACCURACY = 10_000


def sma_touch_history(
    spark: SparkSession, data_dir: str, *, proximity: float = TOUCH_PROXIMITY
) -> DataFrame:
    """Return every historical bar that passed the SMA touch rule, with its forward return."""
    return signals.sma_touch_filter(MarketData(spark, data_dir).bars(), proximity)


def touch_signal_outcomes(
    spark: SparkSession, data_dir: str, *, proximity: float = TOUCH_PROXIMITY
) -> DataFrame:
    """Compare monthly hit rates between bars that passed the SMA touch rule and all other bars."""
    return (
        build_labelled_features(MarketData(spark, data_dir).bars())
        .dropna(subset="future_returns")
        .withColumns(
            {
                "month_start": trunc("bar_date", "month"),
                "is_touch": is_sma20_touch(proximity),
            }
        )
        .groupBy("month_start", "is_touch")
        .agg(count("*").alias("n_bars"), *signals.outcome_aggs())
    )


def touch_trade_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    proximity: float = TOUCH_PROXIMITY,
    move: float = MOVE_THRESHOLD,
    max_bars: int = TRADE_BARS,
) -> DataFrame:
    """Backtest the SMA touch rule with at most one open position per symbol and save the `trades` table.

    By default, a position closes on a 2% gain or loss, or after seven bars. Transaction costs are ignored.
    """
    trades = simulate_touch_trades(
        MarketData(spark, data_dir).bars(), proximity, move, max_bars
    )
    return save_table(trades, f"{resolve_output_folder(spark, out_dir)}/trades")


def list_portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    proximity: float = TOUCH_PROXIMITY,
    move: float = MOVE_THRESHOLD,
    max_bars: int = TRADE_BARS,
) -> DataFrame:
    """Backtest each list against an equal-weight benchmark of its members and save the `equity_curves` table."""
    market = MarketData(spark, data_dir)
    bars = checkpoint_to_shared_folder(
        restrict_to_universe(
            market.bars().select(*BAR_KEY, "close_price"), market.entries()
        )
    )
    curves = equity_curves(
        market.members(), bars, simulate_touch_trades(bars, proximity, move, max_bars)
    )
    return save_table(curves, f"{resolve_output_folder(spark, out_dir)}/equity_curves")


def touch_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sma_bars: Sequence[int] = (10, 20, 50),
    proximities_bp: Sequence[int] = (50, 100, 200),
    horizons: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Evaluate the SMA touch rule over a grid of SMA lengths, proximities (in basis points) and horizons."""
    return signals.sweep_touch_rule(
        MarketData(spark, data_dir).bars(), sma_bars, proximities_bp, horizons
    )


def rsi_band_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate for a 2% forward return, grouped by ten-point RSI band and trend."""
    # Round first so floating-point error cannot push a boundary value such as 50 into the band below.
    band = least(floor(F.round("rsi", 6) / 10) * 10, lit(90)).cast("int")
    return (
        build_labelled_features(MarketData(spark, data_dir).bars())
        .dropna(subset=["rsi", "future_returns"])
        .groupBy(band.alias("rsi_band"), "sma20_uptrend")
        .agg(
            count("*").alias("n_bars"),
            count_distinct("symbol").alias("n_symbols"),
            *signals.outcome_aggs(),
        )
    )


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars on which a symbol's 20-bar SMA crossed its 50-bar SMA."""
    return signals.find_crossovers(MarketData(spark, data_dir).bars())


def uptrend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's streaks of consecutive uptrend bars with their length and return."""
    return signals.find_streaks(MarketData(spark, data_dir).bars())


def touches_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute historical SMA touch signals to indexes using point-in-time membership."""
    market = MarketData(spark, data_dir)
    outcome_cols = ["close_price", "future_returns"]
    touches = signals.sma_touch_filter(market.bars()).select(*BAR_KEY, *outcome_cols)
    index_touches = join_index_membership(
        touches, build_member_sets(usable(market.answers()))
    )
    return index_touches.select("index_name", *BAR_KEY, "payload_id", *outcome_cols)


def touch_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time SMA touch signals with those recomputed after late-arriving and restated bars."""
    return compare_point_in_time_touches(MarketData(spark, data_dir).deliveries())


def feature_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate market-wide monthly quantiles of returns, RSI and forward returns."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percents], _QUANTILE_ACCURACY
    )
    return (
        build_labelled_features(MarketData(spark, data_dir).bars())
        .withColumn("month_start", trunc("bar_date", "month"))
        .unpivot(
            "month_start", ["returns", "rsi", "future_returns"], "feature", "value"
        )
        .dropna(subset="value")
        .groupBy("month_start", "feature")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percents)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("month_start", "feature", "pct", "n_values", "estimate")
    )
