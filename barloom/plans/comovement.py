"""Co-movement jobs: correlation matrices, peers, clusters and common factors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lead, unix_date

from barloom.defaults import (
    AS_OF,
    MIN_SHARED_RETURNS,
    PANEL_LOOKBACK_DAYS,
    SCREEN_LOOKBACK_DAYS,
)
from barloom.functions.indicators import bar_window
from barloom.models.factor import leading_factor
from barloom.operators import comovement, correlation
from barloom.operators.components import label_clusters
from barloom.operators.panel import build_market_panel, build_price_panel
from barloom.operators.similar_pairs import find_similar_pairs
from barloom.partitioning import assign_blocks
from barloom.plans.market import MarketData
from barloom.plans.panel import price_panel_by_line
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.panel_files import read_panels
from barloom.sources.tables import save_table


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
) -> DataFrame:
    """Write each list's adjusted close correlation matrix to `correlations`, ready for a heat map.

    Correlations use price levels, not returns, over the dates that each pair has in common.
    """
    market = MarketData(spark, data_dir)
    blocks = _build_member_series(
        market, market.recent_bars(as_of, lookback_days), values=col("adjclose")
    )
    matrix = correlation.compute_correlation_matrix(
        blocks, "list_name"
    ).withColumnRenamed("n_shared", "n_dates")
    return save_table(matrix, f"{resolve_output_folder(spark, out_dir)}/correlations")


def correlation_matrix_by_line(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    panels_path: str | None = None,
) -> DataFrame:
    """Write correlation matrices of wide CSV panels keyed by line number to `correlations_by_line`.

    Panels are read from the file or directory `panels_path` if given, or built by `price_panel_by_line`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if panels_path:
        panel = read_panels(spark, panels_path, "int").withColumnRenamed(
            "key", "line_no"
        )
    else:
        panel = price_panel_by_line(
            spark, data_dir, out_dir=out_dir, files_dir=files_dir
        )
    series = correlation.collect_series(
        panel, ["list_name", "symbol"], col("line_no"), values=col("adjclose")
    )
    blocks = assign_blocks(
        checkpoint_to_shared_folder(series),
        "list_name",
        "symbol",
        correlation.BLOCK_SYMBOLS,
    )
    matrix = correlation.compute_correlation_matrix(
        blocks, "list_name"
    ).withColumnRenamed("n_shared", "n_lines")
    return save_table(matrix, f"{out_dir}/correlations_by_line")


def top_correlated_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
    top: int = 5,
) -> DataFrame:
    """Find each member's top peers within its list, ranked by correlation of daily returns."""
    market = MarketData(spark, data_dir)
    returns = comovement.adjusted_returns(market.recent_bars(as_of, lookback_days))
    blocks = _build_member_series(market, returns, values=col("returns"))
    peers = correlation.find_top_correlated(
        blocks, "list_name", top, MIN_SHARED_RETURNS
    )
    return peers.toDF("list_name", "symbol", "peer_rank", "peer", "n_dates", "corr")


def lead_lag_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
    top: int = 3,
) -> DataFrame:
    """For each list member, find the members whose returns correlate most strongly with its next return."""
    market = MarketData(spark, data_dir)
    returns = comovement.adjusted_returns(market.recent_bars(as_of, lookback_days))
    returns = returns.withColumn("next_returns", lead("returns").over(bar_window()))
    blocks = _build_member_series(
        market, returns, values=col("returns"), next_values=col("next_returns")
    )
    leaders = correlation.find_top_correlated(
        blocks, "list_name", top, MIN_SHARED_RETURNS, lagged=True
    )
    return leaders.toDF(
        "list_name", "target", "leader_rank", "leader", "n_dates", "corr"
    )


def rolling_list_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
    span: int = 50,
) -> DataFrame:
    """Compute each member's rolling correlation and beta against its list's mean return."""
    market = MarketData(spark, data_dir)
    return comovement.rolling_beta(
        market.members(), market.recent_bars(as_of, lookback_days), span
    )


def list_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's daily advances, declines, members in an uptrend, and mean and median return."""
    market = MarketData(spark, data_dir)
    return comovement.market_breadth(market.members(), market.bars())


def correlation_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
    min_corr: float = 0.8,
) -> DataFrame:
    """Cluster listed symbols into connected components by return correlation, to help diversify picks.

    An edge requires both symbols to be in the same list, but components can span lists.
    """
    market = MarketData(spark, data_dir)
    returns = comovement.adjusted_returns(market.recent_bars(as_of, lookback_days))
    blocks = _build_member_series(market, returns, values=col("returns"))
    edges = correlation.find_spanning_edges(
        blocks, "list_name", min_corr, MIN_SHARED_RETURNS
    )
    return label_clusters(
        market.listed_bars(as_of, lookback_days).select("symbol").distinct(), edges
    )


def list_market_factor(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
) -> DataFrame:
    """Extract each list's leading common factor of returns, with every member's loading on it."""
    market = MarketData(spark, data_dir)
    returns = comovement.filter_eligible_returns(
        market.recent_bars(as_of, lookback_days), MIN_SHARED_RETURNS
    )
    panel = build_price_panel(market.members(), returns, price="returns")
    return leading_factor(comovement.build_return_vectors(panel))


def correlated_pairs_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
    min_corr: float = 0.9,
) -> DataFrame:
    """Use LSH to find pairs with highly correlated returns across all symbols, listed or not.

    Reported correlations are exact, so there are no false positives. A qualifying pair is missed
    with a probability of at most 0.1%.
    """
    bars = MarketData(spark, data_dir).recent_bars(as_of, lookback_days)
    panel = build_market_panel(
        comovement.filter_eligible_returns(bars, MIN_SHARED_RETURNS), price="returns"
    )
    return find_similar_pairs(comovement.build_return_vectors(panel), min_corr)


def _build_member_series(
    market: MarketData, bars: DataFrame, **values: Column
) -> DataFrame:
    series = correlation.collect_series(
        bars, ["symbol"], unix_date("bar_date"), **values
    )
    return correlation.assign_series_blocks(market.members(), series, "list_name")
