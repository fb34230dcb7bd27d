"""Jobs that export each list's price panel and compute its forward returns and trade labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from barloom.defaults import AS_OF, PANEL_LOOKBACK_DAYS
from barloom.functions.labels import deciding_horizon, trade_label
from barloom.operators.panel import (
    HORIZON_RETURNS,
    label_count_aggs,
    has_infinite_return,
    label_panel_cells,
    explode_panel,
    zero_fill,
)
from barloom.plans.market import MarketData
from barloom.sources.folders import generate_folder_name, resolve_output_folder
from barloom.sources.panel_files import read_panels, write_panels

_CELL = ("list_name", "symbol", "bar_date")


def price_panel_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
) -> DataFrame:
    """Write each list's adjusted closes to a wide, date-indexed CSV under `panels/` and read them back.

    Members without bars get no column. A `contents` manifest next to the CSV files records how many
    members each contains.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/panels/{generate_folder_name()}"
    write_panels(
        MarketData(spark, data_dir).panel(as_of, lookback_days),
        folder,
        key_header="date",
    )
    return read_panels(spark, f"{folder}/sheets", "date").withColumnRenamed(
        "key", "bar_date"
    )


def price_panel_by_line(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Write wide CSV panels that align the price files by line number, and read them back.

    Files with different start dates or gaps will be misaligned. This job exists to reconcile
    panels that were joined by position. Output is written under `panels_by_line/`.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/panels_by_line/{generate_folder_name()}"
    write_panels(
        MarketData(spark, data_dir, files_dir=files_dir).panel_by_line(),
        folder,
        key_header="",
    )
    return read_panels(spark, f"{folder}/sheets", "int").withColumnRenamed(
        "key", "line_no"
    )


def panel_zero_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
) -> DataFrame:
    """Return each list's adjusted closes for every symbol and date, filling missing prices with 0."""
    return explode_panel(
        MarketData(spark, data_dir).panel(as_of, lookback_days)
    ).select(
        "list_name",
        "symbol",
        col("key").alias("bar_date"),
        coalesce("price", lit(0.0)).alias("price"),
        col("price").isNull().alias("was_missing"),
    )


def horizon_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each member's forward returns over the next one to seven dates of its zero-filled panel."""
    return _load_labelled_cells(spark, data_dir, as_of, lookback_days).select(
        *_CELL, *HORIZON_RETURNS
    )


def trade_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
) -> DataFrame:
    """Label each panel cell as buy, sell or hold.

    `label` uses the next date's return; `label_7` uses the first of seven horizons to cross a threshold.
    """
    return _load_labelled_cells(spark, data_dir, as_of, lookback_days).select(
        *_CELL,
        "label",
        trade_label(HORIZON_RETURNS).alias("label_7"),
        deciding_horizon(HORIZON_RETURNS).alias("deciding_horizon"),
    )


def label_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = PANEL_LOOKBACK_DAYS,
) -> DataFrame:
    """Count each member's buy, sell and hold labels, and the rows training drops for infinite returns."""
    return (
        _load_labelled_cells(spark, data_dir, as_of, lookback_days)
        .groupBy("list_name", "symbol")
        .agg(
            *label_count_aggs(col("label"), "n"),
            count_if(has_infinite_return()).alias("n_dropped"),
        )
    )


def _load_labelled_cells(
    spark: SparkSession, data_dir: str, as_of: date, lookback_days: int
) -> DataFrame:
    panel = zero_fill(MarketData(spark, data_dir).panel(as_of, lookback_days))
    return label_panel_cells(panel).withColumnRenamed("key", "bar_date")
