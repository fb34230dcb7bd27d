"""Jobs that compute indicators and labels over the full price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from barloom.defaults import LOADED_SINCE
from barloom.operators import features
from barloom.operators.bars import current_bars, has_bar_key
from barloom.operators.features import INDICATORS, STANDARD_SPANS, WindowLengths
from barloom.plans.market import MarketData
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.inputs import BAR_KEY
from barloom.sources.tables import Table, quarter_partition, save_table

FEATURE_COLUMNS = (*BAR_KEY, "close_price", *INDICATORS)


def moving_averages(
    spark: SparkSession, data_dir: str, *, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """Compute the 20-bar and 50-bar simple moving averages of the close and the SMA20 uptrend flag."""
    bars = features.with_indicators(MarketData(spark, data_dir).bars(), spans=spans)
    return bars.select(*BAR_KEY, "close_price", "sma20", "sma50", "sma20_uptrend")


def returns_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return and split its price change into gain and loss."""
    bars = features.with_indicators(MarketData(spark, data_dir).bars())
    return bars.select(*BAR_KEY, "returns", "gain", "loss")


def relative_strength(
    spark: SparkSession, data_dir: str, *, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) from simple, unsmoothed averages."""
    bars = features.with_indicators(MarketData(spark, data_dir).bars(), spans=spans)
    return bars.select(*BAR_KEY, "avg_gain", "avg_loss", "rsi")


def technical_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    spans: WindowLengths = STANDARD_SPANS,
) -> DataFrame:
    """Rebuild the `features` table with the screen's five indicators for every bar."""
    feature_rows = features.build_feature_rows(
        MarketData(spark, data_dir).bars(), spans
    )
    path = f"{resolve_output_folder(spark, out_dir)}/features"
    return save_table(
        feature_rows, path, quarter_partition("bar_date"), spans._asdict()
    ).select(*FEATURE_COLUMNS)


def technical_features_newest_first(
    spark: SparkSession, data_dir: str, *, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """Compute indicators and labels in reverse date order to reconcile results from newest-first files.

    The averages cover later bars and the labels earlier ones, so this is not a valid trading signal.
    """
    bars = features.build_labelled_features(
        MarketData(spark, data_dir).bars(), newest_first=True, spans=spans
    )
    return bars.select(*FEATURE_COLUMNS, "future_returns", "label")


def forward_labels(
    spark: SparkSession, data_dir: str, *, spans: WindowLengths = STANDARD_SPANS
) -> DataFrame:
    """Label every bar by whether the close is more than 2% higher five bars later."""
    bars = features.with_labels(MarketData(spark, data_dir).bars(), spans=spans)
    return bars.select(*BAR_KEY, "future_returns", "label")


def features_incremental_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    loaded_since: date = LOADED_SINCE,
) -> DataFrame:
    """Incrementally update the `features` table with deliveries loaded on or after `loaded_since`.

    A missing table is first built from the earlier deliveries; an existing one keeps its window
    lengths. Only the quarter partitions within window range of a new or restated bar are read, and
    only the affected rows are upserted. `is_new` flags the rows inserted by this update.
    """
    deliveries = MarketData(spark, data_dir).deliveries()
    out_dir = resolve_output_folder(spark, out_dir)
    is_in_batch = col("loaded_at") >= lit(loaded_since).cast("timestamp_ntz")
    quarter = quarter_partition("bar_date").alias("quarter")
    table = Table(spark, f"{out_dir}/features", quarter)
    bar_counts = Table(spark, f"{out_dir}/feature_sizes")
    if not table.version:
        table.replace(
            features.build_feature_rows(current_bars(deliveries.filter(~is_in_batch)))
        )

    def count_bars(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", quarter).agg(count("*").alias("n_bars"))

    if bar_counts.notes != {"of_version": table.version}:
        bar_counts.replace(count_bars(table.read()), {"of_version": table.version})

    batch = deliveries.filter(is_in_batch & has_bar_key())
    spans = WindowLengths(**table.notes)
    next_version = table.version + 1
    affected = checkpoint_to_shared_folder(
        features.find_affected_quarters(
            bar_counts.read(), batch.select("symbol", quarter), spans
        )
    )
    stored_rows = table.read(affected.agg(collect_set("quarter")).first()[0])
    stored_rows = (
        stored_rows.withColumn("quarter", quarter)
        .join(affected, affected.columns, "left_semi")
        .drop("quarter")
    )
    revised_rows = checkpoint_to_shared_folder(
        features.revised_feature_rows(stored_rows, batch, next_version, spans)
    )
    is_new = col("added_in") == next_version
    if not revised_rows.isEmpty():
        table.upsert(revised_rows, BAR_KEY)
        updated_counts = count_bars(stored_rows.union(revised_rows.filter(is_new)))
        bar_counts.upsert(
            updated_counts, affected.columns, notes={"of_version": next_version}
        )
    return table.read().select(*FEATURE_COLUMNS, is_new.alias("is_new"))
