"""Streaming jobs over the bar deliveries feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    hour,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.numbers import finite_or_null
from barloom.operators.alerts import build_alert_context, find_alert_deliveries
from barloom.operators.bars import (
    current_bars,
    has_bar_key,
    normalize_bars,
    get_rejected_deliveries,
)
from barloom.operators.candles import CANDLE_DAYS, resample_ohlc, resample_volume
from barloom.operators.features import is_sma20_touch
from barloom.plans.market import MarketData
from barloom.sources.folders import resolve_output_folder
from barloom.sources.inputs import BAR_KEY
from barloom.sources.tables import (
    Table,
    bucket_partition,
    quarter_partition,
    read_table,
)
from barloom.streaming.feed import run_stream
from barloom.streaming.state import (
    first_arrivals,
    read_key_range,
    filter_new_rows,
    compute_indicator_updates,
)

_LONG_BREAKS = "breaks"


def bar_upsert_writer(deliveries: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each micro-batch into `bars` and append deliveries with a missing key to `rejected`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected = Table(batch_df.sparkSession, f"{folder}/rejected")
        rejected.append(
            filter_new_rows(get_rejected_deliveries(batch_df), rejected, "bar_id"),
            batch_id,
        )
        bars = Table(
            batch_df.sparkSession, f"{folder}/bars", quarter_partition("bar_date")
        )
        bars.upsert(current_bars(batch_df), BAR_KEY, batch_id, version="bar_id")

    return deliveries.writeStream.foreachBatch(process_batch)


def board_writer(deliveries: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each symbol's latest indicators and 50 most recent bars into the `board` table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        board = Table(
            batch_df.sparkSession, f"{folder}/board", bucket_partition("symbol")
        )
        bars = current_bars(batch_df, ["close_price"])
        symbols = batch_df.filter(has_bar_key()).select("symbol")
        updates = compute_indicator_updates(board, symbols, bars, "symbol", "bar_id")
        board.upsert(
            updates.withColumn("is_touch", is_sma20_touch()), ["symbol"], batch_id
        )

    return deliveries.writeStream.foreachBatch(process_batch)


def get_context_table(spark: SparkSession, folder: str) -> Table:
    """Return the alert context table, partitioned so a batch reads only the quarters it needs."""
    partition = when(col("for_date").isNull(), _LONG_BREAKS).otherwise(
        quarter_partition("for_date")
    )
    return Table(spark, f"{folder}/context", partition)


def alert_writer(deliveries: DataFrame, folder: str) -> DataStreamWriter:
    """Check deliveries against the alert context table and append each SMA20 touch to `alerts` once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = Table(batch_df.sparkSession, f"{folder}/alerts")
        quarters = batch_df.agg(collect_set(quarter_partition("bar_date"))).first()[0]
        context = get_context_table(batch_df.sparkSession, folder).read(
            [*quarters, _LONG_BREAKS]
        )
        touches = find_alert_deliveries(batch_df.distinct(), context)
        alerts.append(
            touches.join(
                read_key_range(alerts, batch_df, "bar_id"), "bar_id", "left_anti"
            ),
            batch_id,
        )

    valid_deliveries = normalize_bars(
        deliveries.select("bar_id", *BAR_KEY, "close_price")
    ).dropna()
    return valid_deliveries.writeStream.foreachBatch(process_batch)


def candle_writer(deliveries: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the `candles` table. Buckets align to the Unix epoch because a stream has no start date.

    A value cannot be retracted from a running min or max, so each candle's state holds the latest
    delivery for each of its ten days, and updated candles are recomputed from that state.
    """
    day_offset = pmod(unix_date("bar_date"), lit(CANDLE_DAYS))
    delivery = struct("bar_id", "bar_date", "adjclose", "volume")
    latest_per_day = array(
        *[F.max(when(day_offset == n, delivery)) for n in range(CANDLE_DAYS)]
    )
    updated_buckets = (
        normalize_bars(deliveries.filter(has_bar_key()))
        .groupBy("symbol", date_sub("bar_date", day_offset).alias("bucket_start"))
        .agg(array_compact(latest_per_day).alias("bars"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ("symbol", "bucket_start")
        bars = batch_df.select(*key_cols, inline("bars"))
        candles = bars.groupBy(*key_cols).agg(*resample_ohlc(), *resample_volume())
        table = Table(
            batch_df.sparkSession,
            f"{folder}/candles",
            quarter_partition("bucket_start"),
        )
        # Rewrite replayed batches: the upsert is idempotent, and a skipped batch would not commit its state.
        table.upsert(candles, key_cols)

    return updated_buckets.writeStream.outputMode("update").foreachBatch(process_batch)


def load_monitor_writer(deliveries: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate deliveries across batches and merge their hourly metrics into the `hours` table."""
    delay_days = datediff("loaded_at", "bar_date")
    count_conditions = {
        "n_deliveries": lit(True),
        "n_unkeyed": ~has_bar_key(),
        "n_unpriced": finite_or_null(col("close_price")).isNull(),
        "n_late": delay_days > 0,
    }
    metrics = deliveries.select(
        "bar_id",
        to_date("loaded_at").alias("load_date"),
        hour("loaded_at").alias("load_hour"),
        *[
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ],
        delay_days.alias("max_delay_days"),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy("load_date", "load_hour").agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.max("max_delay_days").alias("max_delay_days"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with first_arrivals(
            batch_df, batch_id, Table(spark, f"{folder}/seen"), "bar_id"
        ) as new_rows:
            Table(spark, f"{folder}/hours").merge(
                aggregate_hourly(new_rows),
                lambda stored, new: aggregate_hourly(stored.unionByName(new)),
                batch_id,
            )

    return metrics.writeStream.foreachBatch(process_batch)


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert the delivery stream into a table of current bars."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_bar_upsert"
    run_stream(spark, data_dir, ["daily_bars"], bar_upsert_writer, folder, follow)
    return read_table(spark, f"{folder}/bars")


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a table of each symbol's latest indicators and SMA20 touch flag."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_latest_indicators"
    run_stream(spark, data_dir, ["daily_bars"], board_writer, folder, follow)
    return read_table(spark, f"{folder}/board").drop("recent")


def stream_touch_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Alert on every delivered price, including intraday prices, that touches its rising 20-day SMA.

    Uses a snapshot of the price history taken at the start of the call. Returns the alert count
    and the first alert for each bar.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_touch_alerts"
    get_context_table(spark, folder).replace(
        build_alert_context(MarketData(spark, data_dir).bars())
    )
    run_stream(spark, data_dir, ["daily_bars"], alert_writer, folder, follow)
    return (
        read_table(spark, f"{folder}/alerts")
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("n_alerts"),
            F.min("bar_id").alias("first_bar_id"),
            *[
                min_by(col_name, "bar_id").alias(col_name)
                for col_name in ("close_price", "sma20")
            ],
        )
    )


def stream_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain 10-day candles from the delivery stream, recomputing them when bars are restated."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_candles"
    run_stream(spark, data_dir, ["daily_bars"], candle_writer, folder, follow)
    return read_table(spark, f"{folder}/candles")


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track hourly row counts, invalid rows and late arrivals in the bar feed."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_load_monitor"
    run_stream(spark, data_dir, ["daily_bars"], load_monitor_writer, folder, follow)
    return read_table(spark, f"{folder}/hours")
