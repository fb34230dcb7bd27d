"""Streaming jobs that match price downloads to fetch attempts and score them with random forests."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from barloom.defaults import AS_OF, SCREEN_LOOKBACK_DAYS
from barloom.models.screen import prepare_train_test_rows
from barloom.models.symbol_forests import fit_symbol_forests, score_symbols
from barloom.operators.bars import get_latest_versions
from barloom.operators.downloads import OK
from barloom.operators.features import INDICATORS, MODEL_INPUTS, all_not_null
from barloom.partitioning import ROWS_PER_TASK, salted_join
from barloom.plans.market import MarketData
from barloom.sources.folders import resolve_output_folder
from barloom.sources.tables import (
    Table,
    bucket_partition,
    quarter_partition,
    read_table,
)
from barloom.streaming.feed import run_stream
from barloom.streaming.state import read_key_range, compute_indicator_updates

DELIVERY_WINDOW = timedelta(hours=1)


def fetch_join_writer(
    attempts: DataFrame, landed: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain `fetches`, which summarizes the rows that landed within an hour of each attempt's start.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state.
    Instead, both sides are appended to the `events` table, and each micro-batch recomputes only
    the affected attempts.
    """
    events = attempts.select("fetch_id", "symbol", "outcome", "fetched_at").unionByName(
        landed.select("fetch_id", "row_id", "bar_date", "landed_at"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log = Table(batch_df.sparkSession, f"{folder}/events")
        event_log.append(batch_df, batch_id)
        stored_events = read_key_range(event_log, batch_df, "fetch_id").distinct()
        affected_events = stored_events.join(
            batch_df.select("fetch_id").distinct(), "fetch_id", "left_semi"
        )
        fetches = Table(
            batch_df.sparkSession, f"{folder}/fetches", quarter_partition("fetched_at")
        )
        fetches.upsert(
            _join_on_time_deliveries(affected_events), ["fetch_id"], batch_id
        )

    return events.writeStream.foreachBatch(process_batch)


def get_forests_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of trained forests, bucketed by symbol so a batch reads only the buckets it needs."""
    return Table(spark, f"{folder}/forests", bucket_partition("symbol"))


def scoring_writer(landed: DataFrame, folder: str) -> DataStreamWriter:
    """Score the attempts in `fetches` with the saved forests and upsert the results into `scores`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        fetches = read_key_range(
            Table(spark, f"{folder}/fetches"), batch_df, "fetch_id"
        )
        fetches = fetches.join(
            batch_df.select("fetch_id").distinct(), "fetch_id", "left_semi"
        )
        scores = Table(spark, f"{folder}/scores", quarter_partition("fetched_at"))
        bars = get_latest_versions(
            batch_df, ["fetch_id", "bar_date"], "row_id", ["close_price"]
        )
        indicators = compute_indicator_updates(
            scores, fetches.drop("symbol"), bars, "fetch_id", "row_id"
        )
        forests = get_forests_table(spark, folder).matching(fetches.select("symbol"))
        scored = score_symbols(
            indicators.join(fetches, "fetch_id"), forests, "fetch_id", sized_by=fetches
        )
        scores.upsert(scored, ["fetch_id"], batch_id)

    dated_bars = landed.select("fetch_id", "bar_date", "close_price", "row_id").dropna(
        subset="bar_date"
    )
    return dated_bars.writeStream.foreachBatch(process_batch)


def stream_fetch_join(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Join landed rows to fetch attempts to find which attempts delivered data within an hour."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_fetch_join"
    run_stream(
        spark,
        data_dir,
        ["fetch_log", "fetched_bars"],
        fetch_join_writer,
        folder,
        follow,
    )
    return read_table(spark, f"{folder}/fetches").drop("fetched_at")


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    follow: bool = False,
) -> DataFrame:
    """Score the latest bar of each successful download on arrival, using the screen's saved forests.

    The first call trains the forests as of `as_of`; later calls load them without retraining.
    """
    market = MarketData(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_model_scoring"
    forests = get_forests_table(spark, folder)
    if not forests.version:
        forests.replace(
            fit_symbol_forests(
                prepare_train_test_rows(market.listed_bars(as_of, SCREEN_LOOKBACK_DAYS))
            )
        )
    successful_fetches = market.table("fetch_log").filter(col("outcome") == OK)
    Table(spark, f"{folder}/fetches").replace(
        successful_fetches.select("fetch_id", "symbol", "fetched_at").distinct()
    )

    run_stream(spark, data_dir, ["fetched_bars"], scoring_writer, folder, follow)
    scores = read_table(spark, f"{folder}/scores").filter(all_not_null(*INDICATORS))
    return scores.select(
        "fetch_id", "symbol", "bar_date", *MODEL_INPUTS, "confidence", "prediction"
    )


def _join_on_time_deliveries(events: DataFrame) -> DataFrame:
    is_attempt = col("row_id").isNull()
    attempts = events.filter(is_attempt).select(
        "fetch_id", "symbol", "outcome", "fetched_at"
    )
    landed_rows = events.filter(~is_attempt).select(
        "fetch_id", "row_id", "bar_date", "landed_at"
    )
    window_start = col("fetched_at")
    delivery_stats = (
        salted_join(
            landed_rows, attempts, ["fetch_id"], "row_id", rows_per_task=ROWS_PER_TASK
        )
        .filter(
            col("landed_at").between(window_start, window_start + lit(DELIVERY_WINDOW))
        )
        .groupBy("fetch_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
        )
    )
    return attempts.join(delivery_stats, "fetch_id", "left").fillna(0, ["n_rows"])
