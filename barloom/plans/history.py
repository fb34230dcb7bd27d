"""Jobs that build the price store and ingest downloads into it."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from barloom.defaults import AS_OF, PANEL_LOOKBACK_DAYS, SCREEN_LOOKBACK_DAYS
from barloom.operators import downloads
from barloom.operators.bars import (
    current_bars,
    current_bars_with_deliveries,
    filter_date_range,
    get_rejected_deliveries,
)
from barloom.operators.universe import get_listed_symbols, restrict_to_universe
from barloom.plans.market import CURRENT_BARS, MarketData
from barloom.plans.price_store import PriceStore
from barloom.sources.bar_files import read_histories, write_histories
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.inputs import BAR_KEY, BAR_VALUES, check_schema
from barloom.sources.progress import Progress
from barloom.sources.tables import (
    NUM_BUCKETS,
    Table,
    quarter_partition,
    read_table,
    save_table,
)

PRICE_FEEDS = ("daily_bars", "fetch_log", "fetched_bars")


def bar_store_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the raw deliveries and overwrite the `current_bars` table.

    Deliveries without a symbol or date go to `rejected_bars`, so every delivery is accounted for.
    If `out_dir` is the input folder, other jobs read this table until new deliveries arrive.
    """
    check_schema(spark, data_dir, "daily_bars")
    market = MarketData(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    source_state = market.state("daily_bars")
    deliveries = market.deliveries()
    save_table(get_rejected_deliveries(deliveries), f"{out_dir}/rejected_bars")
    bars = current_bars_with_deliveries(deliveries)
    return save_table(
        bars, f"{out_dir}/{CURRENT_BARS}", quarter_partition("bar_date"), source_state
    )


def history_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    shards: int = 1,
    max_shards: int | None = None,
) -> DataFrame:
    """Replace each listed symbol's stored history with its latest successful 180-day download.

    Returns the contents of the `PriceStore` at `price_store`, which ingests new deliveries first.
    A symbol whose downloads failed keeps its history, and the failures are written to
    `failed_fetches`. Changed histories are also exported to `price_files/`.

    Symbols are committed in up to 16 `shards`; `max_shards` limits how many one call processes.
    Rerunning on the same input resumes with the remaining shards.
    """
    market = MarketData(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    input_states = {name: market.state(name) for name in ("symbol_lists", *PRICE_FEEDS)}
    progress = Progress.resume(spark, out_dir, as_of=as_of, **input_states)
    return refresh_store(
        market, market.entries(), out_dir, as_of, progress, shards, max_shards
    ).read()


def history_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run a partial history refresh, resume it, and report the outcome for each listed symbol."""
    out_dir = resolve_output_folder(spark, out_dir)
    refresh = partial(
        history_refresh, spark, data_dir, out_dir=out_dir, as_of=as_of, shards=2
    )
    refresh(max_shards=1)
    history_stats = (
        refresh()
        .groupBy("symbol")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            count("*").alias("n_bars"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
        )
    )
    failures = read_table(spark, f"{out_dir}/failed_fetches")
    refresh_status = (
        when(col("fetch_id").isNotNull(), "replaced")
        .when(col("n_bars") > 0, "kept")
        .otherwise("missing")
    )
    return (
        get_listed_symbols(MarketData(spark, data_dir).entries())
        .join(history_stats, "symbol", "left")
        .join(
            failures.groupBy("symbol").agg(count("*").alias("failed_fetches")),
            "symbol",
            "left",
        )
        .fillna(0, ["failed_fetches", "n_bars"])
        .withColumn("result", refresh_status)
        .select(
            "symbol",
            "result",
            "fetch_id",
            "failed_fetches",
            "n_bars",
            "first_date",
            "last_date",
        )
    )


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each listed symbol's latest successful five-year download to an indexed CSV file.

    Reads back and returns all of `backfill_files/`. Failures are written to `failed_backfills`.
    """
    market = MarketData(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    save_table(
        _read_failed_fetches(market, PANEL_LOOKBACK_DAYS), f"{out_dir}/failed_backfills"
    )
    bars = checkpoint_to_shared_folder(
        get_listed_downloads(market, market.entries(), as_of, PANEL_LOOKBACK_DAYS)
    )
    write_histories(bars, f"{out_dir}/backfill_files", indexed=True)
    return read_histories(spark, f"{out_dir}/backfill_files")


def bars_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert all successful downloads into `merged_bars` by symbol and date, without deleting rows.

    New deliveries are ingested first. `change` marks each bar as inserted, updated or unchanged by
    the downloads. Rows without a date or a successful fetch are written to `stray_rows`.
    """
    market = MarketData(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    fetch_log = market.table("fetch_log")
    fetched_bars = market.table("fetched_bars")
    store = Table(spark, f"{out_dir}/merged_bars", quarter_partition("bar_date"))
    if store.notes != (source_state := market.state("daily_bars")):
        new_bars = current_bars(
            market.deliveries_since(store.notes) or market.deliveries()
        )
        staged_bars = new_bars.withColumns(
            dict.fromkeys(["inserted_in", "updated_in"], lit(None).cast("bigint"))
        )
        store.merge(staged_bars, downloads.add_delivered, notes=source_state)
    save_table(downloads.stray_rows(fetch_log, fetched_bars), f"{out_dir}/stray_rows")

    merge_version = store.version + 1
    incoming_bars = downloads.get_incoming_bars(fetch_log, fetched_bars)
    store.merge(incoming_bars, partial(downloads.upsert_bars, merge_no=merge_version))
    change_type = (
        when(col("inserted_in") == merge_version, "inserted")
        .when(col("updated_in") == merge_version, "updated")
        .otherwise("unchanged")
    )
    return store.read().select(*BAR_KEY, *BAR_VALUES, change_type.alias("change"))


def feed_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each symbol's latest successful download with the stored bars it would replace."""
    market = MarketData(spark, data_dir)
    fetches = downloads.get_latest_fetch(
        downloads.get_successful_fetches(market.table("fetch_log"))
    )
    fetched_bars = filter_date_range(market.table("fetched_bars"), as_of, lookback_days)
    return downloads.reconcile(
        fetches, fetched_bars, market.recent_bars(as_of, lookback_days)
    )


def download_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the listed symbols due for download, with the reason and unsuccessful attempt count."""
    market = MarketData(spark, data_dir)
    symbols = get_listed_symbols(market.entries())
    attempts = _read_fetch_attempts(market, lookback_days)
    fetched_bars = filter_date_range(market.table("fetched_bars"), as_of, lookback_days)
    return downloads.find_overdue_downloads(symbols, attempts, fetched_bars)


def refresh_store(
    market: MarketData,
    entries: DataFrame,
    out_dir: str,
    as_of: date,
    progress: Progress,
    shards: int = 1,
    max_shards: int | None = None,
) -> PriceStore:
    """Run the `history_refresh` steps for the given list entries, sharded by symbol bucket."""
    store, shards = PriceStore(market.spark, f"{out_dir}/price_store"), min(
        shards, NUM_BUCKETS
    )

    @cache
    def load_latest_downloads() -> DataFrame:
        return checkpoint_to_shared_folder(
            get_listed_downloads(market, entries, as_of, SCREEN_LOOKBACK_DAYS)
        )

    def replace_shard(shard: int) -> None:
        buckets = [str(bucket) for bucket in range(shard, NUM_BUCKETS, shards)]
        export = partial(write_histories, folder=f"{out_dir}/price_files")
        store.take_downloads(
            buckets, load_latest_downloads(), market.table("fetch_log"), export
        )

    failures = _read_failed_fetches(market, SCREEN_LOOKBACK_DAYS)
    progress.once("deliveries", partial(store.take_deliveries, market))
    progress.once(
        "failures", partial(save_table, failures, f"{out_dir}/failed_fetches")
    )
    shard_by_step = {f"shard-{shard + 1}-of-{shards}": shard for shard in range(shards)}
    for step in [step for step in shard_by_step if not progress.is_done(step)][
        :max_shards
    ]:
        progress.once(step, partial(replace_shard, shard_by_step[step]))
    return store


def get_listed_downloads(
    market: MarketData, entries: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Return the bars from each listed symbol's latest successful download for the given lookback."""
    bars = filter_date_range(market.table("fetched_bars"), as_of, lookback_days)
    fetches = downloads.get_latest_delivered_fetch(
        downloads.get_successful_fetches(_read_fetch_attempts(market, lookback_days)),
        bars,
    )
    return downloads.get_fetched_bars(bars, restrict_to_universe(fetches, entries))


def _read_fetch_attempts(market: MarketData, lookback_days: int) -> DataFrame:
    return market.table("fetch_log").filter(col("lookback_days") == lookback_days)


def _read_failed_fetches(market: MarketData, lookback_days: int) -> DataFrame:
    return downloads.failed_fetches(_read_fetch_attempts(market, lookback_days))
