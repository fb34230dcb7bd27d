"""Jobs that load per-symbol CSV price files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from barloom.defaults import AS_OF, SCREEN_LOOKBACK_DAYS
from barloom.operators.bars import filter_date_range
from barloom.operators.candles import CANDLE_DAYS, fixed_candles
from barloom.plans.market import MarketData
from barloom.sources.bar_files import get_file_statuses, read_bars, read_indexed_bars
from barloom.sources.folders import (
    checkpoint_to_shared_folder,
    generate_folder_name,
    resolve_output_folder,
)
from barloom.sources.inputs import BAR_VALUES, BAR_VALUES_DDL, read_input
from barloom.sources.tables import (
    Table,
    bucket_partition,
    quarter_partition,
    save_table,
)
from barloom.sources.text_files import (
    csv_name,
    list_files,
    read_text_files,
    strip_suffix,
    write_text_files,
)

_SYNCED_FILES = (
    "file_name string, stamp bigint, import_no int, verdict string, reason string, "
    f"bars array<struct<bar_date date, {BAR_VALUES_DDL}>>"
)


def bar_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = SCREEN_LOOKBACK_DAYS,
) -> DataFrame:
    """Load the bars in the lookback window from price files that have a `date` column.

    Reads from `files_dir` if given, otherwise extracts the `bar_files` archive. Files that yield
    no bars are recorded in the `skipped_files` table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    files = _read_folder(spark, data_dir, out_dir, files_dir)
    _save_skipped_files(files, out_dir, indexed=False)
    return filter_date_range(read_bars(files), as_of, lookback_days)


def indexed_bar_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load full histories from price files of either layout into the `file_bars` table.

    The input folder and skipped files are handled as in `bar_files_load`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    files = _read_folder(spark, data_dir, out_dir, files_dir)
    _save_skipped_files(files, out_dir, indexed=True)
    return save_table(
        read_indexed_bars(files), f"{out_dir}/file_bars", quarter_partition("bar_date")
    )


def sync_price_folder(
    spark: SparkSession, data_dir: str, *, files_dir: str
) -> DataFrame:
    """Incrementally sync a folder of price files to the `synced_files` table in `data_dir`.

    Only new and modified files are parsed. A modified file replaces its symbol's full history,
    and a rejected, empty or deleted file leaves the symbol with no bars. The table has one row per
    file, so its `verdict`, rejection `reason` and bars are updated atomically in one commit.
    Returns the bars, each with the number of the import that loaded it.
    """
    table = Table(spark, f"{data_dir}/synced_files", bucket_partition("file_name"))
    synced = table.read(or_empty=_SYNCED_FILES).select(
        "file_name", col("stamp").alias("known_stamp")
    )
    listing = list_files(spark, files_dir).groupBy("file_name")
    listing = listing.agg(
        bit_xor("stamp").alias("stamp"), F.min("modified").alias("modified")
    )
    is_changed = ~col("stamp").eqNullSafe(col("known_stamp"))
    changes = checkpoint_to_shared_folder(
        listing.join(synced, "file_name", "full").filter(is_changed)
    )

    n_changes, min_modified_time = changes.agg(count("*"), F.min("modified")).first()
    if n_changes:
        recent_files = read_text_files(spark, files_dir, "csv_text", min_modified_time)
        has_only_deletes = min_modified_time is None
        files = (
            recent_files.limit(0)
            if has_only_deletes
            else checkpoint_to_shared_folder(
                recent_files.join(changes, "file_name", "left_semi")
            )
        )
        updates = changes.select(
            "file_name", "stamp", lit(table.version + 1).alias("import_no")
        )
        table.upsert(
            updates.join(_parse_files(files), "file_name", "left").fillna(
                {"verdict": "gone"}
            ),
            ["file_name"],
        )
    symbol = strip_suffix(col("file_name")).alias("symbol")
    return table.read(or_empty=_SYNCED_FILES).select(
        symbol, inline("bars"), "import_no"
    )


def candles_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    days: int = CANDLE_DAYS,
) -> DataFrame:
    """Resample price files into the `candles` table for candlestick charts."""
    out_dir = resolve_output_folder(spark, out_dir)
    files = MarketData(spark, data_dir, files_dir=files_dir).table("bar_files")
    _save_skipped_files(files, out_dir, indexed=True)
    candles = fixed_candles(read_indexed_bars(files), days).drop("n_bars")
    return save_table(candles, f"{out_dir}/candles")


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a row with its `verdict`, `reason` and `bars`."""
    by_file = read_indexed_bars(files).groupBy(
        csv_name(col("symbol")).alias("file_name")
    )
    bars = by_file.agg(collect_list(struct("bar_date", *BAR_VALUES)).alias("bars"))
    statuses = get_file_statuses(files, indexed=True).select(
        "file_name", "verdict", "reason"
    )
    return statuses.join(bars, "file_name", "left")


def _read_folder(
    spark: SparkSession, data_dir: str, out_dir: str, folder: str | None
) -> DataFrame:
    if folder is None:
        folder = f"{out_dir}/unpacked/{generate_folder_name()}"
        write_text_files(read_input(spark, data_dir, "bar_files"), "csv_text", folder)
    # Checkpoint the contents: both `skipped_files` and the bars need them, and small files are slow to open.
    return checkpoint_to_shared_folder(read_text_files(spark, folder, "csv_text"))


def _save_skipped_files(files: DataFrame, out_dir: str, indexed: bool) -> None:
    skipped = get_file_statuses(files, indexed).filter(col("verdict") != "loaded")
    reason = coalesce("reason", "verdict").alias("reason")
    save_table(skipped.select("file_name", reason), f"{out_dir}/skipped_files")
