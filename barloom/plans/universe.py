"""Jobs that process index constituents and symbol lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, array_size, col

from barloom.defaults import AS_OF, SYMBOLS_PER_LIST
from barloom.operators.membership import build_member_sets, build_membership_intervals
from barloom.operators.universe import (
    count_covered_symbols,
    get_latest_lists,
    number_list_entries,
)
from barloom.plans.market import MarketData
from barloom.sources.folders import checkpoint_to_shared_folder, resolve_output_folder
from barloom.sources.payloads import read_constituents, get_unusable_payloads, usable
from barloom.sources.symbol_files import read_symbols, write_symbols
from barloom.sources.tables import save_table


def universe_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save each index's latest usable payload as an ordered CSV symbol list.

    Returns all lists read back from `lists/`. Unusable payloads are quarantined in the
    `unusable_payloads` table. An index with no usable payload keeps its existing list.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    refresh_lists(MarketData(spark, data_dir), out_dir)
    return read_symbols(spark, f"{out_dir}/lists").withColumnRenamed(
        "list_name", "index_name"
    )


def constituent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every usable payload in order, flagging the row for the index itself."""
    records = read_constituents(MarketData(spark, data_dir).answers())
    return records.withColumn(
        "is_index_row", col("symbol").eqNullSafe(col("index_name"))
    )


def payload_validation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate every exchange payload and compute data quality metrics for the usable ones.

    Unusable payloads are quarantined in the `unusable_payloads` table with their raw text.
    """
    payloads = _validate_payloads(
        MarketData(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    non_null_symbols = array_compact("symbols")
    return payloads.select(
        "payload_id",
        "index_name",
        "verdict",
        array_size("symbols").alias("n_records"),
        array_size(
            F.filter(non_null_symbols, lambda symbol: symbol == col("index_name"))
        ).alias("n_index_rows"),
        (array_size("symbols") - array_size(non_null_symbols)).alias("n_unnamed"),
        (
            array_size(non_null_symbols) - array_size(array_distinct(non_null_symbols))
        ).alias("n_repeats"),
    )


def first_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    per_list: int = SYMBOLS_PER_LIST,
) -> DataFrame:
    """Save the manually maintained lists as CSV under `kept_lists/` and return the first entries of each."""
    folder = f"{resolve_output_folder(spark, out_dir)}/kept_lists"
    write_symbols(number_list_entries(MarketData(spark, data_dir).entries()), folder)
    return (
        read_symbols(spark, folder)
        .filter(col("list_pos") <= per_list)
        .drop("payload_id")
    )


def list_coverage(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count each list's members with any history and with a bar on `as_of`, and list those with no bars."""
    market = MarketData(spark, data_dir)
    return count_covered_symbols(
        market.entries(), market.bars(), col("bar_date") == as_of
    )


def membership_intervals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save when each symbol joined and left each index, since overwriting the lists loses that history."""
    intervals = build_membership_intervals(
        build_member_sets(usable(MarketData(spark, data_dir).answers()))
    )
    return save_table(
        intervals, f"{resolve_output_folder(spark, out_dir)}/membership_intervals"
    )


def refresh_lists(market: MarketData, out_dir: str) -> None:
    """Validate the payloads and write each index's latest symbol list. See `universe_refresh`."""
    write_symbols(
        get_latest_lists(usable(_validate_payloads(market, out_dir))),
        f"{out_dir}/lists",
    )


def _validate_payloads(market: MarketData, out_dir: str) -> DataFrame:
    payloads = checkpoint_to_shared_folder(market.answers())
    save_table(get_unusable_payloads(payloads), f"{out_dir}/unusable_payloads")
    return payloads
