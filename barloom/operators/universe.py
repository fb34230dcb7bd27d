"""Build symbol lists from exchange payloads and filter data to the listed symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from barloom.defaults import EXCHANGE_SUFFIX
from barloom.operators.bars import get_last_row_per_key
from barloom.partitioning import with_row_number, salted_join


def exclude_index_row(symbols: Column, index_name: Column) -> Column:
    """Remove the entry for the index itself from a payload's symbols."""
    return F.filter(symbols, lambda symbol: ~symbol.eqNullSafe(index_name))


def add_exchange_suffix(symbols: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Append `suffix` to each symbol to match the price vendor's format. Nulls stay null."""
    return transform(symbols, lambda symbol: concat(symbol, lit(suffix)))


def extract_payload_symbols() -> Column:
    """Extract the symbol list from a valid payload, preserving nulls and duplicates."""
    return add_exchange_suffix(exclude_index_row(col("symbols"), col("index_name")))


def get_latest_lists(valid_payloads: DataFrame) -> DataFrame:
    """Explode each index's latest payload into entries. An empty index yields one row with a null symbol."""
    return (
        get_last_row_per_key(valid_payloads, "index_name", "payload_id")
        .select(
            "*", posexplode_outer(extract_payload_symbols()).alias("position", "symbol")
        )
        .select(
            col("index_name").alias("list_name"),
            (col("position") + 1).alias("list_pos"),
            "symbol",
            "payload_id",
        )
    )


def number_list_entries(entries: DataFrame) -> DataFrame:
    """Number manually maintained list entries from 1, matching the schema of `get_latest_lists`."""
    return with_row_number(
        entries, ["list_name"], ["entry_id"], number="list_pos"
    ).select(
        "list_name",
        col("list_pos").cast("int"),
        "symbol",
        lit(None).cast("bigint").alias("payload_id"),
    )


def limit_list_entries(entries: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` rows of each list by `entry_id`, or all rows if `limit` is None."""
    if limit is None:
        return entries
    row_number = F.row_number().over(
        Window.partitionBy("list_name").orderBy("entry_id")
    )
    return (
        entries.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def get_list_members(entries: DataFrame) -> DataFrame:
    """Return each list's distinct symbols, with their lowest `entry_id` as the sort key."""
    non_null_entries = entries.filter(col("symbol").isNotNull())
    return non_null_entries.groupBy("list_name", "symbol").agg(
        F.min("entry_id").alias("entry_id")
    )


def get_listed_symbols(entries: DataFrame) -> DataFrame:
    """Return the distinct symbols across all lists."""
    return entries.filter(col("symbol").isNotNull()).select("symbol").distinct()


def restrict_to_universe(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep rows whose symbol appears in at least one list."""
    return df.join(get_listed_symbols(entries), "symbol", "left_semi")


def join_to_members(
    members: DataFrame, symbol_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join list members to per-symbol data, salting symbols that appear in many lists to avoid skew."""
    return salted_join(members, symbol_df, ["symbol"], spread_by="list_name", how=how)


def count_covered_symbols(
    entries: DataFrame, bars: DataFrame, is_current: Column
) -> DataFrame:
    """Count each list's entries, members and members with bars, and collect missing symbols in list order."""
    symbol_stats = bars.groupBy("symbol").agg(
        count("*").alias("n_bars"), bool_or(is_current).alias("is_current")
    )
    missing = when(col("n_bars").isNull(), struct("entry_id", "symbol"))
    coverage = (
        join_to_members(get_list_members(entries), symbol_stats, "left")
        .groupBy("list_name")
        .agg(
            count("*").alias("n_members"),
            count("n_bars").alias("n_covered"),
            count_if("is_current").alias("n_current"),
            F.sum("n_bars").alias("n_bars"),
            sort_array(collect_list(missing))["symbol"].alias("missing_symbols"),
        )
    )
    return (
        entries.groupBy("list_name")
        .agg(count("*").alias("n_entries"))
        .join(coverage, "list_name", "left")
        .fillna(0)
        .withColumn("missing_symbols", coalesce("missing_symbols", array()))
    )
