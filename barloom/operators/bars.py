"""Deduplicate raw deliveries into current bars, with one row per symbol and date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, row_number, struct, when

from barloom.functions.indicators import bar_window
from barloom.functions.numbers import finite_or_null
from barloom.sources.inputs import BAR_KEY, BAR_VALUES, PRICES


def has_bar_key() -> Column:
    """Return whether both `symbol` and `bar_date` are non-null."""
    return col("symbol").isNotNull() & col("bar_date").isNotNull()


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the distinct deliveries with a null symbol or date, each with a rejection `reason`."""
    reason = when(col("symbol").isNull(), "no_symbol").otherwise("no_date")
    return deliveries.filter(~has_bar_key()).distinct().withColumn("reason", reason)


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null. Zero and negative prices are kept."""
    return bars.withColumns(
        {name: finite_or_null(col(name)) for name in PRICES if name in bars.columns}
    )


def get_latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    value_cols: Sequence[str] = BAR_VALUES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the highest `version_col` per key along with that row's values, including nulls.

    Uses an aggregation instead of a window function: partial aggregation reduces even a heavily
    duplicated bar to one row per task before the shuffle, and unused columns are pruned.
    """
    latest_values = [max_by(column, version_col).alias(column) for column in value_cols]
    return normalize_bars(
        df.groupBy(*keys).agg(
            *latest_values, F.max(version_col).alias(version_col), *also
        )
    )


def current_bars(
    deliveries: DataFrame, value_cols: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Return the delivery with the highest `bar_id` for each symbol and date."""
    return get_latest_versions(
        deliveries.filter(has_bar_key()), BAR_KEY, "bar_id", value_cols
    )


def current_bars_with_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return `current_bars` with a count of distinct `deliveries` per bar."""
    deduplicated_df = deliveries.filter(has_bar_key()).dropDuplicates(
        [*BAR_KEY, "bar_id"]
    )
    return get_latest_versions(
        deduplicated_df, BAR_KEY, "bar_id", also=[count("*").alias("deliveries")]
    )


def filter_date_range(bars: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """Keep the rows within the `lookback_days` calendar days ending on `as_of`, inclusive."""
    return bars.filter(
        col("bar_date").between(as_of - timedelta(lookback_days - 1), as_of)
    )


def add_recency_rank(bars: DataFrame, partition_col: str = "symbol") -> DataFrame:
    """Add a `recency` rank within each series, starting at 1 for the latest bar."""
    return bars.withColumn(
        "recency", row_number().over(bar_window(partition_col, newest_first=True))
    )


def get_last_row_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the last row per key when ordered by `order_cols`, using partial aggregation."""
    value_struct = struct(*[column for column in df.columns if column != key])
    last_df = df.groupBy(key).agg(
        max_by(value_struct, struct(*order_cols)).alias("last")
    )
    return last_df.select(key, "last.*").select(*df.columns)


def bar_values_equal(left: str, right: str) -> Column:
    """Compare the prices and volume of two aliased bars or structs using null-safe equality."""

    def build_value_struct(alias: str) -> Column:
        return struct(*[col(f"{alias}.{column}") for column in BAR_VALUES])

    return build_value_struct(left).eqNullSafe(build_value_struct(right))
