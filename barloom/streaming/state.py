"""Micro-batch deduplication and incremental updates using state stored in tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from barloom.operators.bars import get_latest_versions
from barloom.operators.features import compute_latest_indicators
from barloom.sources.tables import Table


def read_key_range(table: Table, batch: DataFrame, key: str) -> DataFrame:
    """Read table rows within the batch's `key` range. IDs increase over time, so old files are skipped."""
    if not table.version:
        return batch.limit(0)
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return table.read().filter(col(key).between(min_key, max_key))


def filter_new_rows(batch: DataFrame, seen: Table, key: str) -> DataFrame:
    """Deduplicate the batch on `key` and drop rows whose key is already in `seen`."""
    return batch.dropDuplicates([key]).join(
        read_key_range(seen, batch, key).select(key), key, "left_anti"
    )


@contextmanager
def first_arrivals(
    batch: DataFrame, batch_id: int, seen: Table, key: str
) -> Iterator[DataFrame]:
    """Yield the batch's new rows, then record their keys in `seen` if the block succeeds.

    If the job stops before the keys are recorded, the batch is replayed with the same rows, and
    tables that have already committed it skip the write.
    """
    new_rows = filter_new_rows(batch, seen, key).persist()
    try:
        yield new_rows
        seen.append(new_rows.select(key), batch_id)
    finally:
        new_rows.unpersist()


def compute_indicator_updates(
    state_table: Table,
    keys: DataFrame,
    bars: DataFrame,
    series_col: str,
    version_col: str,
) -> DataFrame:
    """Recompute the latest indicators for the series in `bars`, handling late and restated bars.

    `keys` identifies those series and includes any other columns that determine their partition
    in `state_table`.
    """
    recent_type = (
        f"array<struct<bar_date: date, close_price: double, {version_col}: bigint>>"
    )
    stored_state = state_table.matching(
        keys, or_empty=f"{keys.schema.toDDL()}, recent {recent_type}"
    )
    combined_bars = (
        stored_state.select(series_col, inline("recent"))
        .unionByName(bars)
        .repartition(series_col)
    )
    latest_bars = get_latest_versions(
        combined_bars, [series_col, "bar_date"], version_col, ["close_price"]
    )
    return compute_latest_indicators(latest_bars, series_col, version_col)
