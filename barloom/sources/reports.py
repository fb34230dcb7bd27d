"""Write human-readable reports as spreadsheet-compatible CSV."""

from pyspark.sql import DataFrame

from barloom.sources.folders import generate_folder_name
from barloom.sources.symbol_files import LOSSLESS_CSV_OPTIONS


def write_report(df: DataFrame, folder: str) -> str | None:
    """Write `df` to a new subfolder of `folder` and return its path, or return None if `df` is empty.

    The DataFrame is evaluated twice, so pass one that is already saved or checkpointed.
    """
    if df.isEmpty():
        return None
    path = f"{folder}/{generate_folder_name()}"
    df.hint("rebalance").sortWithinPartitions(df.columns[0]).write.csv(
        path, **LOSSLESS_CSV_OPTIONS
    )
    return path
