"""Lookup joins that choose a broadcast or salted strategy based on the table's size at runtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from barloom.partitioning import LOOKUPS_PER_SALT, salted_join
from barloom.sources.folders import checkpoint_to_shared_folder

BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 32


class LookupTable:
    """A checkpointed lookup table with one row per join key and an estimated size.

    Tables up to `BROADCAST_BYTES` are broadcast to avoid shuffling the other side, which often
    contains full document text. For larger tables, both sides are shuffled and hot keys are salted.
    Both strategies produce the same result.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self.rows = checkpoint_to_shared_folder(df)
        self.key = key
        row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_ROW
        self.n_bytes: int = self.rows.agg(F.sum(row_bytes)).first()[0] or 0

    def join(self, left_df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join `left_df` to the lookup table, using its `spread_by` column to salt hot keys."""
        if self.n_bytes <= BROADCAST_BYTES:
            return left_df.join(broadcast(self.rows), self.key, how)
        return salted_join(
            left_df, self.rows, [self.key], spread_by, how, LOOKUPS_PER_SALT
        )
