"""Pairwise comparison within hash buckets, without materializing the pairs in a DataFrame.

Each bucket is split into blocks. A *tile* pairs a block with itself or with one other block, which
bounds the work per task regardless of bucket size. Tiles are processed in two passes. The filter
pass reads only compact sketches and keeps the rows that are in a candidate pair. Only those rows
are joined to their text or vector for the exact verification pass. Pairs exist only within a task.

Bucket members have the columns `row` (unique), `bucket`, `table` (the bucket's hash table), `keys`
(the member's packed keys for all tables) and `group`. Members of the same group are known to be
connected and are never compared, so a bucket dominated by one group has linear cost.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from barloom.llm.batches import with_memory_release, unpack_rows, rebatch_by_key
from barloom.llm.joins import LookupTable
from barloom.partitioning import repartition_by_keys
from barloom.sources.folders import checkpoint_to_shared_folder

# Sentinel table index: compare a tile's pairs even if they also collide in an earlier table.
ANY_TABLE = -1

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def assign_block(n_blocks: Column) -> Column:
    """Return a member's zero-based block index, hashed independently for each bucket."""
    return pmod(xxhash64("bucket", "row"), n_blocks)


def replicate_to_tiles(
    members: DataFrame, weight: Column, block_size: int
) -> DataFrame:
    """Replicate members to tiles so that each cross-group pair in a bucket is compared once.

    Adds `tile` and `side`, which is 0 in a diagonal tile (a block paired with itself) and -1 or 1
    otherwise. The total `weight` of a block is about `block_size`. If the largest group would fill
    a block, it becomes the bucket's core, and core blocks are paired only with non-core blocks.
    """
    group_sizes = members.groupBy("bucket", "group").agg(F.sum(weight).alias("size"))
    bucket_sizes = group_sizes.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(when(col("size") >= block_size, struct("size", "group"))).alias("core"),
    )
    core_size = coalesce("core.size", lit(0))
    layouts = bucket_sizes.filter(col("size") > block_size).select(
        "bucket",
        col("core.group").alias("core"),
        ceil(core_size / block_size).alias("n_core"),
        ceil((col("size") - core_size) / block_size).alias("n_rest"),
    )
    with_layout = (
        LookupTable(layouts, "bucket")
        .join(members, "row", "left")
        .fillna({"n_core": 0, "n_rest": 1})
    )

    n_core = col("n_core")
    n_rest = col("n_rest")
    in_core = col("group") == col("core")
    last_partner = when(in_core, n_rest).otherwise(n_rest + n_core) - 1
    replicated = with_layout.filter(n_rest > 0).select(
        *members.columns,
        when(in_core, n_rest + assign_block(n_core))
        .otherwise(assign_block(n_rest))
        .alias("block"),
        explode(sequence(lit(0), last_partner)).alias("partner"),
    )
    return replicated.select(
        *members.columns,
        xxhash64(
            "bucket", least("block", "partner"), greatest("block", "partner")
        ).alias("tile"),
        signum(col("block") - col("partner")).cast("int").alias("side"),
    )


def iter_tile_pairs(
    tiles: pa.RecordBatch,
    key_dtype: np.dtype | type,
    is_candidate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Pairs:
    """Yield the row indices of candidate pairs in a batch of complete tiles, in batch-sized chunks.

    A pair that collides in several hash tables is yielded only for the first of them.
    """
    tile, side, group, table = (
        tiles[name].to_numpy() for name in ("tile", "side", "group", "table")
    )
    keys = unpack_rows(tiles["keys"], key_dtype)
    remaining_in_tile = (
        np.searchsorted(tile, tile, side="right") - np.arange(len(tile)) - 1
    )
    starts = np.arange(len(tile))
    for offset in range(1, remaining_in_tile.max() + 1):
        starts = starts[remaining_in_tile[starts] >= offset]
        ends = starts + offset
        left = starts[(side[starts] == -side[ends]) & (group[starts] != group[ends])]
        left = left[is_candidate(left, left + offset)]
        if len(left):
            first_table = (keys[left] == keys[left + offset]).argmax(axis=1)
            left = left[(table[left] == first_table) | (table[left] == ANY_TABLE)]
            yield left, left + offset


def filter_and_verify_pairs(
    tiled: DataFrame,
    payloads: DataFrame,
    find_candidates: Callable[[pa.RecordBatch], Pairs],
    verify: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run the filter and verification passes.

    The first column of `payloads` is its join key. `verify` must return rows matching `schema`.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            has_candidate = np.zeros(len(tiles), bool)
            for left, right in find_candidates(tiles):
                has_candidate[left] = has_candidate[right] = True
            yield tiles.filter(has_candidate)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            verify(tiles, find_candidates(tiles))
            for tiles in rebatch_by_key(batches, "tile")
        )

    join_key = payloads.columns[0]
    candidates = checkpoint_to_shared_folder(
        _repartition_by_tile(tiled).mapInArrow(filter_batches, tiled.schema)
    )
    candidate_payloads = LookupTable(
        candidates.select(join_key).distinct(), join_key
    ).join(payloads, join_key, "left_semi")
    return _repartition_by_tile(
        candidates.join(candidate_payloads, join_key)
    ).mapInArrow(with_memory_release(verify_batches), schema)


def min_id_per_label(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum id among rows with its label. Labels must be row indices."""
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]


def binomial_lower_bound(n_trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k with P(X < k) <= `alpha`, for X ~ Binomial(`n_trials`, `success_prob`)."""
    if success_prob >= 1:
        return n_trials
    cdf = 0.0
    for k in range(n_trials):
        log_comb = (
            math.lgamma(n_trials + 1)
            - math.lgamma(k + 1)
            - math.lgamma(n_trials - k + 1)
        )
        cdf += math.exp(
            log_comb
            + k * math.log(success_prob)
            + (n_trials - k) * math.log1p(-success_prob)
        )
        if cdf > alpha:
            return k
    return n_trials


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return repartition_by_keys(df, "tile").sortWithinPartitions("tile")
