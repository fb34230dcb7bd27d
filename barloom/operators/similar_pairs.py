"""Find highly correlated pairs across the market without computing the full correlation matrix.

Uses random-hyperplane locality-sensitive hashing (LSH). Strongly correlated standardised series
have high cosine similarity, so a random hyperplane rarely separates them (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Symbols with the same signature in a band
share a bucket, and exact correlations are computed only within buckets.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    sequence,
)

from barloom.defaults import SEED
from barloom.functions.pearson import standardise_rows
from barloom.operators.correlation import BLOCK_SYMBOLS
from barloom.partitioning import hash_bucket, repartition_by_keys
from barloom.sources.folders import checkpoint_to_shared_folder

# False negative rate for a pair exactly at the threshold. It is lower for stronger correlations.
MAX_MISS_RATE = 0.001

# Market-wide moves skew some buckets far above the average size. This many half-year series take
# 8 MB, so a single task can process such a bucket without splitting it.
_SERIES_PER_BLOCK = 8_192


def choose_lsh_params(
    n_series: int, min_corr: float, bucket_size: int
) -> tuple[int, int]:
    """Return (bands, bits per band) for buckets near `bucket_size` and misses within `MAX_MISS_RATE`."""
    bits = int(math.log2(max(n_series / bucket_size, 1)))
    collision_prob = (1 - math.acos(min_corr) / math.pi) ** bits
    bands = (
        1
        if collision_prob == 1
        else math.ceil(math.log(MAX_MISS_RATE) / math.log1p(-collision_prob))
    )
    return bands, bits


def find_similar_pairs(
    vectors: DataFrame,
    min_corr: float,
    bucket_size: int = BLOCK_SYMBOLS,
    block_size: int = _SERIES_PER_BLOCK,
) -> DataFrame:
    """Return nearly all symbol pairs whose standardised `values` have a correlation of at least `min_corr`.

    Each series is shuffled once per band. Only buckets with more than `block_size` series are split
    into blocks. Each pair of blocks forms a tile that is processed by one task.
    """
    vectors = checkpoint_to_shared_folder(vectors.select("symbol", "values"))
    bands, bits = choose_lsh_params(vectors.count(), min_corr, bucket_size)
    hashed = checkpoint_to_shared_folder(
        vectors.withColumn("buckets", _lsh_buckets(col("values"), bands, bits))
    )
    bucketed = hashed.withColumn("bucket", explode("buckets"))
    block_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / block_size).cast("int").alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    tile_keys = ("bucket", "low", "high")
    tiled = (
        bucketed.join(
            broadcast(block_counts.filter(col("n_blocks") > 1)), "bucket", "left"
        )
        .withColumn("block", hash_bucket("symbol", n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_blocks")
    )
    pairs = (
        repartition_by_keys(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            _make_pair_finder(min_corr), "one string, other string, corr double"
        )
    )
    return pairs.filter(col("one") != col("other")).select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "corr",
    )


def _make_pair_finder(min_corr: float) -> Callable:
    """Build a UDF that finds a tile's correlated pairs, emitting each only from its first shared bucket."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("symbol")
        bucket, low, high = (
            tile[name][0].as_py() for name in ("bucket", "low", "high")
        )
        values, buckets = (
            pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1)
            for name in ("values", "buckets")
        )
        unit_vectors = standardise_rows(values)
        earlier_buckets = buckets[:, buckets[0] < bucket]
        symbols = tile["symbol"].combine_chunks()
        block_ids = tile["block"].to_numpy()
        low_idx = np.flatnonzero(block_ids == low)
        high_idx = np.flatnonzero(block_ids == high)
        for start in range(0, len(low_idx), BLOCK_SYMBOLS):
            rows = low_idx[start : start + BLOCK_SYMBOLS]
            columns = high_idx[start if low == high else 0 :]
            corr = (unit_vectors[rows] @ unit_vectors[columns].T).clip(-1, 1)
            row, column = np.nonzero(corr >= min_corr)
            left_idx, right_idx = rows[row], columns[column]
            is_new = (left_idx < right_idx) | (low != high)
            for band in earlier_buckets.T:
                is_new &= band[left_idx] != band[right_idx]
            arrays = (
                symbols.take(left_idx[is_new]),
                symbols.take(right_idx[is_new]),
                corr[row, column][is_new],
            )
            yield pa.record_batch(list(arrays), names=["one", "other", "corr"])

    return find_pairs


def _lsh_buckets(values: Column, bands: int, bits: int) -> Column:
    @pandas_udf("array<bigint>")
    def hash_vectors(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch)
        planes = np.random.default_rng(SEED).standard_normal(
            (matrix.shape[1], bands * bits)
        )
        signatures = (matrix @ planes > 0).reshape(len(matrix), bands, bits)
        return pd.Series(
            list(signatures @ (1 << np.arange(bits)) + (np.arange(bands) << bits))
        )

    return hash_vectors(values)
