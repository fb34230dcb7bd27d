"""Embedding deduplication with random hyperplane LSH (Charikar, "Similarity Estimation...", 2002).

In each hash table, a vector is bucketed by the signs of its projections onto a few random normals.
Pairs that share a bucket and have a small Hamming distance across all tables are verified by exact
cosine similarity. The connected components of the resulting graph are the duplicate clusters.

Comparing all pairs in a large cluster would take quadratic time. However, vectors within half the
threshold angle of a common point form a *clique*, so their edges are counted without pairwise
comparison. Clique members are still compared with every non-member in their buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from barloom.llm.batches import (
    matrix_to_list_array,
    pack_rows,
    unpack_rows,
    vectors_to_matrix,
)
from barloom.llm.tiles import (
    Pairs,
    binomial_lower_bound,
    replicate_to_tiles,
    filter_and_verify_pairs,
    min_id_per_label,
    iter_tile_pairs,
)
from barloom.llm.vectors import (
    is_finite_vector,
    scale_rows_by_max_abs,
    l2_normalize_rows,
)
from barloom.operators.components import connected_components
from barloom.sources.folders import checkpoint_to_shared_folder

# Only this many of the largest buckets are searched for cliques. Other clusters are compared in tiles.
MAX_CLIQUES = 1_000
_VECTORS_PER_BUCKET = 32
_MIN_HASH_BITS = 8


@dataclass(frozen=True)
class Hyperplanes:
    """LSH tables whose false negative rate for a pair at the threshold is at most `risk`."""

    threshold: float
    risk: float
    n_bits: int
    seed: int

    @classmethod
    def for_size(
        cls, n_vectors: int, threshold: float, risk: float, seed: int
    ) -> "Hyperplanes":
        """Size the index for `n_vectors`. More bits keep buckets small, and more tables maintain recall."""
        n_bits = math.ceil(math.log2(max(n_vectors, 1) / _VECTORS_PER_BUCKET))
        return cls(threshold, risk, max(n_bits, _MIN_HASH_BITS), seed)

    @property
    def agreement(self) -> float:
        """Probability that a pair at the threshold falls on the same side of a random hyperplane."""
        return 1 - math.acos(self.threshold) / math.pi

    @property
    def n_tables(self) -> int:
        miss_probability = 1 - self.agreement**self.n_bits
        return (
            math.ceil(math.log(0.9 * self.risk, miss_probability))
            if miss_probability
            else 1
        )

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.n_bits - 1)

    def with_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's per-table hashes as `signs`, and their packed binary form as `keys`."""
        for batch in batches:
            vectors = scale_rows_by_max_abs(vectors_to_matrix(batch["vector"]))
            shape = (vectors.shape[1], self.n_bits, self.n_tables)
            normals = np.random.default_rng(self.seed).standard_normal(shape)
            signs = sum(
                (vectors @ normals[:, bit] > 0).astype(np.int64) << bit
                for bit in range(self.n_bits)
            )
            batch = batch.append_column("signs", matrix_to_list_array(signs))
            yield batch.append_column("keys", pack_rows(signs.astype(self.key_type)))

    def candidates(self, batch: pa.RecordBatch) -> Pairs:
        """Return pairs whose Hamming distance across all tables is low enough to plausibly meet the threshold."""
        signatures = unpack_rows(batch["keys"], np.uint8)
        signatures = np.pad(signatures, ((0, 0), (0, -signatures.shape[1] % 8))).view(
            np.uint64
        )
        total_bits = self.n_bits * self.n_tables
        max_distance = total_bits - binomial_lower_bound(
            total_bits, self.agreement, 0.1 * self.risk
        )

        def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(signatures[left] ^ signatures[right]).sum(axis=1)
                <= max_distance
            )

        return iter_tile_pairs(batch, self.key_type, is_within_distance)

    def confirm(self, batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        """Verify candidate pairs by exact cosine similarity.

        For each matched row, return its degree and the minimum id of its component within this batch.
        """
        vectors = scale_rows_by_max_abs(vectors_to_matrix(batch["vector"]))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        degrees = np.zeros(len(batch), np.int64)
        labels = np.arange(len(batch))
        for left, right in pairs:
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= self.threshold
            )
            degrees[left[is_match]] += 1
            degrees[right[is_match]] += 1
            labels = _merge_components(labels, left[is_match], right[is_match])
        min_ids = min_id_per_label(labels, batch["id"].to_numpy())
        edges = pa.record_batch(
            {
                "row": batch["row"],
                "id": batch["id"],
                "n_links": degrees,
                "other": min_ids,
            }
        )
        return edges.filter(degrees > 0)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    risk: float = 1e-4,
    block_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning each row's integer id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they have the same dimension, the same value in the `within` column
    (if given), and a double-precision cosine similarity of at least `threshold`. There are no false
    positives. A pair exactly at the threshold is missed with probability `risk`, and more similar
    pairs far less often. `component_id` is the minimum id in the connected component, and the
    vector with that id is kept.

    A row has no links if its vector is null, empty or all zeros, contains a null or non-finite
    element, or if its `within` value is null. A row with a null id has no links or component and is
    kept. Duplicate rows count as separate vectors, and rows with the same id share a component.
    Other columns are ignored.
    """
    vector = embeddings_df[vector_column]
    scope = embeddings_df[within] if within else lit(0)
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    is_valid &= scope.isNotNull() & embeddings_df[id_column].isNotNull()
    vectors_df = embeddings_df.select(
        embeddings_df[id_column].cast("long").alias("id"),
        when(is_valid, xxhash64(scope, size(vector))).alias("scope"),
        when(is_valid, vector).otherwise(array()).alias("vector"),
    )
    max_scope_size = (
        vectors_df.dropna().groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = Hyperplanes.for_size(max_scope_size, threshold, risk, seed)
    hashed_df = vectors_df.mapInArrow(
        lsh.with_keys, f"{vectors_df.schema.toDDL()}, signs array<long>, keys binary"
    )
    hashed_df = checkpoint_to_shared_folder(
        hashed_df.withColumn("row", monotonically_increasing_id())
    )

    edges_df = checkpoint_to_shared_folder(
        _find_similarity_edges(
            hashed_df.filter(col("scope").isNotNull()), lsh, block_size
        )
    )
    degrees_df = edges_df.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(edges_df.select("id", "other")).toDF(
        "id", "root"
    )
    component_id = coalesce("root", "id")
    return (
        hashed_df.join(degrees_df, "row", "left")
        .join(components_df, "id", "left")
        .select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def _find_similarity_edges(
    hashed_df: DataFrame, lsh: Hyperplanes, block_size: int
) -> DataFrame:
    """Return partial `n_links` counts per row, each with an `other` id from the same component."""
    labelled_df = hashed_df.withColumn(
        "clique", _assign_clique(hashed_df, lsh.threshold, block_size)
    )
    clique_members_df = labelled_df.filter(col("clique").isNotNull())
    clique_stats_df = clique_members_df.groupBy("clique").agg(
        (count("*") - 1).alias("n_links"), F.min("id").alias("other")
    )
    clique_edges_df = clique_members_df.join(
        broadcast(clique_stats_df), "clique"
    ).select("row", "id", "n_links", "other")

    group_id = coalesce(-1 - col("clique"), col("row")).alias("group")
    bucketed_df = labelled_df.select(
        "row", "scope", "keys", group_id, posexplode("signs").alias("table", "signs")
    )
    bucketed_df = bucketed_df.withColumn(
        "bucket", xxhash64("scope", "table", "signs")
    ).drop("scope", "signs")
    verified_edges_df = filter_and_verify_pairs(
        replicate_to_tiles(bucketed_df, lit(1), block_size).drop("bucket"),
        hashed_df.select("row", "id", "vector"),
        lsh.candidates,
        lsh.confirm,
        "row long, id long, n_links long, other long",
    )
    return verified_edges_df.union(clique_edges_df)


def _assign_clique(hashed_df: DataFrame, threshold: float, block_size: int) -> Column:
    """Return the index of the first centroid in the row's scope within half the threshold angle, or null."""
    centroids = _find_hot_bucket_centroids(hashed_df, block_size)
    if not centroids:
        return lit(None).cast("long")
    centroids_broadcast = hashed_df.sparkSession.sparkContext.broadcast(centroids)
    # The epsilon prevents floating-point error from admitting a pair below the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    @arrow_udf("long")
    def clique_id_udf(scopes: pa.Array, vectors: pa.Array) -> pa.Array:
        scopes = scopes.to_numpy(zero_copy_only=False)
        unit_vectors = l2_normalize_rows(vectors_to_matrix(vectors))
        clique_ids = np.full(len(unit_vectors), -1)
        for clique_id, (scope, centroid) in enumerate(centroids_broadcast.value):
            unassigned = np.flatnonzero((scopes == scope) & (clique_ids < 0))
            if len(unassigned):
                clique_ids[
                    unassigned[
                        unit_vectors[unassigned, : len(centroid)] @ centroid
                        >= min_cosine
                    ]
                ] = clique_id
        return pa.array(clique_ids, mask=clique_ids < 0)

    return clique_id_udf("scope", "vector")


def _find_hot_bucket_centroids(
    hashed_df: DataFrame, block_size: int
) -> list[tuple[int, np.ndarray]]:
    """Return the scope and unit centroid of the first table's buckets larger than `block_size`, largest first."""
    bucket_keys = ["scope", "first_signs"]
    vectors_df = hashed_df.select(
        "scope", col("signs")[0].alias("first_signs"), "vector"
    )
    hot_buckets_df = (
        vectors_df.groupBy(bucket_keys).count().filter(col("count") > block_size)
    )
    hot_buckets_df = hot_buckets_df.orderBy(desc("count"), *bucket_keys).limit(
        MAX_CLIQUES
    )

    @arrow_udf("array<double>")
    def normalize_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(l2_normalize_rows(vectors_to_matrix(vectors)))

    exploded_df = vectors_df.join(broadcast(hot_buckets_df), bucket_keys).select(
        *bucket_keys,
        "count",
        size("vector").alias("width"),
        posexplode(normalize_udf("vector")),
    )
    sums = exploded_df.filter(col("pos") < col("width")).groupBy(
        *bucket_keys, "count", "pos"
    )
    sums = sums.agg(F.sum("col").alias("total"))
    centroid = array_sort(collect_list(struct("pos", "total")))["total"].alias("centre")
    centroid_rows = sums.groupBy(*bucket_keys, "count").agg(centroid).collect()
    centroid_rows.sort(key=lambda row: (-row["count"], row.scope, row.first_signs))
    return [
        (row.scope, l2_normalize_rows(np.array([row.centre]))[0])
        for row in centroid_rows
    ]


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components connected by the given edges. Each label is the minimum index in its component."""
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
