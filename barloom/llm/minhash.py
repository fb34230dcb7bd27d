"""Near-duplicate text detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. A single pass computes the MinHash values of each text's shingle set. LSH bands of these values
   form the bucket keys, and the low bits of all values are packed into a signature.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Within a bucket, similarity is estimated from popcounts on the signatures. Pairs that could meet
   the threshold are verified on their full shingle sets, unless they are already connected.
4. The connected components of the resulting edges are the duplicate clusters.

Buckets larger than one block are processed in two passes. The first compares documents within each
block, which connects large duplicate clusters in linear time. The second compares across blocks,
skipping pairs that are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from barloom.llm.batches import (
    matrix_to_list_array,
    pack_rows,
    with_memory_release,
    unpack_rows,
)
from barloom.llm.joins import LookupTable
from barloom.llm.tiles import (
    ANY_TABLE,
    Pairs,
    assign_block,
    binomial_lower_bound,
    replicate_to_tiles,
    filter_and_verify_pairs,
    min_id_per_label,
    iter_tile_pairs,
)
from barloom.operators.components import connected_components
from barloom.sources.folders import checkpoint_to_shared_folder

# Shingles per unit of block weight. Weighting documents by length bounds a tile's size in bytes.
_SHINGLES_PER_WEIGHT = 4096
_SHINGLES_PER_STEP = 1024
# Maximum number of oversized buckets in which a document is compared during the first pass.
_GATHERING_BUCKETS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 2e-5 at the threshold and 1e-7
    at a similarity of 0.8. `estimate_risk` is the false negative rate of the signature filter
    applied afterwards.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    n_bands: int = 40
    band_rows: int = 5
    bits: int = 2
    estimate_risk: float = 1e-6
    block_size: int = 256
    seed: int = 42

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        shingles = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                _mix_hash64(shingles) + word_hashes[offset : offset + len(shingles)]
            )
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values into 64-bit words, grouped by bit plane."""
        low_bits = _mix_hash64(minhashes.astype(np.uint64)).astype(np.uint8)
        low_bits = np.pad(low_bits, ((0, 0), (0, -self.n_hashes % 64)))
        return np.hstack(
            [np.packbits(low_bits >> bit & 1, axis=1) for bit in range(self.bits)]
        ).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of signatures."""
        diff_planes = (left ^ right).reshape(
            len(left), self.bits, left.shape[1] // self.bits
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(
            axis=1
        )
        return self.corrected(self.n_hashes - n_mismatches)

    def corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Return the fraction of matching MinHash values, corrected for random b-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.n_hashes - collision_prob) / (1 - collision_prob)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the shingle count, set digest, band keys and signature for each `id` and `text`."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_hashes, 1)
        )
        multipliers = multipliers.astype(np.uint32) | 1
        increments = increments.astype(np.uint32)
        for batch in batches:
            minhashes = np.full((len(batch), self.n_hashes), 2**32 - 1, np.uint32)
            sizes, digests = [], []
            for doc_minhashes, text in zip(minhashes, batch["text"]):
                shingles = self.shingles(text.as_py())
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                    permuted = multipliers * shingles[
                        start : start + _SHINGLES_PER_STEP
                    ].astype(np.uint32)
                    permuted += increments
                    np.minimum(doc_minhashes, permuted.min(axis=1), out=doc_minhashes)
            bands = np.arange(self.n_bands, dtype=np.uint64) << np.uint64(32)
            for band_row in np.split(minhashes, self.band_rows, axis=1):
                bands = _mix_hash64(bands + band_row)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": matrix_to_list_array(bands.view(np.int64)),
                    "keys": pack_rows(bands.astype(np.uint32)),
                    "signature": pack_rows(self.signatures(minhashes)),
                }
            )

    def candidates(self, batch: pa.RecordBatch) -> Pairs:
        """Return the pairs that could meet the threshold, given their set sizes and signatures."""
        signatures = unpack_rows(batch["signature"], np.uint64)
        sizes = batch["n_shingles"].to_numpy()
        cutoff = self.corrected(
            binomial_lower_bound(self.n_hashes, self.threshold, self.estimate_risk)
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            mask = smaller + 1 > self.threshold * larger
            mask[mask] = (
                self.estimate(signatures[left[mask]], signatures[right[mask]]) >= cutoff
            )
            return mask

        return iter_tile_pairs(batch, np.uint32, is_candidate)

    def confirm(self, batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        """Verify unconnected pairs exactly, and link each group to the minimum id in its component."""
        groups, group_index = np.unique(batch["group"].to_numpy(), return_inverse=True)
        labels = np.arange(len(groups))
        shingle_sets = [self.shingles(text.as_py()) for text in batch["text"]]
        threshold = Fraction(str(self.threshold))
        for left, right in pairs:
            unconnected = labels[group_index[left]] != labels[group_index[right]]
            for a, b in zip(left[unconnected].tolist(), right[unconnected].tolist()):
                label_a = labels[group_index[a]]
                label_b = labels[group_index[b]]
                if label_a != label_b and _meets_jaccard_threshold(
                    shingle_sets[a], shingle_sets[b], threshold
                ):
                    labels[labels == label_b] = label_a
        min_ids = min_id_per_label(labels, groups)
        return pa.record_batch({"id": groups, "other": min_ids}).filter(
            groups != min_ids
        )


def near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Cluster near duplicates, returning each row's integer id, `n_shingles`, `component_id` and `kept`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width forms a single shingle. Two documents are linked if the Jaccard similarity of
    their shingle sets meets the threshold. `component_id` is the minimum id in the connected
    component, and the document with that id is kept.

    Null or blank texts have no shingles and no links. Rows with a null id have no links, get a null
    component and are kept. Rows with the same id are all returned, but count as one document with
    the links of all its texts. Texts are never truncated. Other columns are ignored.
    """
    texts = docs.select(
        docs[id_column].cast("long").alias("id"),
        docs[text_column].cast("binary").alias("text"),
    )
    schema = "id long, n_shingles long, digest binary, bands array<long>, keys binary, signature binary"
    sketches = texts.mapInArrow(with_memory_release(config.sketch), schema)
    sketches = checkpoint_to_shared_folder(
        sketches.withColumn("row", monotonically_increasing_id())
    )

    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    exact_duplicates = LookupTable(_find_exact_duplicates(valid_sketches), "row")
    unique_sketches = exact_duplicates.join(valid_sketches, "row", "left_anti")
    if not exact_duplicates.rows.filter(col("id") == col("other")).isEmpty():
        # Texts are joined by id, so deduplicate them to keep repeated rows from inflating a tile.
        texts = texts.distinct()
    roots = _find_duplicate_components(
        unique_sketches, exact_duplicates.rows.select("id", "other"), texts, config
    )

    component_id = coalesce("root", "id")
    return sketches.join(roots, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = near_duplicates(
        docs, config, id_column=id_column, text_column=text_column
    )
    id_counts = (
        clusters.groupBy(clusters[id_column].alias("id"), "kept").count().dropna()
    )
    duplicate_ids = LookupTable(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count"), "id"
    )

    rows = docs.select(
        docs[id_column].cast("long").alias("id"), struct("*").alias("doc")
    )
    flagged = duplicate_ids.join(rows, "id", "left")
    unique_docs = flagged.filter(col("kept").isNull()).select("doc.*")
    if duplicate_ids.rows.filter("kept").isEmpty():
        return unique_docs
    repeated_id_rows = flagged.filter("kept").withColumn(
        "digest", sha2(col("doc")[text_column], 256)
    )
    return unique_docs.union(
        repeated_id_rows.dropDuplicates(["id", "digest"]).select("doc.*")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return rows with the same shingle set as an earlier row, with the first row's id as `other`."""
    digests = sketches.select("digest", "id", "row")
    digest_groups = digests.groupBy("digest").agg(
        F.min(struct("id", "row")).alias("first"), count("*").alias("n")
    )
    duplicates = LookupTable(digest_groups.filter(col("n") > 1), "digest").join(
        digests, "row"
    )
    return duplicates.filter(col("row") != col("first.row")).select(
        "row", "id", col("first.id").alias("other")
    )


def _find_candidate_buckets(sketches: DataFrame, block_size: int) -> DataFrame:
    """Return an entry per `row` and bucket, with `n_blocks`, for buckets with multiple members.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated,
    keeping the first.
    """
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    entries = sketches.select(
        "row", weight, posexplode("bands").alias("table", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"),
        F.min("table").alias("table"),
        bit_xor(xxhash64("row")).alias("members"),
        ceil(F.sum("weight") / block_size).alias("n_blocks"),
    )
    unique_buckets = (
        buckets.filter(col("n") > 1)
        .groupBy("members", "n_blocks")
        .agg(min_by("bucket", "table").alias("bucket"))
    )
    return checkpoint_to_shared_folder(
        LookupTable(unique_buckets.drop("members"), "bucket").join(entries, "row")
    )


def _find_duplicate_components(
    sketches: DataFrame, known_edges: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Map each linked `id` to `root`, the minimum id in its component. Roots themselves are omitted."""

    def find_edges(tiled: DataFrame) -> DataFrame:
        tiled = tiled.select(
            "tile", "side", "table", "group", "id", "n_shingles", "keys", "signature"
        )
        return filter_and_verify_pairs(
            tiled, texts, config.candidates, config.confirm, "id long, other long"
        )

    entries = _find_candidate_buckets(sketches, config.block_size)
    candidate_rows = LookupTable(entries.select("row").distinct(), "row")
    sketches = candidate_rows.join(sketches.drop("bands", "digest"), "row", "left_semi")

    oversized = entries.filter(col("n_blocks") > 1)
    bucket_rank = row_number().over(Window.partitionBy("row").orderBy("table"))
    first_pass = oversized.withColumn("turn", bucket_rank).filter(
        col("turn") <= _GATHERING_BUCKETS
    )
    first_pass = first_pass.drop("turn").withColumn("table", lit(ANY_TABLE))
    blocks = (
        entries.filter(col("n_blocks") == 1)
        .unionByName(first_pass)
        .join(sketches, "row")
    )
    diagonal_tile = xxhash64("bucket", assign_block(col("n_blocks")))
    blocks = blocks.withColumns(
        {"tile": diagonal_tile, "side": lit(0), "group": col("id")}
    )
    roots = connected_components(find_edges(blocks).union(known_edges)).toDF(
        "id", "root"
    )
    if oversized.isEmpty():
        return roots

    grouped = sketches.join(roots, "id", "left").withColumn(
        "group", coalesce("root", "id")
    )
    members = checkpoint_to_shared_folder(oversized.join(grouped, "row"))
    new_edges = checkpoint_to_shared_folder(
        find_edges(replicate_to_tiles(members, col("weight"), config.block_size))
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges)).toDF("id", "root")
    )


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether two sorted sets meet the Jaccard threshold, using exact integer arithmetic."""
    n_common = int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )
    return n_common * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - n_common
    )


def _mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so each input bit affects both high and low output bits."""
    product = (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)
