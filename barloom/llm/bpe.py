"""BPE encoding using a table of distinct words, and decoding using a vocabulary lookup table.

Applying merges dominates the cost of tokenization, and most words in a corpus are repeats, so each
distinct word is encoded only once across the corpus:

1. Documents are hash-partitioned into chunks of a few megabytes, and each chunk is split into words.
2. Each chunk's distinct words are hashed to the buckets of the word table and sent as requests.
   Even the most frequent word is sent only once per chunk, which avoids skew.
3. Each bucket encodes the words it has not cached yet and responds to every chunk with their ids.
4. The responses are joined back to their chunk, and each word is replaced by its ids.

Each request or response between a chunk and a bucket is a single compressed row. One row per word
would shuffle several times the size of the corpus.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from barloom.llm.batches import (
    build_binary_array,
    get_binary_buffers,
    with_memory_release,
    slices_by_size,
)
from barloom.llm.words import Vocabulary, WordEncoder, Words
from barloom.partitioning import get_task_count

# Each bucket of the word table must fit in one task's memory. The distinct word count grows roughly
# with the square root of the corpus size (Heaps' law), so the bucket count scales the same way.
_BUCKETS_PER_SQRT_CHUNKS = 4
_CHUNKS_PER_TASK = 64
_IDS_PER_BATCH = 2**18


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Replace the text column with token `ids` that match the output of the `tokenizers` library.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to
    their ids. Null or empty text yields an empty array. Rows are hash-partitioned into chunks by id
    and text; the id may be null or non-unique, and duplicate rows are preserved. Other columns are
    passed through, except for an existing `ids` column.
    """
    vocabulary = Vocabulary.load(tokenizer_file)
    id_type = vocabulary.id_type
    get_vocabulary = vocabulary.broadcast(docs_df.sparkSession)
    n_bytes = docs_df.agg(F.sum(octet_length(docs_df[text_column]))).first()[0] or 0
    n_chunks = max(
        math.ceil(n_bytes / chunk_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    n_tasks = min(n_chunks, max(get_task_count(docs_df), n_chunks // _CHUNKS_PER_TASK))
    n_buckets = math.ceil(_BUCKETS_PER_SQRT_CHUNKS * math.sqrt(n_chunks))

    def build_requests(chunk: pa.Table) -> pa.Table:
        words = _extract_chunk_words(chunk).distinct
        order, buckets, checksum = _sort_words_by_bucket(words, n_buckets)
        bucket_ids, starts = np.unique(buckets, return_index=True)
        packets = [
            _pack_binary_values(words.take(order[a:b]))
            for a, b in pairwise([*starts, len(order)])
        ]
        columns = {
            "chunk": pa.repeat(chunk["chunk"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            "packet": pa.array(packets, pa.binary()),
            "checksum": pa.repeat(checksum, len(bucket_ids)),
        }
        return pa.table(columns)

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(get_vocabulary())
        for batch in batches:
            packets = [
                _pack_binary_values(
                    encoder.encode_array(_unpack_binary_values(packet.as_py()))
                )
                for packet in batch["packet"]
            ]
            yield batch.set_column(2, "packet", pa.array(packets, pa.binary()))

    def assemble_token_ids(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        words = _extract_chunk_words(chunk)
        order, _, checksum = _sort_words_by_bucket(words.distinct, n_buckets)
        packets = [
            _unpack_binary_values(packet.as_py())
            for packet in responses.sort_by("bucket")["packet"]
        ]
        encoded_words = pa.chunked_array(packets, pa.large_binary()).combine_chunks()
        if (
            len(encoded_words) != len(order)
            or (responses["checksum"].to_numpy() != checksum).any()
        ):
            raise ValueError(
                "The documents changed between two reads; checkpoint them first."
            )
        offsets, data = words.joined(encoded_words.take(np.argsort(order)))
        ids = pa.ListArray.from_arrays(
            offsets // id_type.itemsize, data.view(id_type).astype(np.int32)
        )
        return pa.table({"doc": chunk["doc"], "ids": ids})

    text = coalesce(docs_df[text_column], lit(""))
    chunks_df = docs_df.select(
        pmod(xxhash64(docs_df[id_column], text), lit(n_chunks))
        .cast("int")
        .alias("chunk"),
        struct("*").dropFields(text_column, "ids").alias("doc"),
        arrow_udf(_compress_texts, "binary")(text.cast("binary")).alias("text"),
    ).repartitionById(n_tasks, "chunk")

    packet_schema = "chunk int, bucket int, packet binary, checksum long"
    requests_df = (
        chunks_df.groupBy("chunk")
        .applyInArrow(build_requests, packet_schema)
        .repartitionById(n_buckets, "bucket")
    )
    responses_df = requests_df.mapInArrow(
        with_memory_release(encode_requests), packet_schema
    ).repartitionById(n_tasks, "chunk")
    schema = (
        StructType()
        .add("doc", chunks_df.schema["doc"].dataType)
        .add("ids", ArrayType(IntegerType()))
    )
    encoded_df = (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(assemble_token_ids, schema)
    )
    return encoded_df.select("doc.*", "ids")


def decode(
    encoded_df: DataFrame,
    tokenizer_file: str,
    *,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a text column decoded from each row's token ids, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. Invalid
    UTF-8 becomes U+FFFD. Duplicate rows are preserved, and an existing `text_column` is replaced.

    The lookup table is bounded by the vocabulary size, so it is broadcast and each task looks up
    its ids locally, in order. The arrays are not exploded, because one Spark row per id would cost
    more than the entire encoding step.
    """
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        _load_vocab_table(tokenizer_file)
    )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_table = vocab_broadcast.value
        all_ids = pa.array(
            np.arange(pc.max(vocab_table["id"]).as_py() + 2, dtype=np.int32)
        )
        pieces_by_id = (
            vocab_table["piece"]
            .take(pc.index_in(all_ids, vocab_table["id"]))
            .fill_null(b"")
        )
        pieces_by_id = pieces_by_id.cast(pa.large_binary()).combine_chunks()
        for ids in batches:
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            for row_slice in slices_by_size(lengths, _IDS_PER_BATCH):
                yield _decode_token_ids(
                    ids[row_slice], lengths[row_slice], pieces_by_id
                )

    base_df = encoded_df.drop(text_column)
    return base_df.withColumn(text_column, decode_udf(col(ids_column)))


def load_vocab_df(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Load the vocabulary as a DataFrame with each token's `id` and its bytes as `piece`."""
    return spark.createDataFrame(_load_vocab_table(tokenizer_file))


def _load_vocab_table(tokenizer_file: str) -> pa.Table:
    pieces = Vocabulary.load(tokenizer_file).pieces
    return pa.table(
        {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        (compressor.compress(text.as_py()) for text in texts),
        pa.binary(),
        size=len(texts),
    )


def _extract_chunk_words(chunk: pa.Table) -> Words:
    decompressor = zstandard.ZstdDecompressor()
    return Words.of(
        pa.array(
            [decompressor.decompress(text.as_py()) for text in chunk["text"]],
            pa.large_binary(),
        )
    )


def _sort_words_by_bucket(
    words: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices that sort words by bucket and prefix, the sorted buckets, and a checksum.

    The ordering depends only on the set of words, so responses do not need to include the words.
    """
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    buckets = (hashes % n_buckets).astype(np.int32)
    distinct_hashes, hash_rank = np.unique(hashes, return_inverse=True)
    if len(distinct_hashes) == len(words):
        # Grouping by prefix compresses as well as a full sort, and integer keys sort much faster.
        prefix_order = np.argsort(
            np.unique(_prefix_sort_keys(words), return_inverse=True)[1] * len(words)
            + hash_rank
        )
    else:
        prefix_order = pc.sort_indices(words).to_numpy()
    order = prefix_order[
        np.argsort(
            buckets[prefix_order].astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
    ]
    return order, buckets[order], int(np.bitwise_xor.reduce(hashes.view(np.int64)))


def _prefix_sort_keys(words: pa.Array) -> np.ndarray:
    """Return each word's first eight bytes, zero-padded, as an order-preserving integer key."""
    offsets, data = get_binary_buffers(words)
    byte_windows = np.ndarray(
        len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    padding_bits = (8 * (8 - np.diff(offsets)).clip(0)).astype(np.uint64)
    return byte_windows[offsets[:-1]] >> padding_bits << padding_bits


def _pack_binary_values(values: pa.Array) -> bytes:
    """Serialize binary values into one compressed packet holding their count, lengths and data."""
    offsets, data = get_binary_buffers(values)
    return zstandard.compress(
        np.append(len(values), np.diff(offsets)).astype("<u4").tobytes()
        + data.tobytes()
    )


def _unpack_binary_values(packet: bytes) -> pa.Array:
    payload = zstandard.decompress(packet)
    lengths = np.frombuffer(payload, "<u4", int.from_bytes(payload[:4], "little"), 4)
    data = np.frombuffer(payload, np.uint8)[4 + lengths.nbytes :]
    return build_binary_array(np.append(0, np.cumsum(lengths, dtype=np.int64)), data)


def _decode_token_ids(
    ids: pa.Array, lengths: np.ndarray, pieces_by_id: pa.Array
) -> pa.Array:
    """Decode each array of ids to a string. The last piece is an empty sentinel for unknown ids."""
    indices = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    indices = np.where(
        (indices >= 0) & (indices < len(pieces_by_id)), indices, len(pieces_by_id) - 1
    )
    offsets, data = get_binary_buffers(pieces_by_id.take(indices))
    ends = offsets[np.cumsum(lengths)]
    texts = [
        str(data[start:end], errors="replace") for start, end in pairwise([0, *ends])
    ]
    return pa.array(texts, pa.string())
