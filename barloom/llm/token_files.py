"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains shards ordered by document id. Each shard consists of three headerless
little-endian arrays:

- `<name>.tokens`: the token ids of all its documents, as unsigned integers of `token_bytes` bytes;
- `<name>.offsets`: unsigned 64-bit token offsets, one per document plus a final end offset;
- `<name>.docs`: the document ids, as signed 64-bit integers.

The Parquet table `manifest` lists the shards. Its `base` column is the total token count of all
preceding shards, so base plus offset is a document's position in the whole corpus. Each task
attempt writes to a unique file name, and only files listed in the manifest are part of the dataset.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from barloom.llm.batches import build_binary_array, slices_by_size
from barloom.llm.storage import resolve_filesystem
from barloom.llm.words import Vocabulary, WordEncoder, Words
from barloom.sources.folders import exists, qualify_path

_TEXT_BYTES_PER_STEP = 2 * 2**20
_TOKENS_PER_STEP = 2**21
_WORD_CACHE_SIZE = 1_000_000
_SUFFIXES = ("tokens", "offsets", "docs")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 256 * 2**20,
) -> None:
    """Tokenize full texts with the `tokenizers` library, append `eos_id` to each, and write shards.

    Each shard covers about `shard_bytes` of text, or less if needed to use all cores. A null or
    empty text produces only the EOS token. Every row is written: rows with the same id are adjacent
    and ordered by text hash, and rows with a null id come last and have no entry in `.docs`. Empty
    input produces an empty manifest. Other columns are ignored. The folder must not already contain
    a manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    vocabulary = Vocabulary.load(tokenizer_file)
    if eos_id is not None:
        vocabulary = replace(
            vocabulary,
            id_type=np.promote_types(vocabulary.id_type, np.min_scalar_type(eos_id)),
        )
    get_vocabulary = vocabulary.broadcast(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = WordEncoder(get_vocabulary(), _WORD_CACHE_SIZE)
            yield _write_shard(chain([first_batch], batches), folder, encoder, eos_id)

    text = coalesce(docs[text_column], lit("")).alias("text")
    texts = docs.select(docs[id_column].cast("long").alias("id"), text)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _TEXT_BYTES_PER_STEP)
    )
    sort_keys = asc_nulls_last("id"), xxhash64("text")
    partitioned = texts.repartitionByRange(
        max(math.ceil(n_bytes / shard_bytes), min_partitions), *sort_keys
    )
    schema = "shard long, name string, token_bytes long, n_docs long, n_tokens long"
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, schema
    )

    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, and token `ids`.

    If `packed` is set, `ids` is a single binary value of little-endian unsigned 32-bit integers.
    Files on a mounted filesystem are memory-mapped; other storage is accessed with range reads.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(folder, shard, packed)

    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    )
    return shards.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<long>'}",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: WordEncoder,
    eos_id: int | None,
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{suffix}")
            )
            for suffix in _SUFFIXES
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_file.write(batch["id"].drop_null().to_numpy().astype("<i8"))
            n_docs += len(batch)
            for chunk in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_STEP
            ):
                tokens, end_offsets = _encode_texts(
                    batch["text"][chunk], encoder, eos_id
                )
                token_file.write(tokens)
                offset_file.write((n_tokens + end_offsets).astype("<u8"))
                n_tokens += len(tokens)
    stats = {
        "token_bytes": encoder.id_type.itemsize,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([{"shard": shard_id, "name": name} | stats])


def _encode_texts(
    texts: pa.Array, encoder: WordEncoder, eos_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the end offset of each text."""
    words = Words.of(texts)
    offsets, data = words.joined(encoder.encode_array(words.distinct))
    tokens = data.view(encoder.id_type)
    end_offsets = offsets[1:] // encoder.id_type.itemsize
    if eos_id is None:
        return tokens, end_offsets
    return np.insert(tokens, end_offsets, eos_id), end_offsets + np.arange(
        1, len(end_offsets) + 1
    )


def _read_shard(folder: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(f"{folder}/{shard['name']}")
    token_bytes = shard["token_bytes"]
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(filesystem.open_input_file(f"{path}.{suffix}"))
            for suffix in _SUFFIXES
        )
        if (token_file.size(), offset_file.size()) != (
            token_bytes * shard["n_tokens"],
            8 * (shard["n_docs"] + 1),
        ):
            raise OSError(
                f"The files of {path} do not have the sizes that the manifest states."
            )
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64())]
        )
        for chunk in slices_by_size(np.diff(offsets) + 1, _TOKENS_PER_STEP):
            bounds = offsets[chunk.start : chunk.stop + 1]
            token_file.seek(token_bytes * bounds[0])
            tokens = np.frombuffer(
                token_file.read_buffer(token_bytes * (bounds[-1] - bounds[0])),
                f"<u{token_bytes}",
            )
            if packed:
                token_ids = build_binary_array(
                    4 * (bounds - bounds[0]), tokens.astype("<u4")
                ).cast(pa.binary())
            else:
                token_ids = pa.ListArray.from_arrays(
                    bounds - bounds[0], tokens.astype(np.int64)
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": shard["base"] + bounds[:-1],
                    "ids": token_ids,
                }
            )
