"""Tests for BPE encoding, decoding and token files, using the `tokenizers` library as the reference."""

import hashlib
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import pre_tokenizers

from barloom.llm import bpe, jobs
from barloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from barloom.llm.token_files import read_token_files, write_token_files
from barloom.llm.words import Vocabulary, WordEncoder, Words
from tests.support import make_df, rows_of

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  o.k.\n\n<|endoftext|>x",
    "ΟΔΟΣ 日本語 😀\xa0  é\0",
    "x" * 30_000,
    "a bé, " * 9_000,
]
FRAGMENTS = [*" \n\r\t\x0b\x1c\x85\xa0 ᠎  　.,!'sAé×1́Σ", "<|endoftext|>", "'ll", "  "]
FRAGMENTS += [" ab", " İ", " Ⱥ", " ẞ"]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request) -> WordEncoder:
    return WordEncoder(Vocabulary.load(request.param), max_remembered=50)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    words = Words.of(pa.array(texts, pa.string()))
    offsets, data = words.joined(encoder.encode_array(words.distinct))
    actual_ids = [
        data[start:end].view(encoder.id_type).tolist()
        for start, end in pairwise(offsets)
    ]
    assert actual_ids == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join), max_size=4)
)
@example(["A b", "c d"])
def test_distinct_words_are_independent_of_text_order(texts):
    forward, backward = (
        Words.of(pa.array(batch, pa.string())).distinct
        for batch in (texts, texts[::-1])
    )
    assert set(forward.to_pylist()) == set(backward.to_pylist())


def test_rejects_tokenizer_that_does_not_encode_words_independently(
    tokenizer_of, tmp_path
):
    tokenizer = tokenizer_of(BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixing.json")
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load(f"{tmp_path}/prefixing.json")


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer_of):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (9, "twice"), (9, "twice")]
    tokenizer = tokenizer_of(BYTE_TOKENIZER)
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["ids", "doc", "chunk", "id", "piece"], lit("clash"))
    )
    decoded = bpe.decode(
        bpe.encode(docs, BYTE_TOKENIZER, chunk_bytes=9_000), BYTE_TOKENIZER
    )
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "", "clash")
        for doc_id, text in rows
    ]
    assert rows_of(decoded, "doc_id", "ids", "text", "doc") == expected
    assert jobs.bpe_digests(bpe.encode(docs.limit(0), BYTE_TOKENIZER)).count() == 0


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer_of):
    sequences = [[], [127], [127, 102, 127], [50256, 99_999, 220], list(range(300))]
    encoded = spark.createDataFrame(
        [*enumerate(sequences), (5, None), (6, [None])], "n long, ids array<int>"
    )
    expected = [
        *(
            tokenizer_of(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
            for ids in sequences
        ),
        "",
        "",
    ]
    assert rows_of(bpe.decode(encoded, BYTE_TOKENIZER), "n", "text") == list(
        enumerate(expected)
    )


def test_sample_corpus_matches_reference_digests_and_reuses_shuffle(
    spark, corpus, corpus_sql, tokenizer_of
):
    tokenizer = tokenizer_of(BYTE_TOKENIZER)
    expected = []
    for doc in corpus_sql("FROM documents ORDER BY doc_id").to_pylist():
        ids = tokenizer.encode(doc["text"]).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result = jobs.bpe_round_trip(spark, corpus)
    assert rows_of(result) == expected
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_sample_corpus_round_trips_through_token_files(
    spark, corpus, corpus_sql, tokenizer_of
):
    tokenizer = tokenizer_of(WORD_TOKENIZER)
    docs = corpus_sql("FROM documents ORDER BY doc_id").to_pydict()
    ids = [np.array([*tokenizer.encode(text).ids, 2], "<u4") for text in docs["text"]]
    expected = list(
        zip(
            docs["doc_id"],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        )
    )
    assert rows_of(jobs.token_file_round_trip(spark, corpus)) == expected


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4"), (None, "<u2")]
)
def test_shards_are_flat_arrays_with_offsets(
    spark, tmp_path, tokenizer_of, end_id, id_type
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    tokenizer = tokenizer_of(WORD_TOKENIZER)
    docs = make_df(spark, rows[::-1], DOCS_SCHEMA).withColumn("id", lit("clash"))
    write_token_files(docs, str(tmp_path), WORD_TOKENIZER, end_id, shard_bytes=20_000)

    ids = [
        tokenizer.encode(text or "").ids + [end_id] * (end_id is not None)
        for _, text in rows
    ]
    expected = list(
        zip(accumulate(map(len, ids), initial=0), (doc_id for doc_id, _ in rows), ids)
    )
    assert (
        rows_of(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
        == expected
    )
    shard_names = (
        pq.read_table(tmp_path / "manifest").sort_by("shard")["name"].to_pylist()
    )
    flat_ids = np.concatenate(
        [np.fromfile(tmp_path / f"{name}.tokens", id_type) for name in shard_names]
    )
    assert len(shard_names) > 2 and flat_ids.tolist() == sum(ids, [])


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(make_df(spark, [], DOCS_SCHEMA), str(tmp_path), WORD_TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_df(spark, [], DOCS_SCHEMA), str(tmp_path), WORD_TOKENIZER, 2
        )


def test_decoding_does_not_explode_token_ids(spark, tokenizer_of, capsys):
    sequences = [list(range(50_000)) * 6, [220], list(range(1_000))]
    encoded = spark.createDataFrame(
        pa.table({"n": range(3), "ids": sequences})
    ).coalesce(1)
    decoded = bpe.decode(encoded, BYTE_TOKENIZER)
    tokenizer = tokenizer_of(BYTE_TOKENIZER)
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert rows_of(decoded, "n", "text") == list(enumerate(expected))
    decoded.explain()
    assert "Generate" not in capsys.readouterr().out


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_word_table_order_is_independent_of_input_order(monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(bpe.xxhash, "xxh3_64_intdigest", len)
    words = pa.array(
        [b"a", b"a\0", b"b", b" national", b" nationals", b" nationale", b"\xff"]
    )
    forward, backward = (
        batch.take(bpe._sort_words_by_bucket(batch, 2)[0])
        for batch in (words, words[::-1])
    )
    assert forward == backward
