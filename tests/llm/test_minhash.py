"""Tests for MinHash near-duplicate detection. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from barloom.llm import jobs, jobs_sql, joins, tiles
from barloom.llm.batches import unpack_rows
from barloom.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from tests.llm.brute_force import label_connected_components
from tests.support import assert_same_rows, make_df, rows_of

DOCS_SCHEMA = "doc_id bigint, text string"


def make_text(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(n_words))


def test_sample_text_duplicates_match_sql(spark, corpus, corpus_sql):
    assert_same_rows(
        jobs.text_duplicates(spark, corpus).toArrow(),
        corpus_sql(jobs_sql.TEXT_DUPLICATES),
    )


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = str(rng.random())
        return " ".join(words)

    texts = [
        replace_random_words(make_text("a", 150), rng.choice([1, 1, 2, 4, 5]))
        for _ in range(150)
    ]
    # A shared prefix makes these texts collide in LSH buckets, but they are near duplicates only in pairs.
    texts += [
        f"{make_text('p', 60)} {make_text(f'own{n // 2}-', 12)} {make_text(f'end{n}-', 11)}"
        for n in range(120)
    ]
    rng.shuffle(texts)
    shingles = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    expected = label_connected_components(
        np.array(
            [[4 * len(a & b) >= 3 * len(a | b) for b in shingles] for a in shingles]
        )
    )

    actual = near_duplicates(
        make_df(spark, enumerate(texts), DOCS_SCHEMA), MinHashConfig(block_size=4)
    )
    assert rows_of(actual, "doc_id", "component_id") == list(enumerate(expected))


def test_handles_edge_case_rows(spark):
    long_text = make_text("long", 200_000)
    rows = [
        *[
            (1, None),
            (2, " \t\n"),
            (3, ""),
            (4, "Two Words"),
            (5, "two\vWORDS "),
            (6, "É"),
            (7, "é"),
            (8, "a\xa0b"),
        ],
        *[
            (10, make_text("w", 7)),
            (11, make_text("w", 8)),
            (12, make_text("w", 10)),
            (13, long_text),
            (14, long_text + " more"),
        ],
        *[
            (None, "two words"),
            (15, "repeated"),
            (15, "repeated"),
            (16, "a a a a a a a"),
        ],
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["id", "doc", "kept", "row"], lit("clash"))
    )
    assert rows_of(near_duplicates(docs)) == [
        *[
            (None, 1, None, True),
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
        ],
        *[
            (6, 1, 6, True),
            (7, 1, 7, True),
            (8, 1, 8, True),
            (10, 3, 10, True),
            (11, 4, 10, False),
            (12, 6, 12, True),
        ],
        *[
            (13, 199_996, 13, True),
            (14, 199_997, 13, False),
            (15, 1, 15, True),
            (15, 1, 15, True),
            (16, 1, 16, True),
        ],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for doc_id, in rows_of(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
        13,
        15,
        16,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [], DOCS_SCHEMA)).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(
    ("n_shared", "similarity"), [(0, 0), (100, 1 / 3), (600, 0.75)]
)
def test_jaccard_estimate_corrects_for_hash_collisions(bits, n_shared, similarity):
    config = MinHashConfig(shingle_words=1, bits=bits)
    texts = [
        f"{make_text(f'shared{n // 2}-', n_shared)} {make_text(f'own{n}-', 100)}".encode()
        for n in range(400)
    ]
    sketches = next(
        config.sketch([pa.record_batch({"id": range(len(texts)), "text": texts})])
    )
    signatures = unpack_rows(sketches["signature"], np.uint64)
    assert config.estimate(signatures[::2], signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.015
    )


def test_bucket_dominated_by_one_group_is_tiled_without_quadratic_growth(spark):
    group = when(col("id") >= 10, -1).otherwise(col("id")).alias("group")
    members = spark.range(5_000).select(
        col("id").alias("row"), lit(7).alias("bucket"), group
    )
    tile_sizes = [
        size
        for size, in rows_of(
            tiles.replicate_to_tiles(members, lit(1), 50).groupBy("tile").count(),
            "count",
        )
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 6_100
