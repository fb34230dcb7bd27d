"""Tests for exact top-k inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.llm import jobs, jobs_sql
from barloom.llm.top_k import route_to_shards, top_k_join
from barloom.llm.vectors import l2_normalize_rows
from tests.support import assert_same_rows, rows_of


def make_vectors_df(spark, vectors: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )


def clustered(chance: np.random.Generator) -> np.ndarray:
    centres = l2_normalize_rows(chance.standard_normal((20, 16)))
    return np.rint(
        10_000
        * l2_normalize_rows(
            chance.choice(centres, 2_000) + 0.01 * chance.standard_normal((2_000, 16))
        )
    ).astype(int)


def tied(chance: np.random.Generator) -> np.ndarray:
    return chance.permutation(
        np.vstack([chance.integers(-2, 3, (900, 3)), np.ones((500, 3), int)])
    )


def uneven(chance: np.random.Generator) -> np.ndarray:
    return chance.integers(-99, 100, (1_500, 2)) * chance.choice([1, 30], (1_500, 1))


def test_sample_embedding_results_match_sql(spark, corpus, corpus_sql):
    assert_same_rows(
        jobs.top_inner_products(spark, corpus).toArrow(),
        corpus_sql(jobs_sql.TOP_INNER_PRODUCTS),
    )


@pytest.mark.parametrize("make", [clustered, tied, uneven])
def test_small_groups_and_shards_match_brute_force(spark, make):
    vectors = make(np.random.default_rng(5))
    expected = []
    for query_id in range(0, len(vectors), 5):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:5]
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = make_vectors_df(spark, vectors)
    result = top_k_join(
        df.filter("vec_id % 5 = 0"),
        df,
        4,
        exclude_own_id=True,
        queries_per_group=40,
        rows_per_shard=150,
    )
    assert rows_of(result) == expected


def test_clustered_data_is_replicated_to_few_groups(spark):
    df = make_vectors_df(spark, clustered(np.random.default_rng(5))).toDF(
        "id", "vector"
    )
    routed_queries, routed_vectors = route_to_shards(
        df.filter("id % 5 = 0"),
        df,
        5,
        max_pivots=64,
        queries_per_group=20,
        rows_per_shard=100,
    )
    assert (
        routed_vectors.count() < 0.4 * 20 * 2_000
        and routed_queries.count() < 0.4 * 20 * 400
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (None, [9.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumns(dict.fromkeys(["id", "vector", "score", "rank"], lit("clash")))
    assert rows_of(top_k_join(df.filter("vec_id <> 2"), df, 9)) == [
        *[(1, 1, 1, 5.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 3, 0.0)],
    ]
    assert (
        top_k_join(df.limit(0), df, 1).count()
        == top_k_join(df, df.limit(0), 1).count()
        == 0
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    df = make_vectors_df(spark, np.array([[2**30, 1], [2**30, 2], [2**30, 3]]))
    assert rows_of(top_k_join(df.filter("vec_id = 0"), df, 2)) == [
        (0, 1, 2, 2**60 + 3),
        (0, 2, 1, 2**60 + 2),
    ]
