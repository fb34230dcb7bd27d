"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from barloom.llm import jobs, jobs_sql
from barloom.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from barloom.llm.vectors import l2_normalize_rows
from tests.llm.brute_force import label_connected_components
from tests.support import assert_same_rows, rows_of


def test_sample_embedding_duplicates_match_sql(spark, corpus, corpus_sql):
    assert_same_rows(
        jobs.embedding_duplicates(spark, corpus).toArrow(),
        corpus_sql(jobs_sql.EMBEDDING_DUPLICATES),
    )


def test_dense_cluster_outliers_and_borderline_pairs_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)

    def add_noise(centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        return centres + radii[:, None] * l2_normalize_rows(
            rng.standard_normal((len(radii), 32))
        )

    centres = l2_normalize_rows(rng.standard_normal((300, 32)))
    dense_cluster = add_noise(
        centres[0], np.append(np.full(900, 0.08), rng.uniform(0.15, 0.45, 60))
    )
    vectors = rng.permutation(
        np.vstack(
            [dense_cluster, centres, add_noise(centres, rng.uniform(0.35, 0.45, 300))]
        )
    )
    labels = (rng.random(len(vectors)) < 0.05).astype(int)
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    adjacency = (l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected = list(
        zip(
            range(len(vectors)),
            adjacency.sum(axis=1) - 1,
            label_connected_components(adjacency),
        )
    )
    embeddings = jobs.read_table(spark, str(tmp_path), "embeddings")
    actual = find_near_duplicate_vectors(
        embeddings, within="label", risk=1e-7, block_size=32
    )
    assert rows_of(actual, "vec_id", "n_links", "component_id") == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [(n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1e300, 0.0], "a"),
        (21, [1e-300, 0.0], "a"),
        (21, [1e-300, 0.0], "a"),
        (22, [1.0, 0.0, 0.0], "a"),
    ]
    rows += [
        (23, [1.0, 0.0], "b"),
        (24, [1.0, 0.0], None),
        (25, [1.0, 0.0], None),
        (None, [1.0, 0.0], "a"),
    ]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    embeddings = embeddings.withColumns(
        dict.fromkeys(["id", "scope", "vector", "kept"], lit("clash"))
    )

    singletons = [(n, 0, n, True) for n in (None, *range(12), 22, 23, 24, 25)]
    cluster = [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert (
        rows_of(find_near_duplicate_vectors(embeddings, within="label"))
        == singletons[:13] + cluster + singletons[13:]
    )
    assert find_near_duplicate_vectors(embeddings.limit(0)).count() == 0


def test_false_negative_rate_stays_bounded_as_table_grows():
    for n_vectors in (1, 10**5, 10**10):
        planes = Hyperplanes.for_size(n_vectors, threshold=0.93, risk=1e-4, seed=0)
        assert (1 - planes.agreement**planes.n_bits) ** planes.n_tables < 1e-4
        assert n_vectors / 2**planes.n_bits <= 32
