"""Tests for mixing data sources to target weights."""

import pytest
from pyspark.sql.functions import col, lit, when

from barloom.llm import jobs, joins
from barloom.llm.mixing import mix_sources, named_weights, add_copy_counts
from tests.support import make_df, rows_of

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, tmp_path
):
    # Weights in code point order: Z=3, a=1, b=2, é=3, null=1. Of the 1,500-word budget, Z is capped at 20
    # and é at 0. b then exceeds its cap of 700, which leaves 780 for the two sources with weight 1.
    sizes = {"Z": 10, "a": 340, "b": 350, "é": 0, None: 300}
    rows = [
        (n, source, "word\t" * size or None)
        for n, (source, size) in enumerate(sizes.items())
    ]
    make_df(spark, rows, DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    mixed = rows_of(
        jobs.source_mix(spark, str(tmp_path)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert [row[1:4] for row in mixed] == [
        (10, 10, 20),
        (340, 340, 390),
        (350, 350, 700),
        (0, 0, 0),
        (300, 300, 390),
    ]
    assert (
        all(sampled in (size, 2 * size) for _, size, _, _, sampled in mixed)
        and mixed[2][-1] == 700
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_sampling_rates_are_met_regardless_of_partitioning(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    source = (
        when(col("id") % 4 == 0, "rare")
        .when(col("id") % 4 == 1, "unwanted")
        .otherwise("hot")
    )
    docs = spark.range(40_000).select(
        col("id").alias("doc_id"), source.alias("source"), lit("a b").alias("text")
    )
    weights = named_weights({"rare": 5, "hot": 3})
    mixed = rows_of(mix_sources(docs, weights, max_repeats=4.0), "source", "doc_id")
    assert sum(source == "rare" for source, _ in mixed) == pytest.approx(
        25_000, rel=0.02
    )
    assert sum(source == "hot" for source, _ in mixed) == pytest.approx(
        15_000, rel=0.02
    )
    assert {source for source, _ in mixed} == {"rare", "hot"}
    assert mixed == rows_of(
        mix_sources(docs.repartition(7), weights, max_repeats=4.0), "source", "doc_id"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "a"),
        (1, "s", None),
        (2, "s", "b " * 300_000),
        (3, "s", "c"),
        (3, "s", "c"),
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["rate", "copies", "key", "doc", "size"], lit("clash"))
    )
    uniform_weights = named_weights({}, default=1)
    assert rows_of(mix_sources(docs, uniform_weights, budget_factor=9.0)) == rows_of(
        docs.union(docs)
    )
    with_counts = add_copy_counts(docs, uniform_weights, budget_factor=9.0)
    assert set(rows_of(with_counts, "source_size", "rate", "copies")) == {
        (1, 2, 2),
        (300_002, 2, 2),
    }
    assert mix_sources(docs.limit(0), **jobs.MIX_CONFIG).count() == 0
