from itertools import count

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import desc, spark_partition_id

from barloom.operators.membership import build_member_sets, build_membership_intervals
from barloom.operators.quality import find_revisions
from barloom.partitioning import (
    fan_out_join,
    assign_blocks,
    with_row_number,
    salted_join,
)
from barloom.plans.bars_sql import BAR_REVISION_LOG
from barloom.plans.market import MarketData
from barloom.plans.universe_sql import MEMBERSHIP_INTERVALS
from barloom.sources.payloads import usable
from tests.support import assert_matches_sql, make_df, rows_of

SKEWED_ROWS = [("hot", n * n) for n in range(300)] + [
    ("cold", 1),
    ("cold", 2),
    ("alone", 3),
]


@pytest.fixture
def skewed(spark):
    return make_df(spark, SKEWED_ROWS, "key string, id bigint")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4)],
        "key string, value int",
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], "id", how, rows_per_task=10)
    assert rows_of(salted_df) == rows_of(skewed.join(lookup_df, "key", how))


def test_fan_out_join_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = fan_out_join(
        skewed, make_df(spark, [("hot", 1)], "key string, value int"), ["key"], "id"
    )
    partition_sizes = [
        n_rows for _, n_rows in rows_of(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 300
    assert max(partition_sizes) < 150


def test_fan_out_join_preserves_rows_when_default_parallelism_changes(
    spark, skewed, monkeypatch
):
    parallelism_values = count(5)
    monkeypatch.setattr(
        SparkContext,
        "defaultParallelism",
        property(lambda context: next(parallelism_values)),
    )
    lookup_df = make_df(spark, [("hot", 1)], "key string, value int")
    assert fan_out_join(skewed, lookup_df, ["key"], "id").count() == 300


def test_assign_blocks_approximates_target_size(skewed):
    block_sizes = rows_of(
        assign_blocks(skewed, "key", "id", 50)
        .groupBy("key", "n_blocks", "block")
        .count()
    )
    hot_key_blocks = [("hot", 6, block) for block in range(6)]
    assert [row[:3] for row in block_sizes] == [
        ("alone", 1, 0),
        ("cold", 1, 0),
        *hot_key_blocks,
    ]
    assert max(row[3] for row in block_sizes) < 75


def test_hot_key_row_numbers_are_contiguous_across_ranges(skewed):
    numbered_df = with_row_number(
        skewed, ["key"], [desc("id")], "n", previous=["id"], rows_per_task=10
    )
    hot_key_rows = [
        ("hot", 300 - n, n * n, (n + 1) ** 2 if n < 299 else None)
        for n in reversed(range(300))
    ]
    other_rows = [("alone", 1, 3, None), ("cold", 1, 2, None), ("cold", 2, 1, 2)]
    assert (
        rows_of(numbered_df, "key", "n", "id", "previous.id")
        == other_rows + hot_key_rows
    )


def test_revisions_match_reference_sql_when_hot_key_is_split(spark, market):
    revisions_df = find_revisions(
        MarketData(spark, market).deliveries(), versions_per_task=2
    )
    assert_matches_sql(revisions_df.toArrow(), market, BAR_REVISION_LOG)


def test_membership_intervals_match_reference_sql_when_hot_key_is_split(spark, market):
    intervals_df = build_membership_intervals(
        build_member_sets(usable(MarketData(spark, market).answers())),
        answers_per_task=2,
    )
    assert_matches_sql(intervals_df.toArrow(), market, MEMBERSHIP_INTERVALS)
