"""Correlations between the members of a group, computed tile by tile.

A self-join on the date would shuffle a row for every pair and date. Instead a group's members are
dealt into blocks, and each pair of blocks is one tile: a bounded task of a few matrix products.
A large group just has more tiles, and a tile emits only the pairs that the job can use.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from barloom.functions.pearson import pairwise_pearson
from barloom.partitioning import assign_blocks, salted_join, repartition_by_keys

BLOCK_SYMBOLS = 256

# Partners are ranked on this many decimals, so that rounding noise cannot reorder equals.
RANKING_DECIMALS = 9


class CorrelationTile(NamedTuple):
    """Correlations of the series in `rows` with those in `columns`, both in order of symbol."""

    rows: pa.Table
    columns: pa.Table
    n_shared: np.ndarray
    corr: np.ndarray
    is_self: np.ndarray


TileSelector = Callable[[CorrelationTile], np.ndarray]


def collect_series(
    rows: DataFrame, by: list[str], key: Column, **values: Column
) -> DataFrame:
    """One row per series, with its integer `keys` and each named value as parallel arrays."""
    points = struct(
        key.alias("keys"), *[value.alias(name) for name, value in values.items()]
    )
    present = when(coalesce(*values.values()).isNotNull(), points)
    collected = rows.groupBy(*by).agg(collect_list(present).alias("points"))
    return collected.select(
        *by, *[col("points")[name].alias(name) for name in ("keys", *values)]
    )


def assign_series_blocks(
    members: DataFrame, series: DataFrame, group: str, block_size: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Each member of a group with its symbol's series and the block that it is dealt into."""
    blocks = assign_blocks(members.select(group, "symbol"), group, "symbol", block_size)
    return salted_join(blocks, series, ["symbol"], spread_by=group, sized_by=members)


def compute_correlation_matrix(blocks: DataFrame, group: str) -> DataFrame:
    """The full matrix of each group: one row per ordered pair, each symbol with itself too."""
    return map_tiles(blocks, group, lambda tile: np.ones_like(tile.is_self))


def find_top_correlated(
    blocks: DataFrame, group: str, top: int, min_shared: int, lagged: bool = False
) -> DataFrame:
    """For each `symbol_a` its `top` partners by correlation, with their `rank`.

    With `lagged`, a symbol's `next_values` are set against the partners' `values`. Then it may be
    its own partner, and the sign does not count. The best overall are among the best of each
    tile, so passing on only those is exact.
    """

    def best_in_tile(tile: CorrelationTile) -> np.ndarray:
        allowed = (
            (tile.n_shared >= min_shared)
            & ~np.isnan(tile.corr)
            & (lagged | ~tile.is_self)
        )
        strength = np.round(
            np.abs(tile.corr) if lagged else tile.corr, RANKING_DECIMALS
        )
        order = np.argsort(np.where(allowed, -strength, np.inf), axis=1, kind="stable")
        picked = np.zeros_like(allowed)
        np.put_along_axis(picked, order[:, :top], True, axis=1)
        return picked & allowed

    strength = F.round(F.abs("corr") if lagged else col("corr"), RANKING_DECIMALS)
    ranking = Window.partitionBy(group, "symbol_a").orderBy(strength.desc(), "symbol_b")
    return (
        map_tiles(blocks, group, best_in_tile, lagged)
        .withColumn("rank", row_number().over(ranking))
        .filter(col("rank") <= top)
        .select(group, "symbol_a", "rank", "symbol_b", "n_shared", "corr")
    )


def find_spanning_edges(
    blocks: DataFrame, group: str, min_corr: float, min_shared: int
) -> DataFrame:
    """Enough of the strong pairs to connect the same symbols as all of them do.

    A tile passes on at most one link per row and column, even if all its symbols move as one.
    """

    def spanning_forest(tile: CorrelationTile) -> np.ndarray:
        linked = (tile.corr >= min_corr) & (tile.n_shared >= min_shared)
        picked = np.zeros_like(linked)
        cluster = np.arange(len(tile.columns))
        for row in np.flatnonzero(linked.any(axis=1)):
            partners = np.flatnonzero(linked[row])
            reached, first = np.unique(cluster[partners], return_index=True)
            picked[row, partners[first]] = True
            cluster[np.isin(cluster, reached)] = reached[0]
        return picked & ~tile.is_self

    return map_tiles(blocks, group, spanning_forest).select("symbol_a", "symbol_b")


def map_tiles(
    blocks: DataFrame, group: str, pick: TileSelector, lagged: bool = False
) -> DataFrame:
    """The ordered pairs that `pick` marks in each tile, with their `n_shared` and `corr`."""

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series = pa.Table.from_batches(batches).sort_by("symbol")
        for tile in _iter_tiles(series, lagged):
            row, column = np.nonzero(pick(tile))
            pairs = {
                group: pa.repeat(series[group][0], len(row)),
                "symbol_a": tile.rows["symbol"].take(row),
                "symbol_b": tile.columns["symbol"].take(column),
                "n_shared": tile.n_shared[row, column],
                "corr": pa.array(tile.corr[row, column], from_pandas=True),
            }
            yield from pa.table(pairs).to_batches()

    tiled = (
        blocks.withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_blocks")
    )
    group_type = blocks.schema[group].dataType.simpleString()
    schema = f"{group} {group_type}, symbol_a string, symbol_b string, n_shared bigint, corr double"
    tile_key = (group, "low", "high")
    return (
        repartition_by_keys(tiled, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(correlate, schema)
    )


def _iter_tiles(series: pa.Table, lagged: bool) -> Iterator[CorrelationTile]:
    """The tile of the lower block against the higher and its mirror image, or one block's own."""
    block = series["block"].to_numpy()
    low = series["low"][0].as_py()
    high = series["high"][0].as_py()
    values = _to_dense_matrix(series, "values")
    row_values = _to_dense_matrix(series, "next_values") if lagged else values

    if low == high:
        n_shared, corr = pairwise_pearson(row_values, values)
        is_self = np.eye(len(block), dtype=bool)
        if not lagged:
            corr = np.where(is_self, np.round(corr), (corr + corr.T) / 2)
        yield CorrelationTile(series, series, n_shared, corr, is_self)
        return

    a, b = block == low, block == high
    if not (a.any() and b.any()):
        return
    lower, higher = series.filter(a), series.filter(b)
    n_shared, corr = pairwise_pearson(row_values[a], values[b])
    yield CorrelationTile(lower, higher, n_shared, corr, np.zeros_like(corr, bool))
    n_shared, corr = (
        pairwise_pearson(row_values[b], values[a]) if lagged else (n_shared.T, corr.T)
    )
    yield CorrelationTile(higher, lower, n_shared, corr, np.zeros_like(corr, bool))


def _to_dense_matrix(series: pa.Table, column: str) -> np.ndarray:
    """The series as rows of a matrix over all their keys, with NaN in the holes."""
    keys = series["keys"].combine_chunks()
    calendar, place = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(series), max(len(calendar), 1)), np.nan)
    matrix[pc.list_parent_indices(keys).to_numpy(), place] = pc.list_flatten(
        series[column]
    ).to_numpy()
    return matrix
