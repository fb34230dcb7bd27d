"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An
extra dimension maps all vectors onto a sphere, where a larger inner product means a smaller
distance (Bachrach et al., 2014), so the triangle inequality applies.

1. Assign each query and data row to the Voronoi cell of its nearest pivot.
2. Use per-cell statistics to bound the distance from a pivot to its queries' nearest neighbours.
3. Order the cells by proximity and partition them into query groups and data shards. A large
   cell spans several partitions, so skew does not increase task size.
4. Replicate data rows only to the groups, and queries only to the shards, within those bounds.
5. Score each (group, shard) pair by matrix multiplication and merge the local top-k results.

The bounds only affect performance. When they prune nothing, as with uniformly distributed
high-dimensional vectors, every group is joined with every shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from barloom.llm.batches import vectors_to_matrix
from barloom.llm.vectors import is_finite_vector, l2_normalize_rows
from barloom.partitioning import get_task_count
from barloom.sources.folders import checkpoint_to_shared_folder
from barloom.sources.inputs import no_rows

# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-6
_SAMPLES_PER_PIVOT = 4
_ROWS_PER_STEP = 1024
_SCORES_PER_STEP = 2**21


@dataclass(frozen=True)
class Cells:
    """Row count and radius (maximum distance to the pivot) of each Voronoi cell."""

    counts: np.ndarray
    radii: np.ndarray
    rows_per_part: int

    @classmethod
    def of(cls, df: DataFrame, n_pivots: int, rows_per_part: int) -> "Cells":
        counts = np.zeros(n_pivots, np.int64)
        radii = np.full(n_pivots, -np.inf)
        for cell, count, radius in (
            df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            counts[cell], radii[cell] = count, radius
        return cls(counts, radii, rows_per_part)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    def part(self) -> Column:
        """Return a row's partition (group or shard) by hashing its id into its cell's offset range."""
        start, count = (
            lit(values)[col("cell")] for values in (self.starts, self.counts)
        )
        return floor((start + pmod(xxhash64("id"), count)) / self.rows_per_part)

    def parts_of(self, cell_mask: np.ndarray) -> pa.Array:
        """Return the partitions spanned by the selected cells in each row of a rows-by-cells mask."""
        ends = np.cumsum(self.counts)
        part_starts = np.arange(0, ends[-1], self.rows_per_part)
        first_cell = np.searchsorted(ends, part_starts, side="right")
        end_cell = np.searchsorted(self.starts, part_starts + self.rows_per_part)
        prefix_sums = np.pad(
            np.cumsum(cell_mask & (self.counts > 0), axis=1, dtype=np.int32),
            ((0, 0), (1, 0)),
        )
        part_mask = prefix_sums[:, end_cell] > prefix_sums[:, first_cell]
        return pa.ListArray.from_arrays(
            np.pad(np.cumsum(part_mask.sum(axis=1)), (1, 0)), np.nonzero(part_mask)[1]
        )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = False,
    max_pivots: int = 1024,
    queries_per_group: int = 8192,
    rows_per_shard: int = 32_768,
) -> DataFrame:
    """Return the `k` data rows with the highest inner product for each query.

    The result has `query_id`, a 1-based `rank`, the data row's id and `score`. Ties are broken by
    the smaller id. If there are fewer than `k` rows, all are returned. Integer vectors get exact
    integer scores, clamped to the 64-bit range. At most `max_pivots` pivots are selected from a
    sample; neither the pivots nor the group and shard sizes affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored.
    """
    queries, data = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    is_integer = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    schema = f"query_id long, id long, score {'long' if is_integer else 'double'}"
    n_candidates = k + exclude_own_id

    def search_shard(query_group: pa.Table, data_shard: pa.Table) -> pa.Table:
        return _local_top_k(query_group, data_shard, n_candidates, is_integer)

    if queries.isEmpty() or data.isEmpty():
        candidates = no_rows(data.sparkSession, schema)
    else:
        routed_dfs = route_to_shards(
            queries, data, n_candidates, max_pivots, queries_per_group, rows_per_shard
        )
        n_tasks = get_task_count(data)
        left, right = (
            df.repartition(n_tasks, "group", "shard").groupBy("group", "shard")
            for df in routed_dfs
        )
        candidates = left.cogroup(right).applyInArrow(search_shard, schema)
    if exclude_own_id:
        candidates = candidates.filter(col("query_id") != col("id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= k)


def route_to_shards(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int,
    queries_per_group: int,
    rows_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate the `id` and `vector` of both inputs to each (`group`, `shard`) pair that needs them."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + F.pow(x.cast("double"), 2)
    )
    n_rows, n_dims, max_squared_norm = data.agg(
        F.count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    n_dims = max(n_dims, queries.agg(F.max(size("vector"))).first()[0])

    def project_data(vectors: pa.Array) -> np.ndarray:
        scaled = vectors_to_matrix(vectors, n_dims).astype(np.float64) / (
            math.sqrt(max_squared_norm) or 1
        )
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def project_queries(vectors: pa.Array) -> np.ndarray:
        return l2_normalize_rows(vectors_to_matrix(vectors, n_dims + 1))

    n_pivots = min(max_pivots, math.isqrt(n_rows))
    sample = data.orderBy(xxhash64("id")).limit(_SAMPLES_PER_PIVOT * n_pivots)
    pivots = _order_pivots_by_proximity(
        _farthest_point_sample(project_data(sample.toArrow()["vector"]), n_pivots)
    )
    queries = _assign_cells(queries, pivots, project_queries)
    data = _assign_cells(data, pivots, project_data)
    n_cores = data.sparkSession.sparkContext.defaultParallelism
    query_cells = Cells.of(queries, len(pivots), queries_per_group)
    data_cells = Cells.of(
        data, len(pivots), min(rows_per_shard, math.ceil(n_rows / n_cores))
    )
    kth_bounds = _kth_distance_bounds(data, pivots, k)

    def find_shards(vectors: pa.Array) -> pa.Array:
        distances = _pivot_distances(project_queries(vectors), pivots)
        search_radius = (distances + kth_bounds).min(axis=1, keepdims=True)
        return data_cells.parts_of(
            distances - data_cells.radii <= search_radius + _TOLERANCE
        )

    def find_groups(vectors: pa.Array) -> pa.Array:
        search_radii = 2 * query_cells.radii + kth_bounds
        return query_cells.parts_of(
            _pivot_distances(project_data(vectors), pivots) <= search_radii + _TOLERANCE
        )

    shards, groups = (
        explode(_apply_in_batches(func, "array<long>"))
        for func in (find_shards, find_groups)
    )
    return (
        queries.select(
            query_cells.part().alias("group"), shards.alias("shard"), "id", "vector"
        ),
        data.select(
            groups.alias("group"), data_cells.part().alias("shard"), "id", "vector"
        ),
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
    )
    df = df.filter(col("id").isNotNull() & is_finite_vector(col("vector")))
    return checkpoint_to_shared_folder(
        df.groupBy("id").agg(F.max("vector").alias("vector"))
    )


def _apply_in_batches(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `vector` column in small batches to limit the size of intermediate matrices."""

    @arrow_udf(result_type)
    def apply_batched(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _ROWS_PER_STEP)
        return pa.concat_arrays(
            [func(vectors[start : start + _ROWS_PER_STEP]) for start in starts]
        )

    return apply_batched("vector")


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _farthest_point_sample(points: np.ndarray, n_samples: int) -> np.ndarray:
    """Repeatedly select the point farthest from those already selected, so every cluster is covered."""
    selected = [0]
    min_distances = np.full(len(points), np.inf)
    while len(selected) < n_samples:
        min_distances = np.minimum(
            min_distances, _pivot_distances(points, points[selected[-1:]])[:, 0]
        )
        selected.append(int(min_distances.argmax()))
    return points[selected]


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Deduplicate the pivots and order them by a greedy nearest-neighbour traversal."""
    pivots = np.unique(pivots, axis=0)
    distances = _pivot_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return pivots[order]


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, project: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pivot_distances(project(vectors), pivots)
        fields = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(fields, ["cell", "distance"])

    assigned = df.withColumn(
        "place", _apply_in_batches(find_nearest_pivot, "cell int, distance double")
    )
    return checkpoint_to_shared_folder(assigned.select("id", "vector", "place.*"))


def _kth_distance_bounds(data: DataFrame, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on the distance from each pivot to its k-th nearest data row.

    Each cell is hashed into `k` buckets, each represented by its row closest to the cell's pivot.
    """
    buckets = data.groupBy("cell", pmod(F.hash("id"), lit(k)))
    closest = buckets.agg(F.min("distance").alias("distance")).toArrow()
    if len(closest) < k:
        return np.full(len(pivots), 2.0)
    upper_bounds = (
        _pivot_distances(pivots, pivots)[:, closest["cell"].to_numpy()]
        + closest["distance"].to_numpy()
    )
    return np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]


def _local_top_k(
    queries: pa.Table, data: pa.Table, k: int, is_integer: bool
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": pa.int64() if is_integer else pa.float64(),
        }
    )
    if not len(queries) or not len(data):
        return schema.empty_table()
    data, k = data.sort_by("id"), min(k, len(data))
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    batches = []
    for offset, scores in _iter_score_blocks(
        vectors_to_matrix(queries["vector"]),
        vectors_to_matrix(data["vector"]),
        is_integer,
    ):
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        n_remaining = k - is_above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
        )
        batches.append(
            pa.record_batch(
                [query_ids[offset + rows], data_ids[columns], scores[rows, columns]],
                schema,
            )
        )
    return pa.Table.from_batches(batches)


def _iter_score_blocks(
    queries: np.ndarray, data: np.ndarray, is_integer: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and the inner products for each block of queries."""
    n_dims = min(queries.shape[1], data.shape[1])
    score_bound = n_dims * math.prod(
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (queries, data)
    )
    # float64 represents integers exactly up to 2**53. Beyond that, use Python ints to stay exact.
    dtype = object if is_integer and score_bound >= 2**53 else np.float64
    queries, data = queries[:, :n_dims].astype(dtype), data[:, :n_dims].astype(dtype)
    block_size = max(1, _SCORES_PER_STEP // len(data))
    for offset in range(0, len(queries), block_size):
        scores = queries[offset : offset + block_size] @ data.T
        if dtype is object:
            scores = scores.clip(-(2**63), 2**63 - 1)
        yield offset, scores.astype(np.int64) if is_integer else scores
