"""Compute the first principal component of each list's returns.

The correlation matrix grows quadratically with the list size. Its leading eigenvector can also be
derived from the members-by-dates matrix, and any block of that matrix can be reduced to as many rows
as there are dates without changing the result (tall-and-skinny QR), so no task has to load all of a
large list.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, size

from barloom.functions.series import dot
from barloom.partitioning import (
    HISTORIES_PER_TASK,
    assign_blocks,
    salted_join,
    repartition_by_keys,
)
from barloom.sources.folders import checkpoint_to_shared_folder


def leading_factor(
    vectors_df: DataFrame, block_size: int = HISTORIES_PER_TASK
) -> DataFrame:
    """Compute each member's `loading` and its list's `explained_share` from standardised `values`."""
    vectors_df = checkpoint_to_shared_folder(vectors_df)
    # Append a column of ones so that each list's size and column sums survive the QR reductions.
    rows = vectors_df.select(
        "list_name", "symbol", array_append("values", 1.0).alias("values")
    )
    while (shape := _max_matrix_shape(rows)).n_rows > (
        max_rows := max(block_size, 2 * shape.n_columns)
    ):
        blocks_df = repartition_by_keys(
            assign_blocks(rows, "list_name", "symbol", max_rows), "list_name", "block"
        )
        rows = checkpoint_to_shared_folder(
            blocks_df.groupBy("list_name", "block").applyInArrow(
                _reduce_block, rows.schema
            )
        )

    schema = "list_name string, factor array<double>, explained_share double"
    factors_df = (
        repartition_by_keys(rows, "list_name")
        .groupBy("list_name")
        .applyInArrow(_compute_factor_weights, schema)
    )
    loading = dot(col("values"), col("factor")).alias("loading")
    joined_df = salted_join(vectors_df, factors_df, ["list_name"], spread_by="symbol")
    return joined_df.select("list_name", "symbol", loading, "explained_share")


def _max_matrix_shape(rows: DataFrame) -> Row:
    list_sizes_df = rows.groupBy("list_name", size("values").alias("size")).count()
    return (
        list_sizes_df.agg(
            F.max("count").alias("n_rows"), F.max("size").alias("n_columns")
        )
        .fillna(0)
        .first()
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return np.nan_to_num(pc.list_flatten(rows["values"]).to_numpy()).reshape(
        len(rows), -1
    )


def _reduce_block(block: pa.Table) -> pa.Table:
    """Reduce a block to the R factor of its QR decomposition, which has the same Gram matrix.

    The output rows reuse input symbols as keys for the next round of block assignment.
    """
    block = block.sort_by("symbol")
    r_factor = np.linalg.qr(_to_matrix(block), mode="r")
    keys = block.select(["list_name", "symbol"])[: len(r_factor)]
    return keys.append_column("values", pa.array(list(r_factor)))


def _compute_factor_weights(rows: pa.Table) -> pa.Table:
    """Compute the per-date weights that project a member's vector to its loading.

    Returns no rows for a single-member list.
    """
    matrix = _to_matrix(rows.sort_by("symbol"))
    values, ones = matrix[:, :-1], matrix[:, -1]
    _, singular_values, right_vectors = np.linalg.svd(values, full_matrices=False)
    factor = right_vectors[0] / singular_values[0]
    n_members = round(ones @ ones)
    result = {
        "list_name": rows["list_name"][:1],
        "factor": [factor if ones @ values @ factor >= 0 else -factor],
        "explained_share": [singular_values[0] ** 2 / n_members],
    }
    return pa.table(result).filter([n_members >= 2])
