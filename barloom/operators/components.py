"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from barloom.partitioning import LOOKUPS_PER_SALT, salted_join
from barloom.sources.folders import (
    checkpoint_to_shared_folder,
    checkpoint_and_reset_stats,
)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Root nodes are omitted from the result.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpoint_to_shared_folder(
        edges.filter(col("high") != col("low")).distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint_and_reset_stats(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def label_clusters(symbols: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each symbol a `cluster_id` (the cluster's minimum symbol) and a `cluster_size`."""
    roots = connected_components(edges).toDF("symbol", "cluster_id")
    sizes = roots.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    labelled = symbols.join(roots, "symbol", "left").withColumn(
        "cluster_id", coalesce("cluster_id", "symbol")
    )
    with_sizes = salted_join(
        labelled, sizes, ["cluster_id"], "symbol", "left", LOOKUPS_PER_SALT
    )
    return with_sizes.fillna(1, ["cluster_size"]).select(
        "symbol", "cluster_id", "cluster_size"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(
        edges, min_neighbours, ["low"], "high", "left", LOOKUPS_PER_SALT
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
