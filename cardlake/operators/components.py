"""Connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with
path length, and the number of edges never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import skew_join
from cardlake.scratch import IterationState, checkpoint


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build ``(high, low)`` edges that connect all nodes with equal keys, one per node rather than per pair."""
    df = checkpoint(df.select(*keys, F.col(node_col).alias("high")).distinct())
    groups = df.groupBy(*keys).agg(
        F.min("high").alias("low"), F.count("*").alias("members")
    )
    edges = skew_join(df, groups.filter(F.col("members") > 1).drop("members"), keys)
    return edges.filter(F.col("high") != F.col("low")).select("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` must have the columns ``high`` and ``low``, with ``high`` greater than ``low``.
    """
    state = IterationState(edges.sparkSession)
    edges, changed_count = state.advance(edges.distinct(), F.count("*"))
    while changed_count:
        next_edges = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, changed_count = state.advance(next_edges, F.count_if("moved"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def with_component_root(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``root`` to ``nodes``: the smallest node in the component, or the node itself if it has no edges."""
    with_roots = skew_join(
        nodes,
        connected_components(edges).withColumnRenamed("node", node_col),
        node_col,
        "left",
    )
    return checkpoint(with_roots.withColumn("root", F.coalesce("root", node_col)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges.select("high", "low"), min_neighbours, "low", "left").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_relink = F.col("low") != F.col("lowest")
    return skew_join(edges, min_neighbours, "high", costly=True).select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | needs_relink).alias("moved"),
    )
