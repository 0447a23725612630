"""Connected components by hooking and pointer jumping (Shiloach and Vishkin, Journal of Algorithms 1982)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.joins import lookup_join
from fundloom.session import stored


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) rows that label each component by its smallest node, which itself is omitted.

    Each iteration hooks every node to its smallest neighbour, if smaller than itself, and contracts each tree to its
    root. Two iterations at least halve the number of nodes that still have an edge. No adjacency lists are collected.
    """
    # Contraction creates many duplicate edges, so each keeps a salt to spread a skewed node's edges across partitions.
    active_edges = _normalize_edges(
        edges.withColumn("lot", F.hash(src_col, dst_col)), src_col, dst_col
    )
    components = active_edges.selectExpr("high AS node", "low AS component").limit(0)
    while not active_edges.isEmpty():
        parents = active_edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("component")
        )
        roots = _compress_paths(stored(parents))
        components = stored(
            _replace_with_parents(
                components, "component", roots, spread_by="node"
            ).union(roots)
        )
        partly_contracted = stored(
            _replace_with_parents(active_edges, "high", roots, spread_by="lot")
        )
        active_edges = stored(
            _normalize_edges(
                _replace_with_parents(partly_contracted, "low", roots, spread_by="lot"),
                "high",
                "low",
            )
        )
    return components


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
        "lot",
    )
    return ordered.where(F.col("high") != F.col("low"))


def _replace_with_parents(
    df: DataFrame, column: str, parents: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = lookup_join(df, parents.toDF(column, "_target"), column, spread_by, "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node directly at the root of its tree. Each pointer-jumping step halves the tree depth."""
    while not lookup_join(
        parents, parents.select(F.col("node").alias("component")), "component", "node"
    ).isEmpty():
        parents = stored(
            _replace_with_parents(parents, "component", parents, spread_by="node")
        )
    return parents
