"""Connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint_without_stats

NODE = "node"
ROOT = "root"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Each iteration hooks every node to its smallest neighbour,
    compresses paths in the resulting trees, and drops edges within a tree. The number of trees at
    least halves every two iterations. A high-degree node costs a map-side minimum and a skewed
    join that adaptive query execution can split.
    """
    edges = _normalise_edges(edges)
    forest = _compress_paths(_hook_to_min_neighbour(edges))
    while True:
        edges = _normalise_edges(
            with_root(with_root(edges, forest, "high"), forest, "low")
        )
        if edges.count() == 0:
            return forest
        forest = _compress_paths(forest.union(_hook_to_min_neighbour(edges)))


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str | None = None
) -> DataFrame:
    """Look up each node's root and store it in ``output_col``, which defaults to ``node_col``."""
    roots_df = forest.select(F.col(NODE).alias(node_col), F.col(ROOT).alias("_root"))
    joined_df = df.join(roots_df.hint("merge"), node_col, "left")
    return joined_df.withColumn(
        output_col or node_col, F.coalesce("_root", node_col)
    ).drop("_root")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented_df = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    return checkpoint_without_stats(oriented_df.filter(F.col("high") != F.col("low")))


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    return checkpoint_without_stats(
        edges.groupBy(F.col("high").alias(NODE)).agg(F.min("low").alias(ROOT))
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until convergence, halving every path on each iteration."""
    while True:
        grandparents_df = checkpoint_without_stats(
            with_root(forest, forest, ROOT, "above")
        )
        forest = grandparents_df.select(NODE, F.col("above").alias(ROOT))
        if grandparents_df.filter(F.col("above") != F.col(ROOT)).count() == 0:
            return forest
