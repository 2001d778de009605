"""Connected components of an edge list, using local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyray.llm.frames import Materializer


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to a ``root`` node that identifies its component.

    ``edges`` must be materialized and have no self-loops. Each iteration draws a new random ordering and
    merges every node into the minimum node within two hops. Stars and cliques take one iteration, and any
    graph takes O(log n). Neighbours are only ever aggregated, so node degree is not limited.
    """
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    for iteration in itertools.count():
        if edges.isEmpty():
            return roots
        arcs = edges.selectExpr("stack(2, a, b, b, a) as (node, other)")
        priorities = [
            F.expr(f"struct(xxhash64({iteration}, {col}) as draw, {col} as root)")
            for col in arcs.columns
        ]
        local_min = checkpoint(
            arcs.groupBy("other").agg(F.min(F.least(*priorities)).alias("first"))
        )
        merges = checkpoint(
            arcs.join(local_min, "other")
            .groupBy("node")
            .agg(F.min("first")["root"].alias("root"))
        )
        edges = checkpoint(contract_edges(edges, merges))
        roots = checkpoint(relabel(roots, "root", merges)) if iteration else merges


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    mapping = roots.select(
        F.col("node").alias(column), F.col("root").alias("new_label")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(*df.columns)
    )


def contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their roots, dropping self-loops and duplicates."""
    return distinct_pairs(relabel(relabel(edges, "a", roots), "b", roots), "a", "b")


def distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct unordered pairs of unequal values in two columns, normalized so that ``a < b``."""
    pairs = df.filter(F.col(left_col) != F.col(right_col))
    return pairs.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ).distinct()
