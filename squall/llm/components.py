"""Connected components of a graph held in a DataFrame.

Alternating star contraction: every node repeatedly links its neighbours to
the smallest node it knows.  A round costs two grouped minimums and two
joins, so no task ever holds a component or a node's neighbours, and the
number of rounds grows with the logarithm of the longest chain.  Each round
is checkpointed in the shared folder, which cuts the lineage and survives a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.sources.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``);
    the component is its smallest node.  Links of a node to itself, repeated
    links and links with a null end are ignored."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links.select("a", "b")).checkpoint()
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a > b")
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
    return larger.select(F.col("other").alias("a"), F.least("least", "a").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(smaller.union(least.select("a", F.col("least").alias("b"))))
