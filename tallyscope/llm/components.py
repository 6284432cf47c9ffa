"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in `links` (columns a, b, of type long), root being the smallest.

    Each round hangs the larger neighbours of a node on its smallest neighbour,
    then all smaller ones too, until only stars are left; the rounds grow with
    the logarithm of the longest chain.  Minima are aggregated before they are
    shuffled and joined back, so a node with very many links isn't gathered in
    one task.  Links from a node to itself and links with nulls are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links.select("a", "b")).checkpoint()
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _downward(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least))
