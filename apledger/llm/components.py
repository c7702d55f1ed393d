"""Connected components of an undirected graph by alternating large-star and small-star.

Every step replaces the edges at a node by edges to the smallest neighbour, so
the graph turns into one star per component with its smallest node at the
centre. Minima are partial aggregates and the joins have one row per node on
one side, so a node with very many neighbours can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger.llm.storage import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns ``a`` and ``b``, whole numbers).

    ``component`` is the smallest node that can be reached. Loops, repeated
    edges and edges with a null end are ignored; no edges give no rows.
    """
    links = cut(_tidy(edges.select("a", "b")))
    mark = _mark(links)
    while mark[0]:
        links = cut(_small_star(_large_star(links)))
        before, mark = mark, _mark(links)
        if mark == before:
            break
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges that point from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(moved.union(least.select("a", F.col("m").alias("b"))))


def _mark(links: DataFrame) -> tuple:
    """Row count and checksum: equal marks mean that a step changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
