"""Connected components of an edge list, as a few rounds of joins.

Each round is a large-star step followed by a small-star step: every node's
neighbours are re-linked to the smallest node they know. Long chains shrink
by a constant factor per round, so a path of n nodes needs about log(n)
rounds. Minima are aggregated before they are joined back, so a node with
very many neighbours never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.session import cut_lineage, stored


def _smallest(pairs: DataFrame) -> DataFrame:
    """Per ``a``, the smallest of itself and its neighbours ``b``.

    It is stored, so that Spark knows its size before the join that follows,
    and needn't bring all edges of a hub together in one task.
    """
    return stored(pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _smallest(down)
    linked = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(low.select("a", F.col("m").alias("b")))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set: its size and the sum of its rows' hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    Edges with a NULL end are ignored. A node whose only edge leads to itself
    is its own component. The loop ends when a round changes nothing.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    loops = given.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = cut_lineage(given.where("a <> b").distinct())
    before = None
    while before != (now := _state(links)) and now[0]:
        before = now
        links = cut_lineage(_small_star(_large_star(links)).where("a <> b").distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("component").alias("node"), "component")
    return loops.unionByName(roots).unionByName(stars).groupBy("node").agg(F.min("component").alias("component"))
