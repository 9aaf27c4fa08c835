"""Connected components of undirected graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triadic.session import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Links every ``b`` that ``keep`` selects to the smallest id around its ``a``.

    The smallest ids come from a partial aggregation and meet the links in a
    plain join, so the neighbours of a hub are never gathered.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node still has two smaller neighbours, or smaller and larger ones."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))))
    known = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return not known.where("smaller > 1 OR (smaller = 1 AND larger = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` (``a, b``); the component is its smallest node.

    Alternates two steps until every component is a star around its smallest
    node: every node links its larger neighbours, then its smaller ones, to the
    smallest id it knows.  Each round is written to the shared folder, and the
    number of rounds grows with the logarithm of the graph's diameter.  Links
    that form stars from the start need no round.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while _unfinished(current):
        large = _to_smallest(_both_ways(current), "b > a").where("a <> b").distinct()
        # Here a > b holds throughout, so each node sees its smaller neighbours.
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        current = stored(small.where("a <> b").distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def components_of_graphs(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by, node, component)`` for every node of many undirected graphs (``by, a, b``); the component is one of its nodes.

    In every round each node merges into the first node, in a random order,
    among itself and its neighbours.  Edges inside merged nodes vanish, so the
    tables shrink from round to round, and a long path takes a number of rounds
    that grows with the logarithm of its length.  At the end nodes follow their
    merges back to the last one.
    """
    current, merges = edges.where("a <> b"), []
    while not current.isEmpty():
        def placed(node: str, turn: int = len(merges)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))

        both = current.select(*by, F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        first = both.groupBy(*by, "a").agg(F.min(placed("b")).alias("first"))
        merged = stored(first.select(*by, F.col("a").alias("node"), F.least(placed("a"), "first")["node"].alias("component")), "merges")
        merges.append(merged)
        for end in ("a", "b"):
            current = current.join(merged.withColumnRenamed("node", end), [*by, end]).drop(end).withColumnRenamed("component", end)
        current = stored(current.where("a <> b").select(*by, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not merges:
        return edges.select(*by, F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = merges.pop()
    while merges:
        last = found.select(*by, F.col("node").alias("component"), F.col("component").alias("last"))
        found = merges.pop().join(last, [*by, "component"], "left").select(*by, "node", F.coalesce("last", "component").alias("component"))
    return stored(found, "components")
