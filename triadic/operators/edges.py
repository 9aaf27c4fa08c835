"""Edge cleaning and set operations on edge tables.

An edge table has two long endpoint columns, ``src`` and ``dst`` by default,
plus optional key columns ``by`` that separate independent graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def simplify(edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()) -> DataFrame:
    """Simple undirected graph: one ``(least, greatest)`` row per unordered pair.

    Rows with a null endpoint and self-loops are dropped; direction, repeats and
    every other column are forgotten.  The distinct runs as a partial (map-side)
    aggregate, so a pair repeated millions of times is collapsed before the
    shuffle, and the output is hash-partitioned by ``(by, src, dst)``, which
    later edge lookups on the same key reuse.
    """
    s, d = F.col(src), F.col(dst)
    return (
        edges.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(*by, F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"))
        .distinct()
    )


def reciprocal_edges(edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()) -> DataFrame:
    """Distinct directed edges whose reverse also occurs; each self-loop once.

    Written as one aggregation on the unordered pair that records which
    directions were seen, instead of intersecting the table with its reverse
    (which would need two shuffles and a join).
    """
    s, d = F.col(src), F.col(dst)
    pairs = (
        edges.where(s.isNotNull() & d.isNotNull())
        .select(*by, F.least(s, d).alias("lo"), F.greatest(s, d).alias("hi"), (s < d).alias("fwd"), (s > d).alias("bwd"))
        .groupBy(*by, "lo", "hi")
        .agg(F.bool_or("fwd").alias("fwd"), F.bool_or("bwd").alias("bwd"))
        .where((F.col("lo") == F.col("hi")) | (F.col("fwd") & F.col("bwd")))
    )
    forward = F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    backward = F.struct(F.col("hi").alias("src"), F.col("lo").alias("dst"))
    both = F.when(F.col("lo") == F.col("hi"), F.array(forward)).otherwise(F.array(forward, backward))
    return pairs.select(*by, F.inline(both))


def drop_reciprocal_edges(edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()) -> DataFrame:
    """Remove every copy of the ``src > dst`` direction of each reciprocal pair.

    All other rows keep their direction and multiplicity: ``src < dst`` rows,
    self-loops, repeats, rows whose reverse never occurs and rows with a null
    end.  Id 0 is an ordinary id.  Only the backward rows are checked, with an
    anti-join against the distinct forward pairs.
    """
    s, d = F.col(src), F.col(dst)
    cols = [*by, F.col(src).alias("src"), F.col(dst).alias("dst")]
    backward = edges.where(s > d).select(*cols)
    others = edges.where(~(s > d) | s.isNull() | d.isNull()).select(*cols)
    forward_pairs = edges.where(s < d).select(*by, s.alias("lo"), d.alias("hi")).distinct()
    kept_backward = backward.join(
        forward_pairs,
        [*(backward[k] == forward_pairs[k] for k in by), backward["src"] == forward_pairs["hi"], backward["dst"] == forward_pairs["lo"]],
        "left_anti",
    )
    return others.unionByName(kept_backward)


def symmetrize(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both directions of every edge of a simple graph, in one pass over it."""
    return edges.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
            )
        ),
    )


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct endpoints of a simple graph, as column ``id``."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("id")).distinct()
