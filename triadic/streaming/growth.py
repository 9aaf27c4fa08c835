"""What new pairs add to a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_triangles(known: DataFrame, new: DataFrame) -> DataFrame:
    """``(a, b, c)``: triangles with at least one pair of ``new``, once each; the other pairs may be ``known``.

    Only neighbours of the ends of new pairs are looked at.  The third vertex
    is sought around the end with fewer neighbours, so a hub's neighbourhood is
    never expanded.  A triangle with several new pairs counts for the smallest.
    """
    ends = new.select(F.explode(F.array("src", "dst")).alias("x")).distinct()
    pairs = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    around = pairs.select(F.inline(F.array(
        F.struct(F.col("src").alias("x"), F.col("dst").alias("w"), "new"), F.struct(F.col("dst").alias("x"), F.col("src").alias("w"), "new"),
    ))).join(ends, "x", "left_semi")
    size = around.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    sized = new.join(size.toDF("src", "n_src"), "src").join(size.toDF("dst", "n_dst"), "dst")
    fewer = F.col("n_src") <= F.col("n_dst")
    started = sized.select("src", "dst", F.when(fewer, F.col("src")).otherwise(F.col("dst")).alias("x"),
                           F.when(fewer, F.col("dst")).otherwise(F.col("src")).alias("y"))
    found = started.join(around.withColumnRenamed("new", "new_x"), "x").join(around.select(F.col("x").alias("y"), "w", F.col("new").alias("new_y")), ["y", "w"])

    def earlier(end: str) -> F.Column:
        """Whether the pair of ``end`` and the third vertex is new as well and comes first."""
        pair = F.struct(F.least(end, "w").alias("src"), F.greatest(end, "w").alias("dst"))
        return F.col(f"new_{end}") & (pair < F.struct("src", "dst"))

    return found.where(~earlier("x") & ~earlier("y")).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("c"))


def grown_vertices(known: DataFrame, new: DataFrame) -> DataFrame:
    """``(id, degree, triangles)``: what the pairs of ``new`` add to each vertex they touch."""
    def counted(rows: DataFrame, ends: list[str], degree: int) -> DataFrame:
        return rows.select(F.explode(F.array(*ends)).alias("id"), F.lit(degree).alias("degree"), F.lit(1 - degree).alias("triangles"))

    both = counted(new, ["src", "dst"], 1).unionByName(counted(closed_triangles(known, new), ["a", "b", "c"], 0))
    return both.groupBy("id").agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
