"""How a graph's clustering profile develops from day to day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triadic.functions.binning import degree_bin, wedge_count
from triadic.operators.exact import triangles

# Local coefficients are summed as decimals, in units of 2**-70: a vertex that
# leaves its bin then takes away exactly what it had brought.
UNITS = 2**70


def vertex_history(edge_days: DataFrame) -> DataFrame:
    """``(id, day, degree, triangles)``: every vertex on each day on which either count has changed.

    ``edge_days`` holds each simple edge once with the ``day`` it appeared.  A
    triangle exists from the day of its latest edge on.
    """
    added = edge_days.select(F.explode(F.array("src", "dst")).alias("id"), "day", F.lit(1).alias("degree"), F.lit(0).alias("triangles"))
    closed = triangles(edge_days, value_col="day").select(
        F.explode(F.array("a", "b", "c")).alias("id"), F.greatest("v_ab", "v_ac", "v_bc").alias("day"),
        F.lit(0).alias("degree"), F.lit(1).alias("triangles"))
    per_day = added.unionByName(closed).groupBy("id", "day").agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
    so_far = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("id", "day", F.sum("degree").over(so_far).alias("degree"), F.sum("triangles").over(so_far).alias("triangles"))


def profile_history(edge_days: DataFrame, tau: int = 1000, omega: float = 2) -> DataFrame:
    """``(day, bin, n_vertices, coeff, triangle_corners, weighted_coeff)`` for every day with new edges and every bin with vertices.

    Each day's rows are the ``exact_clustering_profile`` of all edges up to that
    day.  The graph is not counted anew per day: when a vertex changes, its
    former share leaves one bin and its new share enters one, and these changes
    are summed up per bin.  The work grows with the changes, not with the days.
    """
    history, own = vertex_history(edge_days), Window.partitionBy("id").orderBy("day")
    units = F.col("triangles").cast("decimal(16, 0)") * F.lit(Decimal(UNITS))
    share = F.struct(
        degree_bin("degree", tau, omega).alias("bin"), F.lit(1).alias("n"), (F.col("degree") >= 2).cast("long").alias("n_coeff"),
        F.when(F.col("degree") >= 2, units / wedge_count("degree").cast("decimal(19, 0)")).otherwise(F.lit(0)).alias("coeff"),
        F.col("triangles").alias("corners"), wedge_count("degree").alias("wedges"))
    moves = history.select("day", share.alias("now"), F.lag(share).over(own).alias("before")).select(
        "day", F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("share")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("share")))))
    sums = ["n", "n_coeff", "coeff", "corners", "wedges"]
    changes = moves.where("share IS NOT NULL").groupBy("share.bin", "day").agg(*[F.sum(F.col("sign") * F.col(f"share.{c}")).alias(c) for c in sums])

    # From here on, tables have at most one row per day and bin.
    by_bin = Window.partitionBy("bin").orderBy("day")
    until = F.lead("day").over(by_bin)
    states = changes.select("bin", "day", until.alias("until"), *[F.sum(c).over(by_bin.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums])
    days = F.array(*[F.lit(r["day"]) for r in edge_days.select("day").distinct().orderBy("day").collect()]).cast("array<date>")
    lasting = F.filter(days, lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return states.where("n > 0").select(
        F.explode(lasting).alias("day"), "bin", F.col("n").alias("n_vertices"),
        F.when(F.col("n_coeff") > 0, F.col("coeff").cast("double") / F.lit(float(UNITS)) / F.col("n_coeff")).alias("coeff"),
        F.col("corners").alias("triangle_corners"),
        F.when(F.col("wedges") > 0, F.col("corners").cast("double") / F.col("wedges")).alias("weighted_coeff"))
