"""Degrees, degree bins and wedge totals of simple graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triadic.functions.binning import degree_bin, wedge_count


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(id, degree)`` of a simple graph: the number of incident edges.

    A partial aggregate counts each endpoint per task before the shuffle, so a
    hub vertex costs one row per task, not one row per edge.
    """
    return (
        edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))
        .groupBy(*by, "id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def bin_degrees(degree_table: DataFrame, tau: int = 1000, omega: float = 2) -> DataFrame:
    """Adds ``bin`` to an ``(id, degree)`` table."""
    return degree_table.withColumn("bin", degree_bin("degree", tau, omega))


def wedges_per_bin(edges: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """``(bin, n_vertices, n_wedges)`` for every bin that has vertices."""
    return bin_totals(degrees(edges, by), tau, omega, by)


def bin_totals(degree_table: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """``(bin, n_vertices, n_wedges)`` from an ``(id, degree)`` table."""
    return bin_degrees(degree_table, tau, omega).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum(wedge_count("degree")).alias("n_wedges"),
    )


def total_wedges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per graph: ``n_wedges``, the sum of ``d(d-1)/2``; 0 when empty."""
    deg = degrees(edges, by)
    return deg.groupBy(*by).agg(F.coalesce(F.sum(wedge_count("degree")), F.lit(0).cast("long")).alias("n_wedges"))


def degree_distribution(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(degree, n_vertices)`` for each degree value that occurs."""
    return degrees(edges, by).groupBy(*by, "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_degree_vertices(edges: DataFrame, n: int = 100, tau: int = 1000, omega: float = 2) -> DataFrame:
    """The ``n`` highest-degree vertices, ranked by degree descending then id.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: each task keeps
    its own top ``n`` and only those reach the final merge.
    """
    top = degrees(edges).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("id").asc())).cast("long"))
    return ranked.select(
        "rank", "id", "degree", degree_bin("degree", tau, omega).alias("bin"), wedge_count("degree").alias("wedges")
    )


def bin_degree_ranges(edges: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """Per bin: observed degree range, vertex count, wedges and share of all wedges."""
    binned = bin_degrees(degrees(edges, by), tau, omega)
    per_bin = binned.groupBy(*by, "bin").agg(
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum(wedge_count("degree")).alias("n_wedges"),
    )
    graph_total = F.sum("n_wedges").over(Window.partitionBy(*by))
    share = F.when(graph_total > 0, F.col("n_wedges").cast("double") / graph_total.cast("double"))
    return per_bin.withColumn("wedge_share", share)
