"""Exact triangle counts and clustering coefficients.

Triangles are listed with the degree-ordering method: each edge is oriented
from the endpoint of lower ``(degree, id)`` rank to the higher one.  A
triangle ``a < b < c`` (by rank) is then found exactly once, from its lowest
vertex ``a``, as a pair of ``a``'s out-neighbours ``b, c`` whose edge ``b -> c``
exists.  A vertex of degree ``d`` has out-degree at most ``min(d, 2E/d)``, so
every group of the self-join holds at most ``sqrt(2E)`` rows: a hub, however
large, never has its neighbourhood squared, and the total work is
``O(E^1.5)``.

Spark judges a table by its compressed files, and would send millions of edges
through the driver to all tasks when those are small.  So these joins ask for a
merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triadic.functions.binning import degree_bin, wedge_count
from triadic.operators.degree import degrees


def oriented_edges(edges: DataFrame, degree_table: DataFrame | None = None, by: Sequence[str] = (),
                   value_col: str | None = None) -> DataFrame:
    """``(lo, hi, lo_degree, hi_degree)``: each simple edge pointing up the ``(degree, id)`` order.

    With ``value_col``, a column of ``edges``, each row also has it as ``value``.
    """
    deg = degree_table if degree_table is not None else degrees(edges, by)
    s_deg = deg.select(*by, F.col("id").alias("src"), F.col("degree").alias("src_degree"))
    d_deg = deg.select(*by, F.col("id").alias("dst"), F.col("degree").alias("dst_degree"))
    carried = [] if value_col is None else [F.col(value_col).alias("value")]
    t = edges.select(*by, "src", "dst", *carried).join(s_deg.hint("merge"), [*by, "src"]).join(
        d_deg.hint("merge"), [*by, "dst"])
    up = (F.col("src_degree") < F.col("dst_degree")) | (
        (F.col("src_degree") == F.col("dst_degree")) & (F.col("src") < F.col("dst"))
    )
    return t.select(
        *by,
        F.when(up, F.col("src")).otherwise(F.col("dst")).alias("lo"),
        F.when(up, F.col("dst")).otherwise(F.col("src")).alias("hi"),
        F.when(up, F.col("src_degree")).otherwise(F.col("dst_degree")).alias("lo_degree"),
        F.when(up, F.col("dst_degree")).otherwise(F.col("src_degree")).alias("hi_degree"),
        *(["value"] if carried else []),
    )


def triangles(edges: DataFrame, degree_table: DataFrame | None = None, by: Sequence[str] = (),
              value_col: str | None = None) -> DataFrame:
    """Every triangle of a simple graph once, as ``(a, b, c)`` in rank order.

    With ``value_col``, a column of ``edges``, each triangle also has its three
    edges' values as ``v_ab``, ``v_ac`` and ``v_bc``.
    """
    up = oriented_edges(edges, degree_table, by, value_col)
    if value_col is None:
        return _triangles_of_lists(up, by)
    first = up.select(*by, F.col("lo").alias("a"), F.col("hi").alias("b"), F.col("hi_degree").alias("b_degree"), F.col("value").alias("v_ab"))
    second = up.select(*by, F.col("lo").alias("a"), F.col("hi").alias("c"), F.col("hi_degree").alias("c_degree"), F.col("value").alias("v_ac"))
    wedges = first.join(second.hint("merge"), [*by, "a"]).where(
        (F.col("b_degree") < F.col("c_degree"))
        | ((F.col("b_degree") == F.col("c_degree")) & (F.col("b") < F.col("c")))
    )
    closing = up.select(*by, F.col("lo").alias("b"), F.col("hi").alias("c"), F.col("value").alias("v_bc")).hint("merge")
    return wedges.join(closing, [*by, "b", "c"]).select(*by, "a", "b", "c", "v_ab", "v_ac", "v_bc")


def _triangles_of_lists(up: DataFrame, by: Sequence[str]) -> DataFrame:
    """The triangles ``(a, b, c)`` of oriented edges.

    Each ``a`` sends every out-neighbour ``b`` the list of those that rank above
    ``b``, and ``b`` keeps what it shares with its own list.  So a pair of
    neighbours costs one number in a shuffled list, not a row.
    """
    lists = up.select(*by, "lo", F.struct("hi_degree", "hi").alias("end")).repartition(*by, "lo").groupBy(*by, "lo").agg(
        F.sort_array(F.collect_list("end"))["hi"].alias("higher"))
    offered = lists.select(*by, F.col("lo").alias("a"), "higher", F.posexplode("higher").alias("pos", "b")).where(
        F.col("pos") + 1 < F.size("higher")).select(*by, "a", "b", F.slice("higher", F.col("pos") + 2, F.size("higher")).alias("offered"))
    own = lists.select(*by, F.col("lo").alias("b"), "higher").hint("merge")
    return offered.join(own, [*by, "b"]).select(*by, "a", "b", F.explode(F.array_intersect("offered", "higher")).alias("c"))


def vertex_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(id, triangles)`` for every vertex of a simple graph, zeros included."""
    return local_clustering(edges, by).select(*by, "id", "triangles")


def edge_triangle_support(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(src, dst, support)``: the triangles through each edge of a simple graph, zeros included."""
    def side(x: str, y: str) -> Column:
        return F.struct(F.least(x, y).alias("src"), F.greatest(x, y).alias("dst"))

    sides = triangles(edges, None, by).select(*by, F.inline(F.array(side("a", "b"), side("a", "c"), side("b", "c"))))
    counted = sides.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("support"))
    return edges.select(*by, "src", "dst").join(counted, [*by, "src", "dst"], "left").select(
        *by, "src", "dst", F.coalesce("support", F.lit(0).cast("long")).alias("support"))


def _corner_counts(tri: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        tri.select(*by, F.explode(F.array("a", "b", "c")).alias("id"))
        .groupBy(*by, "id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def local_clustering(edges: DataFrame, by: Sequence[str] = (), degree_table: DataFrame | None = None) -> DataFrame:
    """``(id, degree, triangles, coeff)`` with ``coeff = triangles / (d(d-1)/2)``, null below degree 2."""
    deg = degree_table if degree_table is not None else degrees(edges, by)
    corners = _corner_counts(triangles(edges, deg, by), by)
    t = deg.join(corners.hint("merge"), [*by, "id"], "left").withColumn("triangles", F.coalesce("triangles", F.lit(0).cast("long")))
    return t.select(*by, "id", "degree", "triangles", _local_coefficient().alias("coeff"))


def _local_coefficient() -> Column:
    return F.when(F.col("degree") >= 2, F.col("triangles").cast("double") / wedge_count("degree").cast("double"))


def clustering_ranks(local: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """How unusual each vertex's clustering is among vertices of like degree.

    ``local`` is the result of ``local_clustering``; vertices below degree 2
    have no clustering and are left out.  Adds to ``(id, degree, coeff)`` the
    degree bin, its mean ``bin_coeff``, and the shares of the bin's vertices
    with a lower and with a higher coefficient.

    Vertices are first counted per bin and coefficient, and only these counts
    are ordered, so a bin that holds most vertices is never sorted in one task.
    """
    scored = local.where(F.col("degree") >= 2).select(*by, "id", "degree", degree_bin("degree", tau, omega).alias("bin"), "coeff")
    levels = scored.groupBy(*by, "bin", "coeff").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*by, "bin")
    lower = whole.orderBy("coeff").rowsBetween(Window.unboundedPreceding, -1)
    total, below = F.sum("n").over(whole), F.coalesce(F.sum("n").over(lower), F.lit(0))
    shares = levels.select(
        *by, "bin", "coeff",
        (F.sum(F.col("coeff") * F.col("n")).over(whole) / total).alias("bin_coeff"),
        (below / total).alias("share_below"),
        ((total - below - F.col("n")) / total).alias("share_above"),
    )
    return scored.join(shares, [*by, "bin", "coeff"]).select(
        *by, "id", "degree", "bin", "coeff", "bin_coeff", "share_below", "share_above")


def exact_clustering_profile(edges: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = (),
                             degree_table: DataFrame | None = None) -> DataFrame:
    """Per degree bin: ``n_vertices``, mean local ``coeff``, ``triangle_corners`` and ``weighted_coeff``.

    ``coeff`` averages vertices equally (null when no vertex has degree >= 2);
    ``weighted_coeff`` is the bin's closed wedges over its wedges, the quantity
    the wedge-sampling estimate measures.  ``triangle_corners`` counts a
    triangle once per corner in the bin, so summing it over bins gives 3T.
    """
    return profile_of(local_clustering(edges, by, degree_table), tau, omega, by)


def profile_of(vertex_counts: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """The clustering profile of vertices with known ``degree`` and ``triangles``, see ``exact_clustering_profile``."""
    per_bin = vertex_counts.groupBy(*by, degree_bin("degree", tau, omega).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.avg(_local_coefficient()).alias("coeff"),
        F.sum("triangles").alias("triangle_corners"),
        F.sum(wedge_count("degree")).alias("n_wedges"),
    )
    weighted = F.when(F.col("n_wedges") > 0, F.col("triangle_corners").cast("double") / F.col("n_wedges").cast("double"))
    return per_bin.select(*by, "bin", "n_vertices", "coeff", "triangle_corners", weighted.alias("weighted_coeff"))


def graph_totals(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per graph: vertices, edges, max degree, wedges ``W``, triangles ``T`` and ``3T/W``.

    With ``by=()`` the result is exactly one row, also for an empty graph.
    """
    deg = degrees(edges, by)
    size = _sizes(deg, by)
    tri = triangles(edges, deg, by).groupBy(*by).agg(F.count(F.lit(1)).alias("triangles"))
    # Stack the two aggregates and fold them per graph: no join is needed, and
    # a graph without triangles (or without edges) still gets its zeros.
    zero = F.lit(0).cast("long")
    measures = ["n_vertices", "n_edges", "max_degree", "n_wedges", "triangles"]
    stacked = size.withColumn("triangles", zero).unionByName(
        tri.select(*by, *[zero.alias(m) for m in measures[:-1]], "triangles")
    )
    out = stacked.groupBy(*by).agg(*[F.coalesce(F.max(m), zero).alias(m) for m in measures])
    coeff = F.when(F.col("n_wedges") > 0, F.lit(3.0) * F.col("triangles") / F.col("n_wedges").cast("double"))
    return out.withColumn("coeff", coeff)


def graph_totals_without_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per graph: ``n_vertices, n_edges, max_degree, n_wedges`` from the degree table alone."""
    return _sizes(degrees(edges, by), by)


def _sizes(degree_table: DataFrame, by: Sequence[str]) -> DataFrame:
    return degree_table.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.shiftright(F.sum("degree"), 1).alias("n_edges"),
        F.max("degree").alias("max_degree"),
        F.sum(wedge_count("degree")).alias("n_wedges"),
    )


def exact_triangle_count(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of triangles of a simple graph (one row; 0 when there are none)."""
    tri = triangles(edges, None, by)
    return tri.groupBy(*by).agg(F.count(F.lit(1)).alias("triangles"))


def exact_global_clustering(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transitivity ``3T/W`` and ``n_wedges = W``; coefficient null when ``W = 0``."""
    return graph_totals(edges, by).select(*by, "coeff", "n_wedges")
