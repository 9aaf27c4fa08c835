"""Per-bin clustering and triangle estimates from sampled wedges.

With ``n`` samples in a bin of ``P`` wedges, ``q0`` open and ``q1..q3`` closed
wedges with 1..3 of their vertices in the bin:

* ``coeff = (q1+q2+q3)/n`` estimates the bin's closed-wedge fraction;
* ``triangles = P*(q1 + q2/2 + q3/3)/n`` estimates the distinct triangles with
  at least one vertex in the bin (a triangle seen from ``j`` of its corners in
  the bin is shared ``j`` ways), so summing it over bins is not ``T``;
* ``error = sqrt(ln(2/delta)/(2n))`` is the Hoeffding half-width on ``coeff``.

The global coefficient is ``sum(P_b*coeff_b)/W`` over all bins (a bin without
samples adds 0) and the triangle estimate is ``sum(P_b*coeff_b)/3``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triadic.functions.binning import degree_bin
from triadic.operators.degree import degrees
from triadic.operators.sampling import LISTED_NEIGHBORS, _seed_column, bin_wedge_totals, draw_wedges, draw_wedges_in_place, edge_triplets
from triadic.session import joined_in_place, materialize, shuffle_width


def tally_wedges(checked: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """``(bin, q0, q1, q2, q3, n_samples)`` per center bin of closure-checked wedges."""
    keys = [*by, *(["seed"] if "seed" in checked.columns else [])]
    in_bin = (
        F.lit(1)
        + (degree_bin("v1_degree", tau, omega) == F.col("bin")).cast("int")
        + (degree_bin("v2_degree", tau, omega) == F.col("bin")).cast("int")
    )
    closed = F.col("closed")
    return checked.groupBy(*keys, "bin").agg(
        F.count_if(~closed).alias("q0"),
        F.count_if(closed & (in_bin == 1)).alias("q1"),
        F.count_if(closed & (in_bin == 2)).alias("q2"),
        F.count_if(closed & (in_bin == 3)).alias("q3"),
        F.count(F.lit(1)).alias("n_samples"),
    )


def estimate_by_bin(tallies: DataFrame, bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(bin, coeff, triangles, n_samples)`` from tallies and the ``bin, n_wedges`` totals of ``wedges_per_bin``."""
    keys = [*by, *(["seed"] if "seed" in tallies.columns else [])]
    p = bins.select(*by, "bin", F.col("n_wedges").alias("_p"))
    t = tallies.join(p, [*by, "bin"])
    n = F.col("n_samples").cast("double")
    coeff = (F.col("q1") + F.col("q2") + F.col("q3")).cast("double") / n
    tri = F.col("_p").cast("double") * (F.col("q1") + F.col("q2") / 2.0 + F.col("q3") / 3.0) / n
    return t.select(*keys, "bin", coeff.alias("coeff"), tri.alias("triangles"), "n_samples")


def error_bound(n_samples: str = "n_samples", delta: float = 0.01):
    """Column ``sqrt(ln(2/delta)/(2n))``."""
    if not 0 < delta < 1:
        raise ValueError("delta must lie in (0, 1)")
    return F.sqrt(F.lit(math.log(2.0 / delta)) / (F.lit(2.0) * F.col(n_samples).cast("double")))


def with_error_bound(estimates: DataFrame, delta: float = 0.01) -> DataFrame:
    """Adds ``error``, the half-width of the bin's error bar."""
    return estimates.withColumn("error", error_bound("n_samples", delta))


def binned_estimates(edges: DataFrame, k: int, tau: int, omega: float, seeds: int | Sequence[int],
                     by: Sequence[str], degree_table: DataFrame | None = None, in_place: bool = False):
    """``(estimates, bins)``: per-(seed, bin) estimates and the bin wedge totals.

    A ``degree_table`` is read by many branches and should be a stored one.
    With ``in_place`` and graph keys ``by``, each small graph is first brought to one place as a
    whole.  Its wedges are drawn and checked there, so they are never shuffled,
    however many there are.  Large graphs are spread over all tasks.
    """
    deg = degree_table if degree_table is not None else materialize(degrees(edges, by))
    bins = bin_wedge_totals(deg, tau, omega, by)
    if not (by and in_place):
        return estimate_by_bin(_tallies(draw_wedges, edges, deg, k, tau, omega, seeds, by), bins, by), bins
    large = deg.groupBy(*by).agg(F.sum("degree").alias("ends")).where(F.col("ends") > 2 * LISTED_NEIGHBORS).drop("ends")
    some_large = not large.isEmpty()
    placed = []
    for table in (edges, deg):
        small = table.join(large.hint("merge"), [*by], "left_anti") if some_large else table
        placed.append(small.repartition(shuffle_width(edges.sparkSession), *by))
    with joined_in_place(edges.sparkSession):
        tallies = materialize(_tallies(draw_wedges_in_place, *placed, k, tau, omega, seeds, by))
    if some_large:
        spread = [table.join(large.hint("merge"), [*by], "left_semi") for table in (edges, deg)]
        tallies = tallies.unionByName(_tallies(draw_wedges, *spread, k, tau, omega, seeds, by))
    return estimate_by_bin(tallies, bins, by), bins


def _tallies(draw: Callable[..., DataFrame], edges: DataFrame, deg: DataFrame, k: int, tau: int, omega: float,
             seeds: int | Sequence[int], by: Sequence[str]) -> DataFrame:
    """``tally_wedges`` of the wedges that ``draw`` takes from ``edges``.

    Only closed wedges are counted by the bins of their outer vertices.  Those
    degrees come with the closing edge, so a drawn wedge is shuffled once at most.
    """
    wedges = draw(edges, deg, k, tau, omega, seeds, by).select(
        *by, "seed", "v1", "v2", degree_bin("center_degree", tau, omega).alias("bin"))
    # Without the hint, Spark may take the degrees for small and send them all through the driver.
    closing = edge_triplets(edges, deg.hint("merge"), by).select(
        *by, F.col("src").alias("v1"), F.col("dst").alias("v2"), F.col("src_degree").alias("v1_degree"),
        F.col("dst_degree").alias("v2_degree"), F.lit(True).alias("closed"))
    checked = wedges.join(closing.hint("shuffle_hash"), [*by, "v1", "v2"], "left").withColumn("closed", F.coalesce("closed", F.lit(False)))
    return tally_wedges(checked, tau, omega, by)


def global_from_estimates(estimates: DataFrame, bins: DataFrame, by: Sequence[str] = (),
                          seeds: int | Sequence[int] | None = None) -> DataFrame:
    """Per graph (and seed): ``weighted = sum(P_b*coeff_b)`` and ``n_wedges = W`` over all bins.

    With ``seeds`` the estimates carry a ``seed`` column and every seed gets
    its own row, also a seed whose run drew no samples.
    """
    keys = list(by)
    if seeds is not None:
        bins = bins.select("*", _seed_column(seeds))
        keys.append("seed")
    contrib = estimates.join(bins.select(*keys, "bin", "n_wedges"), [*keys, "bin"]).select(
        *keys, (F.col("n_wedges").cast("double") * F.col("coeff")).alias("weighted")
    )
    weighted = contrib.groupBy(*keys).agg(F.sum("weighted").alias("weighted"))
    total = bins.groupBy(*keys).agg(F.coalesce(F.sum("n_wedges"), F.lit(0).cast("long")).alias("n_wedges"))
    if keys:
        out = total.join(weighted, keys, "left")
    else:
        # Both sides are one-row aggregates: fold them instead of joining.
        out = (
            total.select("n_wedges", F.lit(None).cast("double").alias("weighted"))
            .unionByName(weighted.select(F.lit(None).cast("long").alias("n_wedges"), "weighted"))
            .agg(F.coalesce(F.max("n_wedges"), F.lit(0).cast("long")).alias("n_wedges"), F.max("weighted").alias("weighted"))
        )
    return out.withColumn("weighted", F.coalesce("weighted", F.lit(0.0)))


def approx_clustering_profile(edges: DataFrame, k: int = 10000, tau: int = 1000, omega: float = 2,
                              seed: int = 123456, delta: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """The per-bin report ``(bin, coeff, triangles, n_samples, error)``, ascending by bin."""
    est, _ = binned_estimates(edges, k, tau, omega, seed, by, in_place=True)
    return with_error_bound(est.drop("seed"), delta).orderBy(*by, "bin")


def approx_global_clustering(edges: DataFrame, k: int = 10000, tau: int = 1000, omega: float = 2,
                             seed: int = 123456, by: Sequence[str] = ()) -> DataFrame:
    """``(coeff, n_wedges)``: estimated transitivity (null when ``W = 0``) and ``W``."""
    est, bins = binned_estimates(edges, k, tau, omega, seed, by)
    g = global_from_estimates(est.drop("seed"), bins, by)
    coeff = F.when(F.col("n_wedges") > 0, F.col("weighted") / F.col("n_wedges").cast("double"))
    return g.select(*by, coeff.alias("coeff"), "n_wedges")


def approx_triangle_count(edges: DataFrame, k: int = 10000, tau: int = 1000, omega: float = 2,
                          seed: int = 123456, by: Sequence[str] = ()) -> DataFrame:
    """``(estimate, triangles)``: ``sum(P_b*coeff_b)/3`` and its value rounded half up."""
    est, bins = binned_estimates(edges, k, tau, omega, seed, by)
    g = global_from_estimates(est.drop("seed"), bins, by)
    estimate = F.col("weighted") / F.lit(3.0)
    return g.select(*by, estimate.alias("estimate"), F.round(estimate).cast("long").alias("triangles"))
