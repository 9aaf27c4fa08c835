"""Jobs on the interaction log (table ``links``).

``links`` is a raw, dirty log: both directions, repeats, re-deliveries,
self-loops and null partners.  Every analytic job first turns it into the
simple undirected graph with ``simplify``; the cleaning jobs look at the raw
rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triadic.functions.binning import utc_date, wedge_count
from triadic.operators import compare, degree, edges, estimate, exact, sampling, truss
from triadic.plans import DELTA, K, OMEGA, SEED, TAU
from triadic.session import fresh_work_dir, materialize, result_dir
from triadic.sources.edge_lists import read_edge_list, write_edge_list
from triadic.sources.tables import read_table


def links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "links")


def interaction_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The simple undirected graph of the log: ``(src, dst)`` with ``src < dst``."""
    return edges.simplify(links(spark, folder).select("src", "dst"))


def stored_interaction_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The simple graph, computed once for jobs that read it in several branches."""
    return materialize(interaction_graph(spark, folder))


# Cleaning the raw log ---------------------------------------------------------

def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Directed pairs of the log whose reverse also occurs, self-loops included."""
    return edges.reciprocal_edges(links(spark, folder).select("src", "dst"))


def links_without_reverse_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log minus the ``src > dst`` copies of reciprocal pairs (a multiset)."""
    return edges.drop_reciprocal_edges(links(spark, folder).select("src", "dst"))


def simple_interaction_edges(spark: SparkSession, folder: str) -> DataFrame:
    return interaction_graph(spark, folder)


def symmetric_interaction_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges.symmetrize(interaction_graph(spark, folder))


def interaction_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return edges.vertices(interaction_graph(spark, folder))


def link_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing how dirty the raw log is.

    Row-level counts come from one scan; pair-level counts from one
    aggregation by unordered pair that records the directions seen.
    """
    raw = links(spark, folder)
    s, d = F.col("src"), F.col("dst")
    late = F.datediff(utc_date("loaded_at"), utc_date("seen_at")) >= 2
    rows = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s.isNull() | d.isNull()).alias("n_null_end"),
        F.count_if(s == d).alias("n_self_loops"),
        F.count_if(late).alias("n_late"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    pairs = (
        raw.where(s.isNotNull() & d.isNotNull() & (s != d))
        .groupBy(F.least(s, d).alias("lo"), F.greatest(s, d).alias("hi"))
        .agg(F.bool_or(s < d).alias("fwd"), F.bool_or(s > d).alias("bwd"))
    )
    pair_stats = pairs.agg(
        F.count(F.lit(1)).alias("n_simple_edges"),
        F.sum(F.col("fwd").cast("long") + F.col("bwd").cast("long")).alias("n_directed"),
        F.count_if(F.col("fwd") & F.col("bwd")).alias("n_reciprocal"),
    )
    n_vertices = edges.vertices(pairs.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))).agg(
        F.count(F.lit(1)).alias("n_vertices")
    )
    zero = F.lit(0).cast("long")
    names = ["n_rows", "n_null_end", "n_self_loops", "n_late", "n_distinct", "n_simple_edges", "n_directed",
             "n_reciprocal", "n_vertices"]
    parts = [rows, distinct_rows, pair_stats, n_vertices]
    # Each part is a one-row aggregate: stack them and fold column-wise.
    stacked = None
    for part in parts:
        filled = part.select(*[(F.col(n).cast("long") if n in part.columns else zero).alias(n) for n in names])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    folded = stacked.agg(*[F.coalesce(F.max(n), zero).alias(n) for n in names])
    return folded.select(
        "n_rows", "n_null_end", "n_self_loops",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_redelivered"),
        "n_directed", "n_reciprocal", "n_simple_edges", "n_vertices", "n_late",
    )


# Degrees and bins ---------------------------------------------------------------

def interaction_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return degree.degrees(interaction_graph(spark, folder))


def interaction_degree_bins(spark: SparkSession, folder: str) -> DataFrame:
    return degree.bin_degrees(interaction_degrees(spark, folder), TAU, OMEGA)


def interaction_wedges_per_bin(spark: SparkSession, folder: str) -> DataFrame:
    return degree.wedges_per_bin(interaction_graph(spark, folder), TAU, OMEGA)


def interaction_total_wedges(spark: SparkSession, folder: str) -> DataFrame:
    return degree.total_wedges(interaction_graph(spark, folder))


def interaction_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return degree.degree_distribution(interaction_graph(spark, folder))


def interaction_top_degree_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return degree.top_degree_vertices(interaction_graph(spark, folder), 100, TAU, OMEGA)


def interaction_bin_degree_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return degree.bin_degree_ranges(interaction_graph(spark, folder), TAU, OMEGA)


# Truss numbers ------------------------------------------------------------------

def interaction_truss_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How firmly each tie is held by triangles, so that weak ties can be filtered out at any level."""
    return truss.truss_numbers(interaction_graph(spark, folder))


def interaction_dense_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that stay connected when ties below each truss number are removed."""
    return truss.truss_groups(interaction_truss_numbers(spark, folder))


# Wedge sampling -----------------------------------------------------------------

def interaction_sample_centers(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_centers(interaction_graph(spark, folder), K, TAU, OMEGA, SEED)


def interaction_edge_triplets(spark: SparkSession, folder: str) -> DataFrame:
    g = interaction_graph(spark, folder)
    return sampling.edge_triplets(g, degree.bin_degrees(degree.degrees(g), TAU, OMEGA))


def interaction_sampled_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    g = stored_interaction_graph(spark, folder)
    return sampling.sampled_neighbors(g, sampling.sample_centers(g, K, TAU, OMEGA, SEED), SEED)


def interaction_sample_wedges(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_wedges(stored_interaction_graph(spark, folder), K, TAU, OMEGA, SEED)


def checked_wedges(g: DataFrame) -> DataFrame:
    """The standard sample of wedges of ``g``, each marked open or closed."""
    return sampling.close_wedges(sampling.sample_wedges(g, K, TAU, OMEGA, SEED), g, TAU, OMEGA)


def interaction_close_wedges(spark: SparkSession, folder: str) -> DataFrame:
    return checked_wedges(stored_interaction_graph(spark, folder))


def interaction_tally_wedges(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.tally_wedges(checked_wedges(stored_interaction_graph(spark, folder)), TAU, OMEGA)


def interaction_estimate_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    g = stored_interaction_graph(spark, folder)
    return estimate.estimate_by_bin(estimate.tally_wedges(checked_wedges(g), TAU, OMEGA), degree.wedges_per_bin(g, TAU, OMEGA))


def interaction_estimate_with_error(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.with_error_bound(interaction_estimate_by_bin(spark, folder), DELTA)


def interaction_approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.approx_clustering_profile(stored_interaction_graph(spark, folder), K, TAU, OMEGA, SEED, DELTA)


def interaction_approx_global_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.approx_global_clustering(stored_interaction_graph(spark, folder), K, TAU, OMEGA, SEED)


def interaction_approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.approx_triangle_count(stored_interaction_graph(spark, folder), K, TAU, OMEGA, SEED)


# Exact measures ---------------------------------------------------------------------

def interaction_vertex_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return exact.vertex_triangles(stored_interaction_graph(spark, folder))


def interaction_local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return exact.local_clustering(stored_interaction_graph(spark, folder))


def interaction_exact_profile(spark: SparkSession, folder: str) -> DataFrame:
    return exact.exact_clustering_profile(stored_interaction_graph(spark, folder), TAU, OMEGA).orderBy("bin")


def interaction_exact_global_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return exact.exact_global_clustering(stored_interaction_graph(spark, folder))


def interaction_exact_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return exact.exact_triangle_count(interaction_graph(spark, folder))


def interaction_edge_support(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each edge: ties with little support are weak."""
    return exact.edge_triangle_support(stored_interaction_graph(spark, folder))


def interaction_clustering_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts against others of like degree: do their contacts know each other unusually little or well?"""
    return exact.clustering_ranks(materialize(exact.local_clustering(stored_interaction_graph(spark, folder))), TAU, OMEGA)


def interaction_hub_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The share of log rows and of wedges that each account holds, alone and with all busier ones.

    Every row of the log counts for its ends, and for the cumulative share at
    the busier of the two.  Running sums go over one row per rank value, not
    over accounts: many accounts share a row count, so that table is short.
    """
    log = links(spark, folder).select("src", "dst")
    rows = log.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id")).where("id IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    wedges = degree.degrees(edges.simplify(log)).select("id", wedge_count("degree").alias("n_wedges"))
    accounts = materialize(rows.join(wedges, "id", "left").select("id", "n_rows", F.coalesce("n_wedges", F.lit(0).cast("long")).alias("n_wedges")))
    busy = accounts.select("id", "n_rows")
    busiest = (log.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
               .join(busy.select(F.col("id").alias("src"), F.col("n_rows").alias("src_rows")), "src", "left")
               .join(busy.select(F.col("id").alias("dst"), F.col("n_rows").alias("dst_rows")), "dst", "left")
               .groupBy(F.greatest("src_rows", "dst_rows").alias("n_rows")).agg(F.sum("n").alias("_covered")))
    levels = accounts.groupBy("n_rows").agg(F.count(F.lit(1)).alias("_accounts"), F.sum("n_wedges").alias("_wedges")).join(busiest, "n_rows", "left")
    down = Window.orderBy(F.col("n_rows").desc())
    everything = Window.partitionBy()
    all_rows, all_wedges = F.sum("_covered").over(everything), F.sum("_wedges").over(everything)
    ranked = levels.select(
        "n_rows", (F.sum("_accounts").over(down) - F.col("_accounts") + 1).alias("rank"), all_rows.alias("_rows"),
        F.when(all_wedges > 0, all_wedges).alias("_all_wedges"), (F.sum("_covered").over(down) / all_rows).alias("top_row_share"),
        F.when(all_wedges > 0, F.sum("_wedges").over(down) / all_wedges).alias("top_wedge_share"))
    return accounts.join(ranked, "n_rows").select(
        "id", "rank", "n_rows", (F.col("n_rows") / F.col("_rows")).alias("row_share"), "n_wedges",
        (F.col("n_wedges") / F.col("_all_wedges")).alias("wedge_share"), "top_row_share", "top_wedge_share")


def interaction_average_local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    local = exact.local_clustering(stored_interaction_graph(spark, folder))
    return local.agg(F.count("coeff").alias("n_counted"), F.avg("coeff").alias("coeff"))


def interaction_top_triangle_vertices(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.col("triangles").desc(), F.col("id").asc()]
    top = exact.local_clustering(stored_interaction_graph(spark, folder)).orderBy(*order).limit(100)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "id", "degree", "triangles", "coeff")


def interaction_clustering_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exact.graph_totals(stored_interaction_graph(spark, folder)).select(
        "n_vertices", "n_edges", "max_degree", "n_wedges", "triangles", "coeff"
    )


# Estimate against exact -----------------------------------------------------------

def interaction_stacked_profiles(spark: SparkSession, folder: str) -> DataFrame:
    g = stored_interaction_graph(spark, folder)
    est = estimate.approx_clustering_profile(g, K, TAU, OMEGA, SEED, DELTA)
    return compare.stack_profiles(est, exact.exact_clustering_profile(g, TAU, OMEGA))


def interaction_profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    g = stored_interaction_graph(spark, folder)
    est = estimate.approx_clustering_profile(g, K, TAU, OMEGA, SEED, DELTA)
    return compare.check_coverage(est, exact.exact_clustering_profile(g, TAU, OMEGA))


def approximation_bound(est: DataFrame, bins: DataFrame, k: int, delta: float = DELTA, by=()) -> DataFrame:
    """Per graph: ``sum over bins with P_b > k of P_b*sqrt(ln(2/delta)/(2 n_b)) / 3``.

    The allowed distance of the triangle estimate from the true count when
    every over-full bin's coefficient is within its error bar.
    """
    seed = ["seed"] if "seed" in est.columns else []
    j = est.join(bins.select(*by, "bin", "n_wedges"), [*by, "bin"])
    term = F.when(F.col("n_wedges") > k, F.col("n_wedges").cast("double") * estimate.error_bound("n_samples", delta))
    return j.groupBy(*by, *seed).agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("bound")).withColumn(
        "bound", F.col("bound") / 3.0
    )


def interaction_triangle_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled estimate against the exact triangle count, with its error bound."""
    return triangle_comparison(stored_interaction_graph(spark, folder), K)


def triangle_comparison(g: DataFrame, k: int) -> DataFrame:
    deg = materialize(degree.degrees(g))
    est, bins = estimate.binned_estimates(g, k, TAU, OMEGA, SEED, (), deg)
    est = est.drop("seed")
    glob = estimate.global_from_estimates(est, bins).select("n_wedges", (F.col("weighted") / 3.0).alias("estimate"))
    bound = approximation_bound(est, bins, k)
    tri = exact.triangles(g, deg).agg(F.count(F.lit(1)).alias("triangles_exact"))
    one = _fold_one_row([glob, bound, tri])
    diff = F.abs(F.col("estimate") - F.col("triangles_exact"))
    return one.select(
        "n_wedges", "triangles_exact", "estimate", "bound",
        F.when(F.col("triangles_exact") > 0, diff / F.col("triangles_exact")).alias("rel_error"),
        (diff <= F.col("bound")).alias("within"),
    )


def _fold_one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row without a join."""
    names: list[str] = []
    types: dict[str, str] = {}
    for p in parts:
        for f in p.schema.fields:
            names.append(f.name)
            types[f.name] = f.dataType.simpleString()
    stacked = None
    for p in parts:
        filled = p.select(*[(F.col(n) if n in p.columns else F.lit(None).cast(types[n])).alias(n) for n in names])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


# Writing results ----------------------------------------------------------------------

def export_interaction_edge_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the simple graph as headerless ``src,dst`` text and returns what reading it back gives."""
    target = out or result_dir(spark, "edge-list", folder)
    write_edge_list(interaction_graph(spark, folder), target, mode="overwrite")
    return read_edge_list(spark, target)


def export_interaction_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes ``estimate.csv`` and ``exact.csv`` profile files and returns the data lines written.

    Returns ``(kind, bin, coeff, error)``; ``error`` is null on exact lines.
    """
    from triadic.sources.profiles import estimate_profile_lines, exact_profile_lines, parse_profile_lines, write_profile_lines

    target = out or fresh_work_dir(spark, "profiles")
    g = stored_interaction_graph(spark, folder)
    est = estimate.approx_clustering_profile(g, K, TAU, OMEGA, SEED, DELTA)
    exa = exact.exact_clustering_profile(g, TAU, OMEGA)
    write_profile_lines(estimate_profile_lines(est), f"{target}/estimate.csv")
    write_profile_lines(exact_profile_lines(exa), f"{target}/exact.csv")
    back = []
    for kind in ("estimate", "exact"):
        lines = spark.read.text(f"{target}/{kind}.csv").select(F.col("value").alias("line"))
        header = F.col("line").isin("degree,coeff,error", '"deg","avg(ccoef)"')
        numbered = lines.withColumn("line_no", F.when(header, F.lit(1)).otherwise(F.lit(2)))
        parsed = parse_profile_lines(numbered).select(
            F.lit(kind).alias("kind"), "bin", "coeff",
            (F.col("error") if kind == "estimate" else F.lit(None).cast("double")).alias("error"),
        )
        back.append(parsed)
    return back[0].unionByName(back[1])


def interaction_graph_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scheduled report: store the simple graph and both profiles, then summarise them in one row.

    The simple edges are written first and both profiles are computed from the
    stored table, which cuts the lineage back to the raw log; the summary is
    then read off the two stored profiles and the bin totals.
    """
    target = out or result_dir(spark, "interaction-report", folder)
    interaction_graph(spark, folder).write.mode("overwrite").parquet(f"{target}/simple_edges")
    g = spark.read.parquet(f"{target}/simple_edges")
    deg = materialize(degree.degrees(g))
    est, bins = estimate.binned_estimates(g, K, TAU, OMEGA, SEED, (), deg)
    estimate.with_error_bound(est.drop("seed"), DELTA).write.mode("overwrite").parquet(f"{target}/estimate_profile")
    exact.exact_clustering_profile(g, TAU, OMEGA, degree_table=deg).write.mode("overwrite").parquet(
        f"{target}/exact_profile"
    )
    est_p = spark.read.parquet(f"{target}/estimate_profile")
    exa_p = spark.read.parquet(f"{target}/exact_profile")
    sizes = deg.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.shiftright(F.sum("degree"), 1), F.lit(0).cast("long")).alias("n_edges"),
    )
    glob = estimate.global_from_estimates(est_p, bins)
    corners = exa_p.agg(F.coalesce(F.sum("triangle_corners"), F.lit(0).cast("long")).alias("corners"))
    one = _fold_one_row([sizes, glob, corners])
    w = F.col("n_wedges")
    t_exact = F.expr("corners DIV 3")
    return one.select(
        "n_vertices", "n_edges", "n_wedges",
        F.round(F.col("weighted") / 3.0).cast("long").alias("triangles_estimate"),
        t_exact.alias("triangles_exact"),
        F.when(w > 0, F.col("weighted") / w.cast("double")).alias("coeff_estimate"),
        F.when(w > 0, F.lit(3.0) * t_exact / w.cast("double")).alias("coeff_exact"),
    )
