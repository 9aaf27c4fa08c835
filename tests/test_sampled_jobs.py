"""Laws of the sampled whole-table jobs, checked against exact counts on the small tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from triadic.operators import degree, estimate, exact, sampling
from triadic.plans import K, interaction, uploads


def allowed_error(g, by):
    """(1/3) * sum over bins with more than K wedges of P_b * sqrt(ln(200) / (2K)), per graph."""
    bins = sampling.bin_wedge_totals(degree.degrees(g, by), 1000, 2, by)
    term = F.when(F.col("n_wedges") > K, F.col("n_wedges") * math.sqrt(math.log(200) / (2 * K))).otherwise(0.0)
    return {tuple(r[c] for c in by): r.bound for r in bins.groupBy(*by).agg((F.sum(term) / 3).alias("bound")).collect()}


def test_interaction_estimate_within_its_bound(spark, small_tables):
    row = interaction.interaction_triangle_comparison(spark, small_tables).first()
    g = interaction.interaction_graph(spark, small_tables)
    assert row.triangles_exact == exact.exact_triangle_count(g).first().triangles
    assert row.within
    assert abs(row.estimate - row.triangles_exact) <= row.bound


def test_file_estimates_within_bound_and_exact_when_enumerated(spark, small_tables):
    g, _ = uploads.uploaded_graphs(spark, small_tables)
    est = {r.file_id: r for r in uploads.uploaded_file_triangle_estimates(spark, small_tables).collect()}
    tri = {r.file_id: r.triangles for r in exact.exact_triangle_count(g, ("file_id",)).collect()}
    bound = allowed_error(g, ("file_id",))
    assert est
    for f, r in est.items():
        b = bound.get((f,), 0.0)
        assert abs(r.triangles - tri.get(f, 0)) <= b + 0.5
        if b == 0.0:
            assert r.triangles == tri.get(f, 0)


@pytest.mark.parametrize("k", [10**7])
def test_profile_equals_exact_when_every_bin_is_enumerated(spark, small_tables, k):
    g = interaction.stored_interaction_graph(spark, small_tables)
    est = {r.bin: r.coeff for r in estimate.approx_clustering_profile(g, k=k).collect()}
    exa = {r.bin: r.weighted_coeff for r in exact.exact_clustering_profile(g).collect() if r.weighted_coeff is not None}
    assert set(est) == set(exa)
    for b in est:
        assert est[b] == pytest.approx(exa[b])


def test_hub_shares_against_counting_rows(spark, small_tables):
    log = [(r.src, r.dst) for r in interaction.links(spark, small_tables).select("src", "dst").collect()]
    rows = Counter(v for a, b in log for v in {a, b} if v is not None)
    got = {r.id: r for r in interaction.interaction_hub_shares(spark, small_tables).collect()}
    assert {i: r.n_rows for i, r in got.items()} == rows
    levels = sorted(rows.values(), reverse=True)
    for i in [*list(rows)[:20], max(rows, key=rows.get), min(rows, key=rows.get)]:
        assert got[i].rank == 1 + levels.index(rows[i])
        covered = sum(any(v is not None and rows[v] >= rows[i] for v in pair) for pair in log)
        assert got[i].top_row_share == pytest.approx(covered / len(log))
    last = min(got.values(), key=lambda r: r.n_rows)
    assert last.top_row_share == pytest.approx(1) and last.top_wedge_share == pytest.approx(1)


def test_drawn_wedges_of_files_do_not_carry_paths(spark, small_tables):
    plan = uploads.uploaded_file_triangle_estimates(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    closing = [line for line in plan.splitlines() if "Join " in line and "v1#" in line]
    assert closing and not any("file_id#" in line for line in closing)
