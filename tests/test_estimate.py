import math
import re

import brute
import pytest
import triadic
from pyspark.sql import functions as F
from triadic.operators import estimate, sampling
from triadic.operators.degree import degrees
from triadic.session import joined_in_place


def df(spark, rows):
    return spark.createDataFrame(sorted(rows), "src bigint, dst bigint")


def hub_graph():
    """A hub joined to everything plus a random graph, so one vertex dominates the wedges."""
    g = brute.random_graph(60, 0.12, 11)
    return g | {(0, i) for i in range(1, 60)}


def test_enumerated_bins_give_the_exact_count(spark):
    g = hub_graph()
    t = len(brute.triangles(g))
    row = triadic.approx_triangle_count(df(spark, g), k=10**6).first()
    assert row.triangles == t
    assert row.estimate == pytest.approx(t)
    glob = triadic.approx_global_clustering(df(spark, g), k=10**6).first()
    exact = triadic.exact_global_clustering(df(spark, g)).first()
    assert glob.coeff == pytest.approx(exact.coeff) and glob.n_wedges == exact.n_wedges


def test_sampled_wedges_are_real_and_distinct(spark):
    g = hub_graph()
    adj = brute.adjacency(g)
    w = sampling.sample_wedges(df(spark, g), k=50, tau=5).collect()
    keys = [(r.center, r.v1, r.v2) for r in w]
    assert len(keys) == len(set(keys))
    for r in w:
        assert r.v1 < r.v2 and r.v1 in adj[r.center] and r.v2 in adj[r.center]
        assert r.center_degree == len(adj[r.center])


def test_quota_never_exceeds_a_vertex_wedges_and_fills_the_bin(spark):
    g = hub_graph()
    c = sampling.sample_centers(df(spark, g), k=40, tau=5).collect()
    for r in c:
        assert 0 <= r.n_samples <= brute.wedges(r.degree)
        assert r.sampled == (r.n_samples >= 1)
    per_bin = {}
    for r in c:
        per_bin.setdefault(r.bin, [0, 0])
        per_bin[r.bin][0] += r.n_samples
        per_bin[r.bin][1] += brute.wedges(r.degree)
    for b, (q, w) in per_bin.items():
        if w <= 40:
            assert q == w  # enumerated
        else:
            assert abs(q - 40) <= sum(1 for r in c if r.bin == b)  # rounding of each vertex quota


def test_samples_do_not_depend_on_partitioning_or_row_order(spark):
    g = hub_graph()
    mixed = df(spark, g).repartition(9).orderBy(F.rand(3))
    a, b = (sampling.close_wedges(sampling.sample_wedges(x, k=30, tau=5, seed=5), x, tau=5) for x in (df(spark, g), mixed))
    cols = ["center", "v1", "v2", "bin", "closed"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())


def test_closed_flag_matches_adjacency(spark):
    g = hub_graph()
    for r in sampling.close_wedges(sampling.sample_wedges(df(spark, g), k=60, tau=5), df(spark, g), tau=5).collect():
        assert r.closed == ((r.v1, r.v2) in g)


def test_tally_and_estimates_against_enumeration(spark):
    g = hub_graph()
    want = brute.binned_closed_fraction(g, tau=5)
    prof = {r.bin: r for r in triadic.approx_clustering_profile(df(spark, g), k=10**6, tau=5).collect()}
    for b, (closed, w) in want.items():
        if w == 0:
            assert b not in prof
            continue
        assert prof[b].n_samples == w
        assert prof[b].coeff == pytest.approx(closed / w)
        assert prof[b].error == pytest.approx(math.sqrt(math.log(2 / 0.01) / (2 * w)))


def test_error_bound_at_ten_thousand_samples(spark):
    t = spark.createDataFrame([(1, 0.5, 1.0, 10000)], "bin bigint, coeff double, triangles double, n_samples bigint")
    assert triadic.with_error_bound(t).first().error == pytest.approx(0.016276, abs=1e-6)


def test_profile_is_sorted_and_bin_one_absent(spark):
    g = hub_graph() | {(100, 101)}
    bins = [r.bin for r in triadic.approx_clustering_profile(df(spark, g), k=200, tau=5).collect()]
    assert bins == sorted(bins) and 1 not in bins


def test_estimate_stays_within_bound_over_seeds(spark):
    g = hub_graph()
    t = len(brute.triangles(g))
    k = 60
    est, bins = estimate.binned_estimates(df(spark, g), k, 5, 2, list(range(1, 21)), ())
    glob = estimate.global_from_estimates(est, bins, seeds=list(range(1, 21))).collect()
    assert len(glob) == 20
    mean = sum(r.weighted / 3 for r in glob) / len(glob)
    assert abs(mean - t) / t < 0.1


def test_empty_graph_estimates(spark):
    empty = spark.createDataFrame([], "src bigint, dst bigint")
    assert triadic.approx_clustering_profile(empty).count() == 0
    row = triadic.approx_triangle_count(empty).first()
    assert row.triangles == 0
    assert triadic.approx_global_clustering(empty).first().coeff is None


def test_coverage_and_stacking(spark):
    g = hub_graph()
    est = triadic.approx_clustering_profile(df(spark, g), k=30, tau=5)
    exa = triadic.exact_clustering_profile(df(spark, g), tau=5)
    cov = triadic.check_coverage(est, exa).collect()
    assert len(cov) == est.count()
    assert all(r.covered == (abs(r.estimate - r.exact) <= r.error) for r in cov)
    st = triadic.stack_profiles(est, exa).collect()
    assert {r.kind for r in st} == {"estimate", "exact"}
    assert all(r.error == 0.0 for r in st if r.kind == "exact")


def test_a_hub_is_ranked_by_many_tasks(spark):
    """A star of 50,000 leaves: its neighbours are dealt out by bucket and get every position once."""
    star = spark.range(1, 50_001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    centers = sampling.sample_centers(star)
    ranked = sampling.rank_neighbors(star, centers.withColumn("seed", F.lit(1).cast("long")))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("hashpartitioning(", plan.index("row_number()"))
    assert "_bucket" in plan[dealt:plan.index("\n", dealt)]
    got = ranked.select("pos", "neighbor", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.pos for r in got) == list(range(50_000)) and len({r.neighbor for r in got}) == 50_000
    assert len(sampling.sample_wedges(star).collect()) == 10_000


def test_drawn_wedges_are_not_shuffled(spark):
    """Pairs are read where the center's neighbours lie: nothing is dealt out after the samples are expanded."""
    g = df(spark, hub_graph())
    drawn = sampling.draw_wedges(g, triadic.degrees(g), 50, 5, 2, [1, 2], ())
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode(sequence(")]


def test_hubs_and_listed_centers_draw_the_same_wedges(spark, monkeypatch):
    g = df(spark, hub_graph())

    def drawn():
        return sorted(sampling.draw_wedges(g, triadic.degrees(g), 50, 5, 2, 1, ()).collect())

    listed = drawn()
    monkeypatch.setattr(sampling, "LISTED_NEIGHBORS", 6)
    assert listed and drawn() == listed


def test_hubs_are_ranked_once_for_all_seeds(spark, monkeypatch):
    monkeypatch.setattr(sampling, "LISTED_NEIGHBORS", 6)
    ranked = []
    rank = sampling.rank_neighbors
    monkeypatch.setattr(sampling, "rank_neighbors", lambda *args: ranked.append(rank(*args)) or ranked[-1])
    g = df(spark, hub_graph())
    deg = triadic.degrees(g)
    wedges = sampling.draw_wedges(g, deg, 50, 5, 2, list(range(1, 9)), ()).collect()
    assert len({r.seed for r in wedges}) == 8 and len(set(wedges)) == len(wedges)
    assert ranked[0].count() == deg.where("degree > 6").agg(F.sum("degree")).first()[0]


def test_quotas_of_huge_bins_round_up_as_often_as_they_should(spark):
    """Three vertices of degree 200 million share 10,000 samples: 3333 each, and 3334 in a third of the draws."""
    table = spark.createDataFrame([(i, 200_000_000) for i in range(3)], "id long, degree long")
    got = [r.n_samples for r in sampling.centers_with_quota(table, 10000, 1000, 2, list(range(300)), ()).collect()]
    assert set(got) == {3333, 3334}
    assert abs(got.count(3334) / len(got) - 1 / 3) < 0.07


def test_steps_take_each_others_results(spark):
    """Made-up wedges of a small graph go through closing, tallying and estimating."""
    g = df(spark, {(1, 2), (2, 3), (3, 4), (2, 4), (1, 5), (6, 7), (7, 8)})
    wedges = spark.createDataFrame([(2, 1, 3, 3, 2, 2), (2, 3, 4, 3, 2, 2), (3, 2, 4, 2, 3, 2), (7, 6, 8, 2, 1, 1)],
                                   "center long, v1 long, v2 long, center_degree long, v1_degree long, v2_degree long")
    tallies = estimate.tally_wedges(sampling.close_wedges(wedges, g))
    assert {r.bin: (r.q0, r.q1, r.q2, r.q3) for r in tallies.collect()} == {2: (1, 0, 1, 0), 3: (1, 1, 0, 0)}
    found = {r.bin: (r.coeff, r.triangles) for r in estimate.estimate_by_bin(tallies, triadic.wedges_per_bin(g)).collect()}
    assert found == {2: (0.5, 1.0), 3: (0.5, 1.5)}


@pytest.mark.parametrize("edges, tallies", [
    ([(1, 2), (2, 3), (3, 4), (2, 4), (1, 5), (6, 7), (7, 8)], {2: (2, 0, 2, 0), 3: (2, 1, 0, 0)}),
    ([(0, 1), (1, 2), (1, 3), (2, 3), (3, 5)], {2: (0, 1, 0, 0), 3: (4, 0, 2, 0)}),
    ([(a, b) for a in range(10) for b in range(a + 1, 10)], {9: (0, 0, 0, 360)}),
])
def test_tallies_of_enumerated_graphs(spark, edges, tallies):
    g = df(spark, edges)
    found = estimate.tally_wedges(sampling.close_wedges(sampling.sample_wedges(g), g)).collect()
    assert {r.bin: (r.q0, r.q1, r.q2, r.q3) for r in found} == tallies


def keyed_graphs(spark):
    """A few small graphs and a larger one, keyed by ``graph_id``."""
    rows = [(g, a, b) for g, (n, p) in enumerate([(12, 0.5), (20, 0.4), (60, 0.3), (9, 0.9)]) for a, b in sorted(brute.random_graph(n, p, g))]
    return spark.createDataFrame(rows, "graph_id long, src long, dst long")


def test_wedges_of_small_graphs_are_not_shuffled(spark):
    g = keyed_graphs(spark)
    placed = [table.repartition(3, "graph_id") for table in (g, degrees(g, ["graph_id"]))]
    with joined_in_place(spark):
        tallies = estimate._tallies(sampling.draw_wedges_in_place, *placed, 20, 1000, 2, 1, ["graph_id"])
        plan = tallies._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "v1" in plan and not re.search(r"Exchange hashpartitioning\(graph_id#\d+L, v1", plan)


def test_large_graphs_get_the_same_estimates_as_small_ones(spark, monkeypatch):
    g = keyed_graphs(spark)
    together = estimate.approx_clustering_profile(g, k=20, by=["graph_id"]).collect()
    monkeypatch.setattr(estimate, "LISTED_NEIGHBORS", 100)
    assert estimate.approx_clustering_profile(g, k=20, by=["graph_id"]).collect() == together
    assert {r.graph_id for r in together} == {0, 1, 2, 3}
