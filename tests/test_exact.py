import itertools
import re

import brute
import pytest
import triadic
from triadic.operators import exact, sampling

# Seven edges with one triangle (1, 2, 3) and a pendant path.
SMALL = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (6, 7)]


def df(spark, rows):
    return spark.createDataFrame(sorted(rows), "src bigint, dst bigint")


@pytest.mark.parametrize("n,p,seed", [(12, 0.5, 1), (30, 0.3, 2), (40, 0.15, 3), (25, 0.9, 4)])
def test_triangles_match_brute_force(spark, n, p, seed):
    g = brute.random_graph(n, p, seed)
    got = {(r.a, r.b, r.c) for r in exact.triangles(df(spark, g)).collect()}
    assert {tuple(sorted(t)) for t in got} == brute.triangles(g)
    assert len(got) == len(brute.triangles(g))
    assert triadic.exact_triangle_count(df(spark, g)).first().triangles == len(brute.triangles(g))


def test_small_fixture_has_one_triangle(spark):
    assert triadic.exact_triangle_count(df(spark, SMALL)).first().triangles == 1
    vt = {r.id: r.triangles for r in triadic.vertex_triangles(df(spark, SMALL)).collect()}
    assert vt == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}


def test_complete_graph_and_star(spark):
    k6 = {(i, j) for i in range(6) for j in range(i + 1, 6)}
    assert triadic.exact_triangle_count(df(spark, k6)).first().triangles == 20
    row = triadic.exact_global_clustering(df(spark, k6)).first()
    assert row.coeff == pytest.approx(1.0) and row.n_wedges == 6 * 10
    star = {(0, i) for i in range(1, 50)}
    assert triadic.exact_triangle_count(df(spark, star)).first().triangles == 0
    assert triadic.exact_global_clustering(df(spark, star)).first().coeff == 0.0


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "src bigint, dst bigint")
    assert triadic.exact_triangle_count(empty).count() <= 1
    row = triadic.exact_global_clustering(empty).first()
    assert row.coeff is None and row.n_wedges == 0


def test_local_clustering_and_corner_sum(spark):
    g = brute.random_graph(30, 0.25, 7)
    rows = triadic.local_clustering(df(spark, g)).collect()
    vt = brute.vertex_triangles(g)
    adj = brute.adjacency(g)
    assert sum(r.triangles for r in rows) == 3 * len(brute.triangles(g))
    for r in rows:
        d = len(adj[r.id])
        assert r.degree == d and r.triangles == vt[r.id]
        if d < 2:
            assert r.coeff is None
        else:
            assert r.coeff == pytest.approx(vt[r.id] / brute.wedges(d))


def test_exact_profile_weighted_coefficient(spark):
    g = brute.random_graph(40, 0.2, 9)
    prof = {r.bin: r for r in triadic.exact_clustering_profile(df(spark, g), tau=5).collect()}
    want = brute.binned_closed_fraction(g, tau=5)
    assert set(prof) == set(want)
    for b, (closed, w) in want.items():
        assert prof[b].triangle_corners == closed
        if w:
            assert prof[b].weighted_coeff == pytest.approx(closed / w)
        else:
            assert prof[b].weighted_coeff is None


def test_keyed_graphs_are_measured_separately(spark):
    a = {(i, j) for i in range(5) for j in range(i + 1, 5)}  # K5: 10 triangles
    b = {(1, 2), (2, 3)}
    rows = [(1, s, d) for s, d in a] + [(2, s, d) for s, d in b]
    keyed = spark.createDataFrame(rows, "graph_id bigint, src bigint, dst bigint")
    got = {r.graph_id: r.triangles for r in exact.graph_totals(keyed, ("graph_id",)).collect()}
    assert got == {1: 10, 2: 0}


def test_no_python_udf_or_nested_loop_in_triangle_plan(spark):
    plan = exact.triangles(df(spark, SMALL))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_edge_support_counts_common_neighbours(spark):
    g = brute.random_graph(40, 0.2, 5)
    near = brute.adjacency(g)
    got = {(r.src, r.dst): r.support for r in triadic.edge_triangle_support(spark.createDataFrame(sorted(g), "src long, dst long")).collect()}
    assert got == {(a, b): len(near[a] & near[b]) for a, b in g}


def test_edges_are_never_sent_through_the_driver(spark):
    """A table that Spark takes for small may have millions of edges; only bins and hubs go to all tasks."""
    g = df(spark, SMALL)
    assert "Broadcast" not in exact.triangles(g)._jdf.queryExecution().executedPlan().toString()
    drawn = sampling.draw_wedges(g, triadic.degrees(g), 10, 5, 2, 1, ())
    assert drawn._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 2


def test_pairs_of_neighbours_are_not_rows_of_a_shuffle(spark):
    """A clique of 40 has 9,880 pairs of higher neighbours; they travel in fewer than 40 * 39 / 2 lists."""
    edges = spark.createDataFrame(list(itertools.combinations(range(40), 2)), "src long, dst long")
    found = exact.triangles(edges)
    assert found.distinct().count() == found.count() == 9880
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert not any(re.search(r"\bc#", line) for line in joins)
