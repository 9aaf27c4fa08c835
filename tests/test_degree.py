import brute
import pytest
import triadic
from pyspark.sql import functions as F
from triadic.functions.binning import degree_bin, wedge_count

STAR_AND_TRIANGLE = [(0, i) for i in range(1, 6)] + [(10, 11), (11, 12), (10, 12)]


def graph(spark, rows=STAR_AND_TRIANGLE):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def test_degrees_sum_to_twice_the_edges(spark):
    deg = {r.id: r.degree for r in triadic.degrees(graph(spark)).collect()}
    assert deg == {v: len(n) for v, n in brute.adjacency(STAR_AND_TRIANGLE).items()}
    assert sum(deg.values()) == 2 * len(STAR_AND_TRIANGLE)


def test_bin_boundaries_above_tau(spark):
    # Bins from tau = 1000 up start at these degrees with omega = 2.
    starts = [1000, 1002, 1005, 1014, 1038, 1103, 1279, 1760, 3066, 6616]
    probe = sorted({d for s in starts for d in (s - 1, s)} | {1, 2, 999})
    df = spark.createDataFrame([(d,) for d in probe], "degree bigint")
    got = {r.degree: r.bin for r in df.select("degree", degree_bin("degree").alias("bin")).collect()}
    assert got == {d: brute.degree_bin(d) for d in probe}
    for i, s in enumerate(starts):
        assert got[s] == 1000 + i
    assert got[999] == 999


def test_wedge_count_is_exact_for_large_degrees(spark):
    d = 3_037_000_499  # d*(d-1) is just below 2^63
    v = spark.range(1).select(wedge_count(F.lit(d)).alias("w")).first().w
    assert v == d * (d - 1) // 2


def test_wedges_per_bin_and_total(spark):
    rows = {r.bin: (r.n_vertices, r.n_wedges) for r in triadic.wedges_per_bin(graph(spark)).collect()}
    # Five leaves of degree 1, three triangle corners of degree 2, one hub of degree 5.
    assert rows == {1: (5, 0), 2: (3, 3), 5: (1, 10)}
    total = triadic.total_wedges(graph(spark)).first().n_wedges
    assert total == 13


def test_total_wedges_of_empty_graph_is_zero(spark):
    empty = spark.createDataFrame([], "src bigint, dst bigint")
    assert triadic.total_wedges(empty).first().n_wedges == 0


def test_degree_distribution_and_top_vertices(spark):
    dist = {r.degree: r.n_vertices for r in triadic.degree_distribution(graph(spark)).collect()}
    assert dist == {1: 5, 2: 3, 5: 1}
    top = triadic.top_degree_vertices(graph(spark), 2).collect()
    assert [r.id for r in top][0] == 0 and len(top) == 2


@pytest.mark.parametrize("tau", [3, 1000])
def test_bin_degree_ranges_cover_observed_degrees(spark, tau):
    rows = triadic.bin_degree_ranges(graph(spark), tau=tau).collect()
    assert sum(r.n_vertices for r in rows) == 9
    for r in rows:
        assert r.min_degree <= r.max_degree
