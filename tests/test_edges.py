from collections import Counter

import brute
import triadic

# Raw rows as a log delivers them: both directions, repeats, self-loops, null
# partners and the ordinary vertex 0.
RAW = [
    (1, 2), (2, 1), (2, 1), (1, 2), (3, 4), (3, 4), (5, 5), (0, 7), (7, 0),
    (0, 8), (9, None), (None, 9), (10, 11), (11, 10), (12, 13), (6, 6), (6, 6),
]


def edges_df(spark, rows=RAW):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def pairs(df):
    return [(r.src, r.dst) for r in df.collect()]


def test_simplify_drops_nulls_loops_repeats_and_directions(spark):
    out = pairs(triadic.simplify(edges_df(spark)))
    assert sorted(out) == sorted(brute.simple(RAW))
    assert len(out) == len(set(out))
    assert all(a < b for a, b in out)


def test_simplify_is_invariant_to_direction_and_duplication(spark):
    swapped = [(b, a) for a, b in RAW] + RAW + RAW
    a = sorted(pairs(triadic.simplify(edges_df(spark))))
    b = sorted(pairs(triadic.simplify(edges_df(spark, swapped).repartition(7))))
    assert a == b


def test_simplify_on_named_columns_and_graph_keys(spark):
    df = spark.createDataFrame([(1, 5, 4), (1, 4, 5), (2, 4, 5), (2, 3, 3)], "g bigint, a bigint, b bigint")
    out = sorted((r.g, r.src, r.dst) for r in triadic.simplify(df, "a", "b", by=("g",)).collect())
    assert out == [(1, 4, 5), (2, 4, 5)]


def test_reciprocal_edges_keeps_both_directions_and_self_loops(spark):
    out = sorted(pairs(triadic.reciprocal_edges(edges_df(spark))))
    distinct = {p for p in RAW if None not in p}
    expected = sorted(p for p in distinct if (p[1], p[0]) in distinct)
    assert out == expected


def test_drop_reciprocal_edges_removes_only_the_larger_first_copies(spark):
    out = Counter(pairs(triadic.drop_reciprocal_edges(edges_df(spark))))
    distinct = {p for p in RAW if None not in p}
    dropped = {(a, b) for a, b in distinct if a > b and (b, a) in distinct}
    expected = Counter(p for p in RAW if p not in dropped)
    assert out == expected
    # Vertex 0 is an ordinary id: its reciprocal pair loses the (7, 0) copy.
    assert (7, 0) not in out and out[(0, 7)] == 1
    # Self-loops and same-direction repeats stay, as in the raw log.
    assert out[(6, 6)] == 2 and out[(3, 4)] == 2


def test_symmetrize_and_vertices(spark):
    g = triadic.simplify(edges_df(spark))
    sym = Counter(pairs(triadic.symmetrize(g)))
    simple = brute.simple(RAW)
    assert sym == Counter([*simple, *[(b, a) for a, b in simple]])
    ids = sorted(r.id for r in triadic.vertices(g).collect())
    assert ids == sorted({v for e in simple for v in e})
