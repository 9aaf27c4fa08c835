from triadic.operators.components import connected_components


def test_components_of_a_long_chain_and_a_star(spark):
    edges = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.range(101, 400).selectExpr("id AS a", "100L AS b"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 400)}}
