from brute import adjacency, random_graph

from triadic.operators.degree import degrees
from triadic.operators.estimate import binned_estimates
from triadic.operators.sampling import edge_triplets, sample_centers, sampled_neighbors


def test_any_record_is_attached_to_both_ends(spark):
    """Made-up accounts; one has no record."""
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 9)], "src long, dst long")
    people = spark.createDataFrame([(1, "Ada", None), (2, "Bo", 2.5), (3, None, 3.5)], "id long, name string, `the score` double")
    got = edge_triplets(edges, people)
    assert got.columns == ["src", "dst", "src_name", "dst_name", "src_the score", "dst_the score"]
    assert sorted(map(tuple, got.collect()), key=repr) == [
        (1, 2, "Ada", "Bo", None, 2.5), (1, 3, "Ada", None, None, 3.5), (2, 9, "Bo", None, 2.5, None)]


def test_records_of_several_graphs_are_kept_apart(spark):
    edges = spark.createDataFrame([("x", 1, 2), ("y", 1, 2)], "graph string, src long, dst long")
    labels = spark.createDataFrame([("x", 1, "a"), ("y", 1, "b"), ("y", 2, "c")], "graph string, id long, label string")
    assert sorted(map(tuple, edge_triplets(edges, labels, by=["graph"]).collect())) == [("x", 1, 2, "a", None), ("y", 1, 2, "b", "c")]


def test_sampled_centers_list_all_neighbours_in_some_order(spark):
    edges = random_graph(40, 0.2, 3) | {(0, i) for i in range(1, 40)}
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    centers = sample_centers(df, 20)
    sampled = {r.id for r in centers.where("sampled").collect()}
    rows = sampled_neighbors(df, centers).collect()
    neighbours, degree = adjacency(edges), {r.id: r.degree for r in degrees(df).collect()}
    assert {r.id for r in rows} == sampled
    for center in sampled:
        own = [r for r in rows if r.id == center]
        assert sorted(r.pos for r in own) == list(range(len(neighbours[center])))
        assert {r.neighbor: r.neighbor_degree for r in own} == {n: degree[n] for n in neighbours[center]}
    other = {(r.id, r.pos): r.neighbor for r in sampled_neighbors(df, centers, 5).collect()}
    assert other != {(r.id, r.pos): r.neighbor for r in rows}


def test_columns_of_edges_can_be_carried_along(spark):
    edges = spark.createDataFrame([(1, 2, 7)], "src long, dst long, support long")
    labels = spark.createDataFrame([(1, "a")], "id long, label string")
    got = edge_triplets(edges, labels.hint("shuffle_hash"), carried=["support"])
    assert got.columns == ["src", "dst", "src_label", "dst_label", "support"] and tuple(got.first()) == (1, 2, "a", None, 7)


def test_tables_that_grow_with_the_graphs_are_not_gathered(spark):
    """Every join says how it is done, so none gathers degrees or bins in the driver because their files are small."""
    edges = spark.createDataFrame([("x", 1, 2), ("y", 1, 2), ("y", 2, 3)], "graph string, src long, dst long")
    plan = binned_estimates(edges, 10, 1000, 2, 1, ["graph"])[0]._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and all("strategy=" in line for line in joins)
