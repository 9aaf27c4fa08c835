import os

import pytest
from pyspark.sql import functions as F
from triadic.sources import generate, profiles


def lines_df(spark, files):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id string, line_no bigint, line string")


def test_profile_round_trip(spark, scratch_dir):
    est = spark.createDataFrame([(2, 0.25, 0.1), (3, 0.5, 0.2)], "bin bigint, coeff double, error double")
    exa = spark.createDataFrame([(2, 0.3), (3, None)], "bin bigint, coeff double")
    profiles.write_profile_lines(profiles.estimate_profile_lines(est), os.path.join(scratch_dir, "estimate.csv"))
    profiles.write_profile_lines(profiles.exact_profile_lines(exa), os.path.join(scratch_dir, "exact.csv"))
    back_est = {r.bin: (r.coeff, r.error) for r in profiles.read_profile(spark, os.path.join(scratch_dir, "estimate.csv")).collect()}
    assert back_est == {2: (0.25, 0.1), 3: (0.5, 0.2)}
    back_exa = {r.bin: (r.coeff, r.error) for r in profiles.read_profile(spark, os.path.join(scratch_dir, "exact.csv")).collect()}
    assert back_exa[2] == (0.3, 0.0) and back_exa[3][0] is None


def test_profile_lines_with_odd_numbers(spark):
    lines = ["degree,coeff,error", "2,0.5,1e-2", "3,NaN,0.1", "4,NA,0.1\r", "5,-1.5E+0,0", ""]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    got = {r.bin: (r.coeff, r.error) for r in profiles.parse_profile_lines(df).collect() if r.bin is not None}
    assert got[2] == (0.5, 0.01) and got[5] == (-1.5, 0.0)
    assert got[3][0] is None or got[3][0] != got[3][0]
    assert got[4][0] is None


def requests(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, n bigint, p double, seed bigint")


def test_generator_edge_cases(spark):
    req = requests(spark, [(1, 0, 0.5, 1), (2, 10, 0.0, 1), (3, 10, 1.0, 1), (4, 1, 1.0, 9)])
    out = generate.erdos_renyi(req).collect()
    by_run = {}
    for r in out:
        by_run.setdefault(r.run_id, set()).add((r.src, r.dst))
    assert 1 not in by_run and 2 not in by_run
    assert by_run[3] == {(i, j) for i in range(11) for j in range(i + 1, 11)}
    assert by_run[4] == {(0, 1)}


def test_generator_is_deterministic_and_binomial(spark):
    req = requests(spark, [(7, 400, 0.05, 42)])
    a = generate.erdos_renyi(req)
    b = generate.erdos_renyi(req.repartition(5))
    rows = sorted((r.src, r.dst) for r in a.collect())
    assert rows == sorted((r.src, r.dst) for r in b.collect())
    assert all(s < d for s, d in rows) and len(set(rows)) == len(rows)
    mean = 0.05 * 400 * 401 / 2
    sd = (mean * 0.95) ** 0.5
    assert abs(len(rows) - mean) < 5 * sd
    other_seed = generate.erdos_renyi(requests(spark, [(7, 400, 0.05, 43)]))
    assert sorted((r.src, r.dst) for r in other_seed.collect()) != rows


def test_generator_plan_has_no_cartesian_product(spark):
    req = requests(spark, [(1, 50, 0.2, 3)])
    plan = generate.erdos_renyi(req)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert generate.erdos_renyi(req).where(F.col("src") >= F.col("dst")).count() == 0


def test_sparse_graphs_take_work_in_proportion_to_their_edges(spark):
    """Half a million edges among half a trillion pairs; ends spread evenly over the ids."""
    n, p = 1_000_000, 0.000001
    g = generate.erdos_renyi(requests(spark, [(1, n, p, 9)]))
    got = g.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("src", "dst").alias("d"), F.avg("dst").alias("dst"), F.bool_and(F.col("src") < F.col("dst")).alias("up"),
                F.max("dst").alias("most")).first()
    mean = p * n * (n + 1) / 2
    assert abs(got.n - mean) < 5 * mean**0.5 and got.d == got.n and got.up and got.most <= n
    assert abs(got.dst - n * 2 / 3) < 0.01 * n
