"""Jobs on random-graph requests (table ``random_graph_requests``)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.operators import degree, edges, estimate, exact
from triadic.plans import K, OMEGA, SEED, TAU
from triadic.session import fresh_work_dir
from triadic.sources.generate import erdos_renyi
from triadic.sources.tables import read_table


def requested_random_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, src, dst)`` for every request, generated independently per request."""
    return erdos_renyi(read_table(spark, folder, "random_graph_requests"))


def random_graph_timings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Times the approximate against the exact triangle count on each request's graph.

    The generated edges are first written as a table partitioned by
    ``run_id`` and read back, so both timings start from materialised edges
    and read only their run's partition.  Each timing forces its count to
    finish (the one-row result is fetched).  Every run is its own pair of
    Spark jobs because the point is a per-run wall time.
    """
    requests = read_table(spark, folder, "random_graph_requests")
    target = out or fresh_work_dir(spark, "random-graphs")
    erdos_renyi(requests).write.mode("errorifexists").partitionBy("run_id").parquet(target)
    stored = spark.read.parquet(target)
    counts = stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_edges"))
    run_ids = [r.run_id for r in requests.select("run_id").orderBy("run_id").toLocalIterator()]
    rows = []
    for run_id in run_ids:
        g = stored.where(F.col("run_id") == run_id).select("src", "dst")
        start = time.perf_counter()
        approx = estimate.approx_triangle_count(g, K, TAU, OMEGA, SEED).first()
        approx_seconds = time.perf_counter() - start
        start = time.perf_counter()
        tri = exact.exact_triangle_count(g).first()
        exact_seconds = time.perf_counter() - start
        rows.append((int(run_id), int(tri.triangles), int(approx.triangles), approx_seconds, exact_seconds))
    timed = spark.createDataFrame(
        rows, "run_id bigint, triangles_exact bigint, triangles_estimate bigint, approx_seconds double, exact_seconds double"
    )
    out_df = requests.select("run_id").join(counts, "run_id", "left").join(timed, "run_id", "left")
    return out_df.select(
        "run_id", F.coalesce("n_edges", F.lit(0).cast("long")).alias("n_edges"),
        "triangles_exact", "triangles_estimate", "approx_seconds", "exact_seconds",
    )
