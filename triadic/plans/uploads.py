"""Jobs on uploaded edge-list files (table ``edge_lines``, one row per text line).

A file is accepted only when every non-blank line parses; the graph of an
accepted file keeps one direction of each reciprocal pair and then drops
self-loops and repeats.  All files are processed in one Spark job keyed by
``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.operators import edges, estimate, exact
from triadic.plans import K, OMEGA, SEED, TAU
from triadic.session import fresh_work_dir, materialize, result_dir, stored
from triadic.sources import edge_lists
from triadic.sources.profiles import EXACT_HEADER
from triadic.sources.tables import read_table

BY = ("file_id",)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed once and stored: the outcome count, the accepted edges and the
    reciprocal-pair cleaning all read this staging table instead of re-parsing the text."""
    lines = read_table(spark, folder, "edge_lines")
    parsed = edge_lists.parse_edge_lines(lines).select("file_id", "line_no", "blank", "good", "src", "dst")
    return materialize(parsed)


def uploaded_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return edge_lists.file_outcomes(_parsed(spark, folder))


def uploaded_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_id, line_no, src, dst)``: the good lines of every accepted file."""
    parsed = _parsed(spark, folder)
    return edge_lists.accepted_edges(parsed, edge_lists.file_outcomes(parsed))


def load_uploaded_edge_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads every accepted file into an edge table and reports the outcome per file.

    The edges of accepted files are added to the table at ``out`` (by default
    the job's result folder for this input), which ``read_loaded_edges`` reads;
    loading a file again replaces its edges.  Returns ``(file_id, status, n_lines, n_edges,
    first_bad_line)``.
    """
    parsed = _parsed(spark, folder)
    outcomes = edge_lists.file_outcomes(parsed)
    target = out or result_dir(spark, "uploaded-edges", folder)
    edge_lists.write_loaded_edges(edge_lists.accepted_edges(parsed, outcomes), outcomes, target)
    return outcomes


def uploaded_graphs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(simple graphs keyed by file_id, outcome of every file)``; the graphs are computed once."""
    graphs, outcomes = _simple_graphs(spark, folder)
    return materialize(graphs), outcomes


def _simple_graphs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    parsed = _parsed(spark, folder)
    outcomes = edge_lists.file_outcomes(parsed)
    raw = edge_lists.accepted_edges(parsed, outcomes)
    deduped = edges.drop_reciprocal_edges(raw, by=BY)
    return edges.simplify(deduped, by=BY), outcomes


def uploaded_file_triangle_estimates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per accepted file: simple edge count and estimated triangles (rounded).

    The outcome of every file, with the first bad line of rejected ones, is
    written as a table to ``out`` (a new folder by default).  Files are numbered
    for the estimate, so that drawn wedges do not carry long paths.
    """
    g, outcomes = _simple_graphs(spark, folder)
    target = out or fresh_work_dir(spark, "uploaded-file-outcomes")
    outcomes.write.parquet(target)
    accepted = stored(spark.read.parquet(target).where("status = 'loaded'").select(
        "file_id", F.monotonically_increasing_id().alias("file_no")), "accepted-files")
    numbered = stored(g.join(accepted, "file_id").select("file_no", "src", "dst"), "numbered-graphs")
    est, bins = estimate.binned_estimates(numbered, K, TAU, OMEGA, SEED, ["file_no"])
    glob = estimate.global_from_estimates(est.drop("seed"), bins, ["file_no"])
    n_edges = numbered.groupBy("file_no").agg(F.count(F.lit(1)).alias("n_edges"))
    out = accepted.join(n_edges, "file_no", "left").join(glob, "file_no", "left")
    return out.select(
        "file_id",
        F.coalesce("n_edges", F.lit(0).cast("long")).alias("n_edges"),
        F.round(F.coalesce("weighted", F.lit(0.0)) / 3.0).cast("long").alias("triangles"),
    )


def uploaded_file_exact_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact per-bin profile of every accepted file, plus its transitivity and triangle count.

    Each file's profile is also written as CSV text (``"deg","avg(ccoef)"``
    header, bins ascending) into its own partition folder under ``out``.
    """
    g, _ = uploaded_graphs(spark, folder)
    prof = exact.exact_clustering_profile(g, TAU, OMEGA, BY)
    totals = exact.graph_totals(g, BY).select("file_id", F.col("coeff").alias("global_coeff"), "triangles")
    report = prof.join(totals, "file_id", "left").select(
        "file_id", "bin", "n_vertices", "coeff", "triangle_corners", "global_coeff", "triangles"
    )
    target = out or fresh_work_dir(spark, "uploaded-exact-profiles")
    lines = prof.select(
        "file_id", F.col("bin").alias("_order"),
        F.concat_ws(",", F.col("bin").cast("string"), F.coalesce(F.col("coeff").cast("string"), F.lit("NA"))).alias("value"),
    )
    header = prof.select("file_id").distinct().select("file_id", F.lit(-1).cast("long").alias("_order"), F.lit(EXACT_HEADER).alias("value"))
    # A profile has at most one line per degree bin, so one task per file keeps
    # its lines in order without holding more than about tau + 45 rows.
    (
        header.unionByName(lines)
        .repartition("file_id")
        .sortWithinPartitions("file_id", "_order")
        .select("file_id", "value")
        .write.mode("errorifexists")
        .partitionBy("file_id")
        .text(target)
    )
    return report
