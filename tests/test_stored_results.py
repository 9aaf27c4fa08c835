"""Jobs that keep results: reruns continue or replace what is there."""
import datetime as dt

import pytest
from pyspark.sql import functions as F
from triadic.functions.hashing import trim_controls
from triadic.functions.parsing import strict_long
from triadic.plans import interaction, random_graphs, stored_profiles, uploads
from triadic.session import result_dir

DAY = dt.datetime(2026, 3, 1, 12)


@pytest.fixture()
def log_folder(spark, scratch_dir):
    """A made-up log of three daily loads with reversed, repeated, late and broken rows."""
    rows = [(a, b, DAY + dt.timedelta(days=seen), DAY + dt.timedelta(days=load)) for a, b, seen, load in [
        (1, 2, 0, 1), (2, 1, 0, 1), (2, 3, 0, 1), (4, 4, 0, 1), (1, 2, 0, 2), (1, 3, 1, 2), (5, None, 1, 2), (3, 2, 0, 3), (3, 4, 2, 3)]]
    spark.createDataFrame(rows, "src long, dst long, seen_at timestamp, loaded_at timestamp").write.parquet(f"{scratch_dir}/links.parquet")
    return scratch_dir


def test_results_lie_outside_the_folder_of_one_application(spark):
    assert result_dir(spark, "job", "/data").startswith(f"{spark.conf.get('spark.checkpoint.dir')}/triadic/results/job/")


def test_runs_with_a_header_only_file_are_complete(spark, scratch_dir):
    lines = [("runs/x/estimate.csv", 1, "degree,coeff,error"), ("runs/x/estimate.csv", 2, "2,0.5,0.1"), ("runs/x/exact.csv", 1, '"deg","avg(ccoef)"'),
             ("runs/y/estimate.csv", 1, "degree,coeff,error"), ("runs/y/estimate.csv", 2, "2,0.5,0.1")]
    spark.createDataFrame(lines, "file_id string, line_no long, line string").write.parquet(f"{scratch_dir}/profile_lines.parquet")
    assert [(r.run, r.bin, r.exact) for r in stored_profiles.stored_profile_coverage(spark, scratch_dir).collect()] == [("runs/x", 2, None)]
    assert stored_profiles.stored_profile_comparison(spark, scratch_dir).count() == 2


def test_report_and_exports_can_be_written_again(spark, log_folder):
    for _ in range(2):
        row = interaction.interaction_graph_report(spark, log_folder).first()
        assert (row.n_vertices, row.n_edges, row.n_wedges, row.triangles_estimate, row.triangles_exact) == (4, 4, 5, 1, 1)
        assert interaction.export_interaction_edge_list(spark, log_folder).count() == 4
    assert {r.kind for r in interaction.export_interaction_profiles(spark, log_folder).collect()} == {"estimate", "exact"}


def test_random_graph_timings_report_every_request(spark, scratch_dir):
    spark.createDataFrame([(1, 30, 0.5, 7), (2, 5, 0.0, 1)], "run_id long, n long, p double, seed long").write.parquet(
        f"{scratch_dir}/random_graph_requests.parquet")
    assert {r.run_id for r in random_graphs.random_graph_timings(spark, scratch_dir).collect()} == {1, 2}


def test_only_the_very_ends_of_a_text_are_trimmed(spark):
    row = spark.range(1).select(trim_controls(F.lit(" abc \u0085")).alias("kept"), strict_long(F.lit("2\n")).alias("number")).first()
    assert row.kept == "abc \u0085" and row.number is None


def test_rejected_files_are_reported_beside_the_estimates(spark, scratch_dir):
    """Made-up uploads: a triangle, and a file whose second line is no edge."""
    lines = [("a", 1, "1,2"), ("a", 2, "2,3"), ("a", 3, "3,1"), ("b", 1, "1,2"), ("b", 2, "one,two")]
    spark.createDataFrame(lines, "file_id string, line_no long, line string").write.parquet(f"{scratch_dir}/edge_lines.parquet")
    found = uploads.uploaded_file_triangle_estimates(spark, scratch_dir, f"{scratch_dir}/outcomes").collect()
    assert [tuple(r) for r in found] == [("a", 3, 1)]
    outcomes = {r.file_id: (r.status, r.first_bad_line) for r in spark.read.parquet(f"{scratch_dir}/outcomes").collect()}
    assert outcomes["a"] == ("loaded", None) and outcomes["b"] == ("rejected", 2)
