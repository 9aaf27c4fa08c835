"""Jobs on stored profile files of earlier runs (table ``profile_lines``).

A run is the folder of a file id; its files are ``estimate.csv`` and
``exact.csv`` in the layouts of ``triadic.sources.profiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.operators.compare import stack_profiles
from triadic.sources.profiles import parse_profile_lines
from triadic.sources.tables import read_table


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_id, bin, coeff, error)`` for every data line of every profile file."""
    return parse_profile_lines(read_table(spark, folder, "profile_lines")).select("file_id", "bin", "coeff", "error")


def _by_run(spark: SparkSession, folder: str) -> DataFrame:
    p = stored_profiles(spark, folder)
    return p.select(
        F.regexp_extract("file_id", "^(.*)/[^/]*$", 1).alias("run"),
        F.regexp_extract("file_id", "([^/]*)$", 1).alias("file"),
        "bin", "coeff", "error",
    )


def stored_profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per estimated bin of runs that have both files: is the exact value inside the error bar?"""
    p = _by_run(spark, folder)
    est = p.where(F.col("file") == "estimate.csv")
    exa = p.where(F.col("file") == "exact.csv")
    # A file counts when it is there, also if it has nothing but a header.
    files = read_table(spark, folder, "profile_lines").select("file_id").distinct()
    complete_runs = files.where(F.col("file_id").endswith("/exact.csv")).select(F.regexp_extract("file_id", "^(.*)/[^/]*$", 1).alias("run"))
    exact_by_bin = exa.groupBy("run", "bin").agg(F.first("coeff", ignorenulls=True).alias("exact"))
    j = est.join(complete_runs, "run", "left_semi").join(exact_by_bin, ["run", "bin"], "left")
    covered = F.abs(F.col("coeff") - F.col("exact")) <= F.col("error")
    return j.select("run", "bin", F.col("coeff").alias("estimate"), "error", "exact", covered.alias("covered"))


def stored_profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's estimated and exact profile lines stacked with unclamped error bands."""
    p = _by_run(spark, folder)
    est = p.where(F.col("file") == "estimate.csv").select("run", "bin", "coeff", "error")
    exa = p.where(F.col("file") == "exact.csv").select("run", "bin", "coeff")
    return stack_profiles(est, exa, exact_coeff="coeff", by=("run",)).select(
        "run", "bin", "coeff", "error", "kind", "lower", "upper"
    )
