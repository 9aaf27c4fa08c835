"""Putting estimated and exact per-bin profiles side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_profiles(estimate: DataFrame, exact: DataFrame, exact_coeff: str = "weighted_coeff",
                   by: Sequence[str] = ()) -> DataFrame:
    """``(bin, coeff, error, kind, lower, upper)``: both profiles in one table.

    ``estimate`` needs ``bin, coeff, error``; the exact profile contributes
    ``exact_coeff`` with error 0.  The band ``coeff +/- error`` is unclamped
    and null where the coefficient is.
    """
    est = estimate.select(*by, "bin", "coeff", F.col("error").cast("double").alias("error"), F.lit("estimate").alias("kind"))
    exa = exact.select(*by, "bin", F.col(exact_coeff).alias("coeff"), F.lit(0.0).alias("error"), F.lit("exact").alias("kind"))
    both = est.unionByName(exa)
    return both.select(
        "*", (F.col("coeff") - F.col("error")).alias("lower"), (F.col("coeff") + F.col("error")).alias("upper")
    )


def check_coverage(estimate: DataFrame, exact: DataFrame, exact_coeff: str = "weighted_coeff",
                   by: Sequence[str] = ()) -> DataFrame:
    """Per estimated bin: ``(bin, estimate, exact, error, covered)`` with ``covered = |estimate - exact| <= error``."""
    est = estimate.select(*by, "bin", F.col("coeff").alias("estimate"), "error")
    exa = exact.select(*by, "bin", F.col(exact_coeff).alias("exact"))
    j = est.join(exa, [*by, "bin"], "left")
    covered = F.abs(F.col("estimate") - F.col("exact")) <= F.col("error")
    return j.select(*by, "bin", "estimate", "exact", "error", covered.alias("covered"))
