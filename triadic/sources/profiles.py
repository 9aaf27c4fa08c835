"""Per-bin clustering profiles as CSV text.

Two layouts exist.  An estimated profile has the header ``degree,coeff,error``
and rows ``bin,coeff,error``; an exact profile has the header
``"deg","avg(ccoef)"`` and rows ``bin,coeff`` with ``NA`` for a missing
coefficient.  In both the first column is the bin id despite its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.functions.parsing import trim_blanks

ESTIMATE_HEADER = "degree,coeff,error"
EXACT_HEADER = '"deg","avg(ccoef)"'


def parse_profile_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Data lines of profile files as ``bin, coeff, error`` (the header line 1 and blank lines skipped).

    Columns are taken by position; ``NaN`` and ``NA`` coefficients are null; a
    missing third column means error 0.
    """
    text = trim_blanks(F.col(line))
    data = lines.withColumn("_text", text).where((F.col(line_no) != 1) & (F.col("_text") != ""))
    fields = F.split(F.col("_text"), ",", -1)
    raw_coeff = trim_blanks(F.get(fields, 1))
    coeff = raw_coeff.try_cast("double")
    coeff = F.when(F.upper(raw_coeff).isin("NA", "NAN") | F.isnan(coeff), None).otherwise(coeff)
    error = F.when(F.size(fields) >= 3, trim_blanks(F.get(fields, 2)).try_cast("double")).otherwise(F.lit(0.0))
    return data.select(
        "*",
        trim_blanks(F.get(fields, 0)).try_cast("long").alias("bin"),
        coeff.alias("coeff"),
        error.alias("error"),
    ).drop("_text")


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Reads profile CSV files under ``path`` as ``(file_id, bin, coeff, error)``.

    ``spark.read.text`` does not number lines, so the header is recognised by
    its text: a first field that is not an integer.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file_id"), F.col("value").alias("line"))
    first = trim_blanks(F.get(F.split(trim_blanks(F.col("line")), ",", -1), 0))
    numbered = lines.withColumn("line_no", F.when(first.try_cast("long").isNull(), F.lit(1)).otherwise(F.lit(2)))
    return parse_profile_lines(numbered).select("file_id", "bin", "coeff", "error")


def _number(col: str) -> F.Column:
    return F.col(col).cast("string")


def estimate_profile_lines(profile: DataFrame) -> DataFrame:
    """Text lines of an estimated profile, header first and bins ascending (column ``value``)."""
    body = profile.select(
        F.col("bin").alias("_order"),
        F.concat_ws(",", _number("bin"), F.coalesce(_number("coeff"), F.lit("NA")), _number("error")).alias("value"),
    )
    head = profile.sparkSession.range(1).select(F.lit(-1).cast("long").alias("_order"), F.lit(ESTIMATE_HEADER).alias("value"))
    return head.unionByName(body)


def exact_profile_lines(profile: DataFrame, coeff: str = "coeff") -> DataFrame:
    """Text lines of an exact profile, header first, ``NA`` for a missing coefficient."""
    body = profile.select(
        F.col("bin").alias("_order"),
        F.concat_ws(",", _number("bin"), F.coalesce(_number(coeff), F.lit("NA"))).alias("value"),
    )
    head = profile.sparkSession.range(1).select(F.lit(-1).cast("long").alias("_order"), F.lit(EXACT_HEADER).alias("value"))
    return head.unionByName(body)


def write_profile_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes one profile as a single ordered text file inside the folder ``path``.

    A profile has one line per degree bin, at most about ``tau + 45`` lines,
    so it is gathered into one task to keep the lines in order.
    """
    lines.coalesce(1).sortWithinPartitions("_order").select("value").write.mode(mode).text(path)
