"""String-labelled edge tables: hashing labels to 64-bit vertex ids.

Ids are the first 8 bytes (little-endian, signed) of the MD5 digest of the
trimmed UTF-8 label.  Distinct labels can collide; at a billion labels the
chance of any collision is about 3%, and ``label_hash_collisions`` finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triadic.functions.hashing import label_id, trim_controls


def hash_vertex_ids(df: DataFrame, src: str = "src_name", dst: str = "dst_name") -> DataFrame:
    """Adds long ids ``src`` and ``dst`` for the two label columns, row by row."""
    return df.select(
        F.col(src).alias("src_name"), F.col(dst).alias("dst_name"),
        label_id(src).alias("src"), label_id(dst).alias("dst"),
    )


def named_vertex_dictionary(df: DataFrame, src: str = "src_name", dst: str = "dst_name") -> DataFrame:
    """``(id, label, n_rows)``: one row per distinct trimmed label and the rows it appears in."""
    trimmed = df.select(trim_controls(src).alias("a"), trim_controls(dst).alias("b"))
    per_row = trimmed.select(F.explode(F.array_distinct(F.array_compact(F.array("a", "b")))).alias("label"))
    counts = per_row.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(label_id("label").alias("id"), "label", "n_rows")


def label_hash_collisions(df: DataFrame, src: str = "src_name", dst: str = "dst_name") -> DataFrame:
    """``(id, label_a, label_b)`` for distinct labels of the edges that share an id."""
    trimmed = df.select(trim_controls(src).alias("a"), trim_controls(dst).alias("b"))
    labels = trimmed.select(F.explode(F.array_compact(F.array("a", "b"))).alias("label")).distinct()
    return labels_sharing_ids(labels.select(label_id("label").alias("id"), "label"))


def labels_sharing_ids(ided: DataFrame) -> DataFrame:
    """Pairs of distinct labels with one id in ``(id, label)``, ``label_a < label_b`` in UTF-8 byte order.

    Only ids held by two or more labels reach the pairing join, and ids shared
    by several labels are as rare as 64-bit collisions, so the join's input
    stays tiny.
    """
    shared = ided.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("id")
    hit = ided.join(shared, "id", "left_semi")
    left = hit.select("id", F.col("label").alias("label_a"))
    right = hit.select("id", F.col("label").alias("label_b"))
    pairs = left.join(right, "id").where(F.encode("label_a", "UTF-8") < F.encode("label_b", "UTF-8"))
    return pairs.select("id", "label_a", "label_b")
