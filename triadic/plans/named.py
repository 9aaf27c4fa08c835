"""Jobs on the string-labelled edge table ``named_links``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.functions.hashing import trim_controls
from triadic.operators import edges, exact, labels
from triadic.sources.tables import read_table


def named_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "named_links")


def named_link_ids(spark: SparkSession, folder: str) -> DataFrame:
    return labels.hash_vertex_ids(named_links(spark, folder))


def named_label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return labels.named_vertex_dictionary(named_links(spark, folder))


def named_label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_hash_collisions(named_links(spark, folder))


def named_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, wedges, triangles and transitivity of the graph of hashed labels.

    Rows with a null or empty (after trimming) label on either side are dropped.
    """
    raw = named_links(spark, folder)
    usable = raw.where(
        F.col("src_name").isNotNull() & F.col("dst_name").isNotNull()
        & (trim_controls("src_name") != "") & (trim_controls("dst_name") != "")
    )
    g = edges.simplify(labels.hash_vertex_ids(usable))
    return exact.graph_totals(g).select(
        "n_vertices", "n_edges", "n_wedges", "triangles", "coeff"
    )
