"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each job reads from the input tables.  Selecting them explicitly
# keeps the Parquet scan pruned to what the job needs.
TABLE_COLUMNS = {
    "links": ["src", "dst", "seen_at", "loaded_at"],
    "edge_lines": ["file_id", "line_no", "line"],
    "named_links": ["src_name", "dst_name"],
    "graph_catalog": ["graph_id", "family", "size_param", "shape_param", "created_at"],
    "graph_edges": ["graph_id", "src", "dst"],
    "profile_lines": ["file_id", "line_no", "line"],
    "random_graph_requests": ["run_id", "n", "p", "seed"],
    "lineitem": ["l_orderkey", "l_partkey"],
}

LINKS_SCHEMA = "src bigint, dst bigint, seen_at timestamp, loaded_at timestamp"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named table of ``folder``, restricted to the columns the jobs use."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
