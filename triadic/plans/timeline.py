"""Jobs that follow the interaction log over time.

Two clocks exist: ``seen_at`` (when an interaction happened) and
``loaded_at`` (when its row arrived, normally the next day, sometimes days
later).  All dates are UTC calendar dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triadic.functions.binning import utc_date
from triadic.operators import exact
from triadic.operators.history import profile_history
from triadic.plans import OMEGA, TAU
from triadic.plans.interaction import links
from triadic.session import fresh_work_dir, materialize
from triadic.sources.edge_lists import written_table

# Rows loaded this many days or more after the interaction are late.
LATE_AFTER_DAYS = 2


def _valid_pairs(raw: DataFrame) -> DataFrame:
    s, d = F.col("src"), F.col("dst")
    return raw.where(s.isNotNull() & d.isNotNull() & (s != d)).select(
        F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"), "seen_at", "loaded_at"
    )


def late_rows_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC load date: rows, late rows, largest delay, and pairs first seen through a late row."""
    raw = links(spark, folder).withColumn("load_date", utc_date("loaded_at")).withColumn(
        "delay", F.datediff(F.col("load_date"), utc_date("seen_at")).cast("long")
    )
    per_load = raw.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") >= LATE_AFTER_DAYS).alias("n_late"),
        F.max("delay").alias("max_delay"),
    )
    # The row that first showed each pair: earliest seen_at, then earliest load.
    first = _valid_pairs(raw).groupBy("src", "dst").agg(F.min(F.struct("seen_at", "loaded_at")).alias("f"))
    first = first.select(
        utc_date("f.loaded_at").alias("load_date"),
        (F.datediff(utc_date("f.loaded_at"), utc_date("f.seen_at")) >= LATE_AFTER_DAYS).alias("late"),
    )
    late_new = first.where("late").groupBy("load_date").agg(F.count(F.lit(1)).alias("n_late_new_edges"))
    out = per_load.join(late_new, "load_date", "left")
    return out.select(
        "load_date", "n_rows", "n_late", "max_delay",
        F.coalesce("n_late_new_edges", F.lit(0).cast("long")).alias("n_late_new_edges"),
    )


def edge_days(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, day)``: each simple edge with the UTC date of its earliest sighting."""
    pairs = _valid_pairs(links(spark, folder))
    return pairs.groupBy("src", "dst").agg(utc_date(F.min("seen_at")).alias("day"))


def daily_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of interaction: new and cumulative edges and vertices of the simple graph."""
    days = edge_days(spark, folder)
    new_edges = days.groupBy("day").agg(F.count(F.lit(1)).alias("new_edges"))
    vertex_days = days.select(F.explode(F.array("src", "dst")).alias("id"), "day").groupBy("id").agg(F.min("day").alias("day"))
    new_vertices = vertex_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_vertices"))
    per_day = new_edges.join(new_vertices, "day", "full")
    zero = F.lit(0).cast("long")
    per_day = per_day.select("day", F.coalesce("new_edges", zero).alias("new_edges"), F.coalesce("new_vertices", zero).alias("new_vertices"))
    # One row per calendar day, so this running total is over a small table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day", "new_edges", F.sum("new_edges").over(running).alias("total_edges"),
        "new_vertices", F.sum("new_vertices").over(running).alias("total_vertices"),
    )


def daily_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of interaction: new edges, triangles closed that day, and the running total.

    A triangle closes on the latest day among its three edges.
    """
    days = edge_days(spark, folder)
    tri = exact.triangles(days, value_col="day")
    closed = tri.select(F.greatest("v_ab", "v_ac", "v_bc").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_triangles")
    )
    new_edges = days.groupBy("day").agg(F.count(F.lit(1)).alias("new_edges"))
    per_day = new_edges.join(closed, "day", "left").select(
        "day", "new_edges", F.coalesce("new_triangles", F.lit(0).cast("long")).alias("new_triangles")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("total_triangles", F.sum("new_triangles").over(running))


def daily_clustering_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The exact clustering profile of the graph as it stood at the end of each day of interaction."""
    return profile_history(materialize(edge_days(spark, folder)), TAU, OMEGA)


def merge_loads(rows: DataFrame, store: str) -> DataFrame:
    """Merges log rows into the edge table at ``store`` and returns its contacts ``(src, dst, seen_at, load_date)``.

    Each load date is a partition with its distinct contacts.  Merging a load
    again replaces its partition, so a rerun changes nothing.  All loads given
    are merged by one job; the order of loads is that of their dates.
    """
    _valid_pairs(rows).select("src", "dst", "seen_at", utc_date("loaded_at").alias("load_date")).distinct().write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(store)
    return written_table(rows.sparkSession, store, "src long, dst long, seen_at timestamp, load_date date")


def merged_edges(contacts: DataFrame) -> DataFrame:
    """The stored simple edges: ``(src, dst, first_seen, last_seen, n_observations)``."""
    return contacts.select("src", "dst", "seen_at").distinct().groupBy("src", "dst").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count(F.lit(1)).alias("n_observations"))


def merge_daily_loads(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merges the daily loads of the log into a stored edge table and reports what each load added.

    Without a ``store`` a new one is begun.  A pair is new in the earliest load
    that brings it.  Returns ``load_date, n_rows, n_edges, n_new, n_known,
    n_stored``, one row per load date of the log.
    """
    raw = links(spark, folder)
    contacts = merge_loads(raw, store or fresh_work_dir(spark, "merged-loads"))
    dates = contacts.groupBy("src", "dst").agg(F.collect_set("load_date").alias("dates"))
    added = dates.select(F.explode("dates").alias("load_date"), F.array_min("dates").alias("first")).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_edges"), F.count_if(F.col("first") == F.col("load_date")).alias("n_new"))
    loads = raw.groupBy(utc_date("loaded_at").alias("load_date")).agg(F.count(F.lit(1)).alias("n_rows")).where("load_date IS NOT NULL")
    # One row per load date from here on.
    counts = loads.join(added, "load_date", "left").fillna(0)
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("load_date", "n_rows", "n_edges", "n_new", (F.col("n_edges") - F.col("n_new")).alias("n_known"),
                         F.sum("n_new").over(so_far).alias("n_stored"))
