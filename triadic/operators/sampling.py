"""Degree-binned wedge sampling.

Each degree bin of a graph receives about ``k`` wedge samples, shared among
its vertices in proportion to the wedges each one centers.  All randomness is
a pure function of ``(seed, row keys)`` (see ``unit_hash``), so results do not
depend on partitioning, row order or retries.

Steps, each a DataFrame operator:

1. ``sample_centers``: quota ``q = min(w, w*k/P)`` per vertex, rounded up with
   probability equal to its fraction (``w`` the vertex's wedges, ``P`` its
   bin's).  A bin with ``P <= k`` gets ``q = w`` everywhere: it is enumerated.
2. ``sampled_neighbors``: every neighbour of a sampled center gets a position
   ``0..d-1`` in a seeded random order.
3. ``sample_wedges``: slot ``j`` of ``q`` owns the pair indexes
   ``[j*w/q, (j+1)*w/q)`` and draws one of them; an index ``m`` decodes to the
   neighbour positions ``i = m mod d`` and ``(i + 1 + m div d) mod d``, a
   one-to-one map of ``0..w-1`` onto unordered pairs.  Slots never overlap, so
   the pairs are distinct, and no center's pairs are ever enumerated.  Where a
   center's neighbours fit in one row, its pairs are read from that row, so
   drawn wedges are not shuffled until their closing edge is looked up.
4. ``close_wedges``: a wedge is closed when its outer vertices are adjacent.

Internally every step carries a ``seed`` column, so one plan can run the
estimator for many seeds at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triadic.functions.binning import degree_bin, wedge_count
from triadic.functions.hashing import UNIT_HASH_SCALE, unit_hash
from triadic.operators.degree import degrees
from triadic.operators.edges import symmetrize
from triadic.session import shuffle_width

# Sample slots expanded per row once a quota has been spread over tasks.
SLOT_CHUNK = 4096
# Neighbours of one center that are ranked together.
BUCKET_NEIGHBORS = 4096
# Centers with up to this many neighbours have them in one row (about 2 MB at most).
LISTED_NEIGHBORS = 65536


def _seed_column(seeds: int | Sequence[int]) -> Column:
    if isinstance(seeds, int):
        return F.lit(seeds).cast("long").alias("seed")
    return F.explode(F.array(*[F.lit(int(s)).cast("long") for s in seeds])).alias("seed")


def edge_triplets(edges: DataFrame, vertex_table: DataFrame, by: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Each edge with the records of both its ends: every column of ``vertex_table`` as ``src_<name>`` and ``dst_<name>``.

    ``vertex_table`` has one row per ``id`` (and ``by``) with any further
    columns.  Edges whose ends have no record are kept, with nulls.  A hub makes
    one join key hot; adaptive execution splits its partition, or sends the
    vertex table to all tasks when its measured size is small.  A join hint on
    ``vertex_table`` holds for both ends.  Columns of ``edges`` named in
    ``carried`` come last.
    """
    fields = [c for c in vertex_table.columns if c not in (*by, "id")]
    t = edges.select(*by, "src", "dst", *carried)
    for end in ("src", "dst"):
        record = vertex_table.select(*by, F.col("id").alias(end), *[F.col(f"`{c}`").alias(f"{end}_{c}") for c in fields])
        t = t.join(record, [*by, end], "left")
    return t.select(*by, "src", "dst", *[F.col(f"`{end}_{c}`") for c in fields for end in ("src", "dst")], *carried)


def bin_wedge_totals(degree_table: DataFrame, tau: int, omega: float, by: Sequence[str]) -> DataFrame:
    """``(by, bin, n_vertices, n_wedges)``; at most about ``tau + 45`` rows per graph."""
    t = degree_table.groupBy(*by, degree_bin("degree", tau, omega).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_vertices"), F.sum(wedge_count("degree")).alias("n_wedges")
    )
    # One graph has a bounded number of bins (ids grow with ln(degree)), so the
    # table is safe to broadcast; with graph keys it grows with the graph count
    # and must not be gathered in the driver.
    return t.hint("merge") if by else F.broadcast(t)


def centers_with_quota(degree_table: DataFrame, k: int, tau: int, omega: float, seeds: int | Sequence[int],
                       by: Sequence[str]) -> DataFrame:
    """Per seed and vertex: ``degree, bin, wedges, bin_wedges, n_samples``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    bins = bin_wedge_totals(degree_table, tau, omega, by).select(*by, "bin", F.col("n_wedges").alias("bin_wedges"))
    binned = degree_table.select(
        *by, "id", "degree", degree_bin("degree", tau, omega).alias("bin"), wedge_count("degree").alias("wedges")
    )
    c = binned.join(bins, [*by, "bin"]).select("*", _seed_column(seeds))
    c = c.withColumn("_draw", unit_hash(F.col("seed"), "round", F.col("id")))
    # q = floor(w*k/P) plus one with probability frac(w*k/P), capped at w.
    # w*k is exact in 64 bits while w <= LONG_MAX/k; beyond that (degrees
    # near 4*10^7 at k = 10^4) it is formed in decimal(38,0).  The uniform draw
    # is compared with the fraction itself, so bins of any size round alike.
    safe = (2**63 - 1) // (int(k) + 1)
    wk_long = f"(wedges * {int(k)}L)"
    wk_dec = f"(CAST(wedges AS DECIMAL(38,0)) * {int(k)})"
    below = f"_draw / {float(UNIT_HASH_SCALE)}D < CAST({{}} % bin_wedges AS DOUBLE) / bin_wedges"
    quota = F.expr(
        f"""CASE WHEN degree < 2 THEN 0L
             WHEN wedges <= {safe}L THEN least(wedges, {wk_long} DIV bin_wedges + IF({below.format(wk_long)}, 1L, 0L))
             ELSE least(wedges, CAST({wk_dec} DIV bin_wedges AS BIGINT) + IF({below.format(wk_dec)}, 1L, 0L))
             END"""
    )
    return c.withColumn("n_samples", quota).drop("_draw")


def sample_centers(edges: DataFrame, k: int = 10000, tau: int = 1000, omega: float = 2, seed: int = 123456,
                   by: Sequence[str] = ()) -> DataFrame:
    """``(id, degree, bin, bin_wedges, n_samples, sampled)`` for every vertex."""
    c = centers_with_quota(degrees(edges, by), k, tau, omega, seed, by)
    return c.select(*by, "id", "degree", "bin", "bin_wedges", "n_samples", (F.col("n_samples") >= 1).alias("sampled"))


def rank_neighbors(edges: DataFrame, centers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(seed, id, pos, neighbor)``: the neighbours of sampled centers at seeded random positions ``0..d-1``.

    ``centers`` needs ``seed, id, degree, n_samples``.  Edges that touch no
    sampled center are dropped first.  The order is by ``(unit_hash(seed,
    'nbr', id, neighbor), neighbor)``.  Each center's hash range is cut into
    buckets of about ``BUCKET_NEIGHBORS`` rows (one for a small center); the
    rows are dealt out by center and bucket, ranked there, and shifted by the
    sizes of the center's earlier buckets.  So a hub is ranked by many tasks.
    """
    keys = [*by, "seed", "id"]
    sampled = centers.where(F.col("n_samples") >= 1).select(*keys, "degree")
    ends = edges.select(*by, F.inline(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("neighbor")),
                                              F.struct(F.col("dst").alias("id"), F.col("src").alias("neighbor")))))
    rows = ends.join(sampled, [*by, "id"]).withColumn("_h", unit_hash(F.col("seed"), "nbr", F.col("id"), F.col("neighbor")))
    # Bucket width ceil(2^52 / buckets); integer division keeps the hash order.
    buckets = f"((degree + {BUCKET_NEIGHBORS - 1}L) DIV {BUCKET_NEIGHBORS}L)"
    width = f"(({UNIT_HASH_SCALE}L + {buckets} - 1) DIV {buckets})"
    rows = rows.select(*keys, "neighbor", "_h", F.expr(f"_h DIV {width}").alias("_bucket")).repartition(*keys, "_bucket")
    sizes = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0).cast("long")).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("_h", "neighbor")
    ranked = rows.withColumn("_local", F.row_number().over(within) - 1)
    return ranked.join(offsets, [*keys, "_bucket"]).select(
        *keys, (F.col("_local") + F.col("_offset")).cast("long").alias("pos"), "neighbor")


def wedge_picks(centers: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per sample slot of each center: neighbour positions ``(pos_a, pos_b)`` of its pair.

    ``centers`` needs ``seed, id, degree, wedges, n_samples``.  Quotas are cut
    into chunks of at most ``SLOT_CHUNK`` slots, and the chunks are dealt out
    before they are expanded, so a center with a large quota expands in
    parallel.
    """
    cols = [*by, "seed", "id", "degree", "wedges", "n_samples"]
    chunks = centers.where(F.col("n_samples") >= 1).select(
        *cols,
        F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n_samples - 1) DIV {SLOT_CHUNK}L"))).alias("_chunk"),
    ).repartition(shuffle_width(centers.sparkSession), *by, "seed", "id", "_chunk")
    slots = chunks.select(
        *cols,
        F.explode(F.sequence(F.col("_chunk") * SLOT_CHUNK,
                             F.least(F.col("n_samples"), (F.col("_chunk") + 1) * SLOT_CHUNK) - 1)).alias("slot"),
    )
    return _with_positions(slots).select(*by, "seed", "id", "degree", "pos_a", "pos_b")


def _with_positions(slots: DataFrame) -> DataFrame:
    """Adds the neighbour positions ``pos_a`` and ``pos_b`` of the pair that each ``slot`` of a center draws."""
    slots = slots.withColumn("_draw", unit_hash(F.col("seed"), "pick", F.col("id"), F.col("slot")))
    # Slot j owns pair indexes [j*w div q, (j+1)*w div q); j*w <= (k+1)*w.
    lo_long, hi_long = "(slot * wedges) DIV n_samples", "((slot + 1) * wedges) DIV n_samples"
    lo_dec = "CAST(CAST(slot AS DECIMAL(38,0)) * wedges DIV n_samples AS BIGINT)"
    hi_dec = "CAST(CAST(slot + 1 AS DECIMAL(38,0)) * wedges DIV n_samples AS BIGINT)"
    safe = "(9223372036854775807L DIV (n_samples + 1))"
    pick = F.expr(
        f"""CASE WHEN wedges <= {safe} THEN {lo_long} + pmod(_draw, {hi_long} - {lo_long})
             ELSE {lo_dec} + pmod(_draw, {hi_dec} - {lo_dec}) END"""
    )
    slots = slots.withColumn("_m", pick)
    pos_a = F.pmod(F.col("_m"), F.col("degree"))
    pos_b = F.pmod(pos_a + F.lit(1) + F.expr("_m DIV degree"), F.col("degree"))
    return slots.withColumns({"pos_a": pos_a, "pos_b": pos_b})


def _wedges_of_listed(ends: DataFrame, centers: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(seed, center, center_degree, va, vb)``: wedges of ``centers``, whose neighbours are in ``ends``, ``(id, neighbor)``.

    Neighbours are put in a seed's order, and pairs drawn, within the row.
    """
    lists = ends.groupBy(*by, "id").agg(F.collect_list("neighbor").alias("_neighbors"))
    ranked = F.sort_array(F.transform("_neighbors", lambda n: F.struct(
        unit_hash(F.col("seed"), "nbr", F.col("id"), n).alias("h"), n.alias("neighbor"))))
    # Without the hint, Spark may take the lists for small and send them all through the driver.
    rows = centers.select(*by, "seed", "id", "degree", "wedges", "n_samples").join(lists.hint("merge"), [*by, "id"])
    slots = rows.select(*by, "seed", "id", "degree", "wedges", "n_samples", ranked.alias("_ranked")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_samples") - 1)).alias("slot"))
    va, vb = (F.get("_ranked", F.col(pos).cast("int"))["neighbor"] for pos in ("pos_a", "pos_b"))
    return _with_positions(slots).select(*by, "seed", F.col("id").alias("center"), F.col("degree").alias("center_degree"), va.alias("va"), vb.alias("vb"))


def _wedges_of_hubs(edges: DataFrame, centers: DataFrame, hubs: DataFrame, seed: int, by: Sequence[str]) -> DataFrame:
    """The same for ``centers`` that are ``hubs``: many tasks rank the neighbours of one.

    They are ranked once, in the order of ``seed``, and the draws of all seeds
    use that order: every pair stays equally likely.  Both lookups of a pair
    read the same ranked neighbours on the same columns, so the second one
    reuses the first one's shuffle.
    """
    keys = [*by, "id"]
    positions = rank_neighbors(edges, hubs.select("*", _seed_column(seed), F.lit(1).alias("n_samples")), by).drop("seed")
    w = wedge_picks(centers, by).withColumnRenamed("pos_a", "pos").join(positions, [*keys, "pos"]).select(
        *keys, "seed", "degree", F.col("pos_b").alias("pos"), F.col("neighbor").alias("va"))
    return w.join(positions, [*keys, "pos"]).select(
        *by, "seed", F.col("id").alias("center"), F.col("degree").alias("center_degree"), "va", F.col("neighbor").alias("vb"))


def draw_wedges(edges: DataFrame, degree_table: DataFrame, k: int, tau: int, omega: float,
                seeds: int | Sequence[int], by: Sequence[str]) -> DataFrame:
    """Sampled wedges ``(seed, center, v1, v2, center_degree)``, ``v1 < v2``."""
    centers = centers_with_quota(degree_table, k, tau, omega, seeds, by).where("n_samples >= 1")
    large = F.col("degree") > LISTED_NEIGHBORS
    # There are at most 2 * edges / LISTED_NEIGHBORS of them.
    hubs = degree_table.where(large).select(*by, "id", "degree")
    # Each edge is shuffled once to either end, whatever the number of seeds and samples.
    ends = symmetrize(edges, by).toDF(*by, "id", "neighbor").join(F.broadcast(hubs.drop("degree")), [*by, "id"], "left_anti")
    w = _wedges_of_listed(ends.repartition(shuffle_width(edges.sparkSession), *by, "id"), centers.where(~large), by)
    if not hubs.isEmpty():
        first = seeds if isinstance(seeds, int) else seeds[0]
        w = w.unionByName(_wedges_of_hubs(edges, centers.where(large), hubs, first, by))
    return _in_order(w, by)


def draw_wedges_in_place(edges: DataFrame, degree_table: DataFrame, k: int, tau: int, omega: float,
                         seeds: int | Sequence[int], by: Sequence[str]) -> DataFrame:
    """The wedges of ``draw_wedges`` for graphs of at most ``LISTED_NEIGHBORS`` edges, each drawn where its graph lies.

    ``edges`` and ``degree_table`` must be partitioned by ``by`` alone and into
    the same number of partitions; the wedges are then, too.
    """
    centers = centers_with_quota(degree_table, k, tau, omega, seeds, by).where("n_samples >= 1")
    return _in_order(_wedges_of_listed(symmetrize(edges, by).toDF(*by, "id", "neighbor"), centers, by), by)


def _in_order(wedges: DataFrame, by: Sequence[str]) -> DataFrame:
    return wedges.select(*by, "seed", "center", F.least("va", "vb").alias("v1"), F.greatest("va", "vb").alias("v2"), "center_degree")


def sampled_neighbors(edges: DataFrame, centers: DataFrame, seed: int = 123456, by: Sequence[str] = ()) -> DataFrame:
    """``(id, pos, neighbor, neighbor_degree)`` for every neighbour of every sampled center.

    ``centers`` is the result of ``sample_centers``.
    """
    ranked = rank_neighbors(edges, centers.select("*", _seed_column(seed)), by)
    degree_of = degrees(edges, by).select(*by, F.col("id").alias("neighbor"), F.col("degree").alias("neighbor_degree"))
    return ranked.join(degree_of, [*by, "neighbor"]).select(*by, "id", "pos", "neighbor", "neighbor_degree")


def sample_wedges(edges: DataFrame, k: int = 10000, tau: int = 1000, omega: float = 2, seed: int = 123456,
                  by: Sequence[str] = ()) -> DataFrame:
    """``(center, v1, v2, center_degree, v1_degree, v2_degree)``: each center's quota of distinct wedges."""
    degree_table = degrees(edges, by)
    w = draw_wedges(edges, degree_table, k, tau, omega, seed, by)
    for end in ("v1", "v2"):
        w = w.join(degree_table.select(*by, F.col("id").alias(end), F.col("degree").alias(f"{end}_degree")), [*by, end])
    return w.select(*by, "center", "v1", "v2", "center_degree", "v1_degree", "v2_degree")


def close_wedges(wedges: DataFrame, edges: DataFrame, tau: int = 1000, omega: float = 2, by: Sequence[str] = ()) -> DataFrame:
    """``wedges`` with ``bin`` (the center's) and ``closed`` (outer vertices adjacent in ``edges``)."""
    closing = edges.select(*by, F.col("src").alias("v1"), F.col("dst").alias("v2"), F.lit(True).alias("closed"))
    return wedges.join(closing, [*by, "v1", "v2"], "left").select(
        *wedges.columns,
        degree_bin("center_degree", tau, omega).alias("bin"),
        F.coalesce(F.col("closed"), F.lit(False)).alias("closed"),
    )
