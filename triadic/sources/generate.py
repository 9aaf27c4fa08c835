"""Erdős–Rényi random edge tables.

For a request ``(n, p, seed)`` every pair ``0 <= src < dst <= n`` is an edge
independently with probability ``p``.  Pairs are numbered ``0..n(n+1)/2 - 1``,
and the number of pairs from one edge to the next follows a geometric
distribution, so seeded jumps lead from edge to edge without looking at the
pairs in between: the work grows with the edges, not with the pairs.

The numbers are cut into chunks with about ``CHUNK_EDGES`` edges each, and every
chunk has jumps of its own.  Only chunks are shuffled, one short row each.  The
jumps depend only on the request and the chunk, never on the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triadic.functions.hashing import UNIT_HASH_SCALE, unit_hash
from triadic.session import shuffle_width

CHUNK_EDGES = 1024
# Chunks that are listed from one row.
CHUNK_GROUP = 1 << 16
# Jumps drawn per chunk.  A chunk has more edges than this with a chance below
# 1 in 10**25, which is less than that of a memory error on the way.
CHUNK_JUMPS = CHUNK_EDGES + 12 * math.isqrt(CHUNK_EDGES) + 32


def erdos_renyi(requests: DataFrame, run: str = "run_id") -> DataFrame:
    """``(run_id, src, dst)`` edges for every request row ``(run_id, n, p, seed)``; ``n`` up to 3 billion.

    No edge comes twice, and the same request always gives the same edges.
    ``p = 0`` gives none and ``p = 1`` every pair.  Repeated rows are one
    request.
    """
    pairs = F.expr("CAST(CAST(n AS DECIMAL(38,0)) * (n + 1) DIV 2 AS BIGINT)")
    rows = requests.select(F.col(run).alias("run_id"), "p", "seed", pairs.alias("_pairs")).where("_pairs > 0 AND p > 0").distinct()
    rows = rows.withColumn("_step", F.least(F.col("_pairs"), F.ceil(F.least(F.lit(CHUNK_EDGES) / F.col("p"), F.col("_pairs").cast("double")))))
    rows = rows.withColumn("_chunks", F.expr("(_pairs - 1) DIV _step + 1"))
    width = shuffle_width(requests.sparkSession)
    groups = rows.select("*", F.explode(F.expr(f"sequence(0L, _chunks - 1, {CHUNK_GROUP}L)")).alias("_group")).repartition(width, "run_id", "_group")
    chunks = groups.select("run_id", "p", "seed", "_pairs", "_step", F.explode(
        F.expr(f"sequence(_group, least(_chunks, _group + {CHUNK_GROUP}L) - 1)")).alias("_chunk")).repartition(width, "run_id", "_chunk")

    # A jump is longer than k pairs with probability (1 - p)**k.
    jumps = chunks.withColumn("_jump", F.explode(F.sequence(F.lit(1), F.lit(CHUNK_JUMPS))))
    draw = (unit_hash("seed", "jump", "_chunk", "_jump") + 1) / F.lit(float(UNIT_HASH_SCALE))
    skipped = F.when(F.col("p") < 1, F.floor(F.least(F.log(draw) / F.log1p(-F.col("p")), F.col("_step").cast("double")))).otherwise(F.lit(0))
    so_far = Window.partitionBy("run_id", "_chunk", "p", "seed", "_pairs").orderBy("_jump").rowsBetween(Window.unboundedPreceding, 0)
    reached = jumps.withColumn("_at", F.try_sum(skipped + 1).over(so_far) - 1).where("_at < _step")
    found = reached.select("run_id", "_pairs", (F.col("_chunk") * F.col("_step") + F.col("_at")).alias("_t")).where("_t < _pairs")

    # Pair number t -> (src, dst): dst is the largest j with j(j-1)/2 <= t.  The
    # double square root is off by at most one; both corrections are taken from
    # the first guess.
    guess = F.floor((F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(8.0) * F.col("_t").cast("double"))) / 2.0).cast("long")
    placed = found.withColumn("_g", guess).withColumn(
        "_j", F.expr("_g - IF(_g * (_g - 1) DIV 2 > _t, 1L, 0L) + IF((_g + 1) * _g DIV 2 <= _t, 1L, 0L)"))
    return placed.select("run_id", F.expr("_t - _j * (_j - 1) DIV 2").alias("src"), F.col("_j").alias("dst"))
