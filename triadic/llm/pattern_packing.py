"""Packing documents into training sequences by repeated length patterns.

A pattern is a short list of piece lengths that fills one sequence.  How often
to use each pattern is a non-negative least squares fit to the histogram of
lengths, which has at most ``capacity`` entries however large the corpus is.
The fit is rounded to whole sequences; what it leaves over is packed largest
first, again by pattern.  Pieces then take their places by rank: the n-th piece
of a length goes where the plan puts the n-th piece of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from triadic.llm.common import id_of, public_id, text_of
from triadic.llm.token_ids import encoder
from triadic.session import stored

CAPACITY = 2048
# Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 250_000


def length_patterns(counts: np.ndarray, thirds: int = 16) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence exactly, as rows of lengths (0: none).

    ``counts[n]`` is the number of pieces of length ``n``.  All fillings by one
    or two lengths are listed, and for each longest length those by three whose
    second length is among ``thirds`` evenly spread ones.
    """
    capacity = len(counts) - 1
    there = np.flatnonzero(counts)
    rows = [np.array([[capacity, 0, 0]])]
    pairs = there[(there >= capacity - there) & (there < capacity)]
    rows.append(np.c_[pairs, capacity - pairs, 0 * pairs])
    for first in there[there < capacity - 1]:
        rest = capacity - first
        second = there[(there <= min(first, rest - 1)) & (2 * there >= rest)]
        second = second[counts[rest - second] > 0]
        second = second[np.linspace(0, len(second) - 1, min(thirds, len(second))).astype(int)] if len(second) else second
        rows.append(np.c_[0 * second + first, second, rest - second])
    patterns = np.concatenate(rows)
    return patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats ``x`` that minimise ``|A x - counts|``, ``A`` counting each pattern's lengths.

    Multiplicative updates: every step scales ``x`` by ``A'counts / A'A x``,
    which keeps it non-negative and never increases the error.
    """
    h = counts.astype(float).copy()
    h[0] = 0
    used = patterns > 0

    def per_pattern(values: np.ndarray) -> np.ndarray:
        return (values[patterns] * used).sum(axis=1)

    x = np.full(len(patterns), h.sum() / max(len(patterns), 1) / 3)
    target = per_pattern(h)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(h))
        made[0] = 0
        x *= target / np.maximum(per_pattern(made), 1e-12)
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(pattern, repeats)`` that place every piece of the histogram ``counts``."""
    left, plan = counts.astype(np.int64).copy(), []
    left[0] = 0

    def use(pattern: tuple[int, ...], most: int) -> None:
        needs = Counter(pattern)
        repeats = min(most, *(int(left[n]) // k for n, k in needs.items()))
        if repeats > 0:
            for n, k in needs.items():
                left[n] -= k * repeats
            plan.append((pattern, repeats))

    patterns = length_patterns(left)
    repeats = np.rint(fit_repeats(left, patterns)).astype(np.int64) if len(patterns) else np.empty(0, np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] <= 0:
            break
        use(tuple(int(n) for n in patterns[i] if n), int(repeats[i]))
    # Largest first: fill each sequence with the longest piece that still fits.
    # Each step uses up one length for good, so the steps are bounded by the
    # histogram, not by the corpus.
    while left.any():
        room, pattern, free = len(left) - 1, [], left.copy()
        while len(fits := np.flatnonzero(free[:room + 1])):
            n = int(fits[-1])
            pattern.append(n)
            free[n] -= 1
            room -= n
        use(tuple(pattern), int(left.sum()))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc, piece, length`` and more, lengths 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Only the histogram of lengths reaches the driver.  A length that many
    pieces share is ranked in groups of about ``RANKED_TOGETHER``.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places, next_rank, sequence = [], Counter(), 0
    for pattern, repeats in plan_sequences(counts):
        offset = 0
        for n in pattern:
            places.append((n, next_rank[n], next_rank[n] + repeats, sequence, offset))
            next_rank[n] += repeats
            offset += n
        sequence += repeats
    plan = spark.createDataFrame(places, "length long, low long, high long, first long, offset long")
    groups = spark.createDataFrame([(int(n), int(-(-counts[n] // RANKED_TOGETHER))) for n in np.flatnonzero(counts)],
                                   "length long, groups long")
    # Both tables are bounded by the capacity, so they are safe to broadcast.
    spread = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc", "piece"), F.col("groups"))).drop("groups")
    sizes = spread.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "group").orderBy("doc", "piece", F.xxhash64(*pieces.columns))
    ranked = spread.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "group"]).withColumn(
        "rank", F.col("rank") + F.col("earlier"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= low AND rank < high")
    return placed.select(*pieces.columns, (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Places the token ids of all documents in sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Documents end with ``end_id`` (an empty or null text is that id
    alone); only those longer than a sequence are cut.  Every row of ``docs``
    is packed, also repeated ones.  ``tokenizer`` names a file sent by
    ``send_tokenizer``.
    """
    schema = StructType([StructField("lengths", ArrayType(LongType())), StructField("sums", ArrayType(LongType()))])

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, end, step = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes(), 4 * capacity
        for texts in batches:
            pieces = [[ids[i:i + step] for i in range(0, len(ids), step)] for ids in (encode(text) + end for text in texts)]
            yield pd.DataFrame({"lengths": [[len(p) // 4 for p in ps] for ps in pieces],
                                "sums": [[zlib.crc32(p) for p in ps] for ps in pieces]})

    cut.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    made = docs.select(id_of().alias("doc"), F.pandas_udf(cut, schema)(text_of()).alias("cut"))
    pieces = stored(made.select("doc", F.posexplode(F.arrays_zip("cut.lengths", "cut.sums")).alias("piece", "cut")).select(
        "doc", "piece", (F.col("piece") * F.lit(capacity)).cast("long").alias("start"),
        F.col("cut.lengths").alias("length"), F.col("cut.sums").alias("ids_crc32")), "packing-pieces")
    return pack_pieces(pieces, capacity).select(
        public_id("doc").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
