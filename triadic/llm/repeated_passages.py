"""Removing every passage that occurs more than once in a corpus, by sorting suffixes.

Sorting all suffixes of a corpus would move each byte ``WINDOW`` times.  Most
positions need no sorting, because a window that occurs twice has the same
smallest ``GRAM``-byte string (by hash) at the same place both times:

1. Every window is assigned to that string, its anchor.  Consecutive windows
   share anchors, so a text has one run of windows per 75 bytes or so.
2. Anchors that occur once are done.  Runs with equal text are one entry.
3. Entries around a common anchor are sorted as suffixes; the order tells which
   of their windows repeat.  An anchor with very many entries is first divided
   by the text next to it, see ``widened``.
4. Documents lose the bytes that repeated windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from triadic.llm.common import free_name, id_of, text_of
from triadic.llm.suffix_order import shared_windows
from triadic.session import stored

WINDOW, GRAM = 200, 48
# Entries that are sorted in one task.
SORTED_TOGETHER = 5000

_random = np.random.default_rng(11)
BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = [np.uint64(f) * np.uint64(2) + np.uint64(1) for f in _random.integers(0, 2**63, 6, dtype=np.uint64)]


def gram_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every ``GRAM``-byte string, built from those of 1, 2, 4, ... 32 bytes."""
    sums, width = BYTE_VALUES[np.frombuffer(raw, np.uint8)], 1
    for factor in FACTORS[:5]:
        if width == 16:
            sixteen = sums
        sums = sums[:-width] * factor + sums[width:]
        width *= 2
    sums = sums[:len(sums) - 16] * FACTORS[5] + sixteen[32:]
    return (sums ^ (sums >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def anchored_runs(raw: bytes) -> tuple[np.ndarray, ...]:
    """``anchor hash, text hash, start, length, anchor offset`` of every run of windows that share an anchor.

    A run of length ``n`` has ``n + 1`` windows, which begin at ``start`` and after.
    """
    if len(raw) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    grams = gram_hashes(raw)
    place = np.uint64(0xFFFFFFFF)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, span = WINDOW - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    anchors = (least & place).astype(np.int64)
    starts = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1]
    ends = np.r_[starts[1:] - 1, len(anchors) - 1]
    at = anchors[starts]
    texts = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), (ends + WINDOW).tolist())),
                        np.uint64, len(starts))
    return grams[at].view(np.int64), texts.view(np.int64), starts, ends - starts, at - starts


def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for low in range(0, len(rows), 500):
            part = rows.iloc[low:low + 500]
            runs = [anchored_runs(text.encode()) for text in part["text"]]
            columns = [np.concatenate(c) for c in zip(*runs)]
            yield pd.DataFrame({"row": np.repeat(part["row"].to_numpy(), [len(r[0]) for r in runs]),
                                **dict(zip(("anchor", "content", "start", "length", "at"), columns))})


def sort_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts the entries of each group; rows arrive ordered by group."""
    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        out, group = [], rows["part"].to_numpy()
        texts, at = rows["text"].tolist(), rows["at"].tolist()
        names = list(zip(rows["anchor"].tolist(), rows["content"].tolist()))
        bounds = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)].tolist()
        for low, high in zip(bounds, bounds[1:]):
            out += {(*names[low + i], a, b) for i, a, b in shared_windows(texts[low:high], at[low:high], WINDOW)}
        return pd.DataFrame(out, columns=["anchor", "content", "low", "high"], dtype="int64")

    waiting = None
    for rows in batches:
        rows = rows if waiting is None else pd.concat([waiting, rows])
        last = rows["part"].to_numpy() == rows["part"].iloc[-1] if len(rows) else np.empty(0, bool)
        waiting = rows[last]
        yield solved(rows[~last])
    if waiting is not None:
        yield solved(waiting)


def widened(parts: DataFrame) -> DataFrame:
    """Divides groups of entries by more of the text around their anchors.

    All entries of a group agree from ``left`` bytes before the anchor to
    ``right`` after its beginning.  A window around that stretch has some bytes
    outside it, of which at least half lie on one side.  So two entries that
    share the window also agree on that half, on the left or on the right, and
    meet again in a group for either.  After at most eight divisions the
    stretch is the window itself.
    """
    half = F.expr(f"CAST(({WINDOW} - left - right + 1) div 2 AS INT)")
    rest = F.lit(WINDOW) - F.col("left") - F.col("right") - half + 1
    sides = F.array(F.struct((F.col("left") + half).alias("left"), F.col("right").alias("right")),
                    F.struct(F.col("left").alias("left"), (F.col("right") + rest).alias("right")))
    split = parts.select("anchor", "content", "at", "text", F.inline(sides)).where("left <= at AND right <= octet_length(text) - at")
    core = F.substring("text", F.col("at") - F.col("left") + 1, F.col("left") + F.col("right"))
    return sized(split.withColumn("part", F.concat_ws("-", F.sha2(core, 256), "anchor", "left")))


def sized(parts: DataFrame) -> DataFrame:
    """``parts`` with ``entries``, the number of rows of their group; groups of one are left out."""
    many = stored(parts.groupBy("part").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1"), "passage-groups")
    return stored(parts.drop("entries").join(many, "part"), "passage-parts")


def compared_windows(parts: DataFrame, together: int) -> DataFrame:
    """``(anchor, content, low, high)``: the windows that entries of a group share.

    Groups of up to ``together`` entries are sorted in one task; larger ones are
    divided until they are small enough, or all their entries share one window.
    """
    found = None
    while True:
        whole = F.col("left") + F.col("right") == WINDOW
        small = parts.where(~whole & (F.col("entries") <= together)).select("part", "anchor", "content", "at", "text")
        results = small.repartition("part").sortWithinPartitions("part").mapInPandas(
            sort_entries, "anchor long, content long, low long, high long").unionByName(
            parts.where(whole).select("anchor", "content", F.col("left").cast("long").alias("low"), F.col("left").cast("long").alias("high")))
        found = results if found is None else found.unionByName(results)
        large = parts.where(~whole & (F.col("entries") > together))
        if large.isEmpty():
            return found
        parts = widened(large)


def repeated_spans(docs: DataFrame, together: int = SORTED_TOGETHER) -> DataFrame:
    """``(row, begins, ends)``: the byte ranges covered by repeated windows, for rows that have any.

    ``docs`` has ``row`` (a long that tells rows apart) and ``text``; up to
    ``together`` entries are sorted in one task.
    """
    runs = stored(docs.mapInPandas(find_runs, "row long, anchor long, content long, start long, length long, at long")
                  .select("row", "anchor", "content", F.col("start").cast("int"), F.col("length").cast("short"), F.col("at").cast("short")),
                  "window-runs")
    # Stored, so that the join can split an anchor that many runs share.
    again = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    runs = stored(runs.join(again, "anchor", "left_semi"), "repeated-anchors")
    entries = stored(runs.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min_by("start", "row").alias("start"),
        F.first("length").alias("length"), F.first("at").alias("at")), "passage-entries")
    everywhere = entries.where("n > 1").select("anchor", "content", (F.col("at") - F.col("length")).cast("long").alias("low"),
                                               F.col("at").cast("long").alias("high"))
    varied = stored(entries.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1"), "varied-anchors")

    # One text per entry, cut from the first document that has it.
    wanted = entries.join(varied, "anchor").groupBy("row").agg(
        F.collect_list(F.struct("anchor", "content", "start", "length", "at", "different")).alias("cuts"))
    raw = F.col("text").cast("binary")
    cut = (docs.join(wanted.hint("shuffle_hash"), "row").select(raw.alias("raw"), F.explode("cuts").alias("c"))
           .select("c.*", F.substring("raw", F.col("c.start") + 1, F.col("c.length") + WINDOW).alias("text")))
    cut = stored(cut.drop("start", "length"), "passage-texts")
    parts = cut.select(F.col("anchor").cast("string").alias("part"), "anchor", "content", "at", "text", F.lit(0).alias("left"),
                       F.lit(GRAM).alias("right"), F.col("different").alias("entries"))
    repeated = stored(everywhere.unionByName(compared_windows(parts, together)), "repeated-windows")
    anchor = F.col("start") + F.col("at")
    return runs.join(repeated, ["anchor", "content"]).select(
        "row", F.struct((anchor - F.col("high")).cast("long").alias("begin"), (anchor - F.col("low") + WINDOW).cast("long").alias("end")).alias("span")
    ).groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans")).select(
        "row", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))


def remaining(raw: bytes, begins: np.ndarray | None, ends: np.ndarray | None) -> tuple[bytes, int]:
    """The bytes outside all ranges (sorted by begin), and how many separate stretches the ranges cover."""
    if begins is None or not len(begins):
        return raw, 0
    reach = np.maximum.accumulate(ends)
    first = np.r_[True, begins[1:] > reach[:-1]]
    lows, highs = begins[first], reach[np.r_[first[1:], True]]
    edges = zip([0, *highs.tolist()], [*lows.tolist(), len(raw)])
    return b"".join(raw[a:b] for a, b in edges), len(lows)


def remove_repeated_passages(docs: DataFrame, together: int = SORTED_TOGETHER) -> DataFrame:
    """``docs`` with a struct column ``passages``: ``n_bytes, n_removed, n_spans, kept_text, kept_sha256``.

    A byte is removed when it lies in a string of ``WINDOW`` bytes that also
    starts anywhere else in the corpus, in the same text or another; strings
    are judged on the input, so all their occurrences go.  Matches do not cross
    texts.  Up to ``together`` entries are sorted in one task; this changes no
    result.  ``n_spans`` counts the stretches removed.  ``kept_text`` has
    characters that lost some of their bytes replaced by U+FFFD; the checksum
    is of the exact bytes.  Null texts are empty.
    """
    name = free_name(docs, "passages")
    row = F.xxhash64(id_of(), text_of())
    spans = repeated_spans(docs.select(row.alias("row"), text_of().alias("text")), together)
    found, clip = free_name(docs, "spans"), StructType([
        StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
        StructField("kept_text", StringType()), StructField("kept_sha256", StringType())])

    def cut_out(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            out = []
            for raw, begins, ends in zip(*columns):
                kept, n = remaining(raw, begins, ends)
                out.append((len(raw), len(raw) - len(kept), n, kept.decode("utf-8", "replace"), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=clip.names)

    cut_out.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    ranges = F.col(found)
    joined = docs.join(spans.select(F.struct("*").alias(found)).hint("shuffle_hash"), row == ranges["row"], "left")
    return joined.select(*[docs[f"`{c}`"] for c in docs.columns],
                         F.pandas_udf(cut_out, clip)(text_of().cast("binary"), ranges["begins"], ranges["ends"]).alias(name))
