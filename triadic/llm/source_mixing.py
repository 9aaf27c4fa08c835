"""Mixing the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triadic.llm.common import WORD, free_name, id_of, text_of
from triadic.session import stored


# Sets of draws that each source chooses from.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeat: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order (null last) take the weights in turn and share
    the corpus in proportion to them.  A target stops at ``max_repeat`` times
    its source's size; the excess goes to the others by weight.  That sharing
    has one water level: ``target = min(cap, level * weight)``.  With sources
    sorted by ``cap / weight``, ``level`` is the largest value of "what is left
    of the corpus / what is left of the weights" over the sorted list, because
    capping a source raises the level exactly as long as its cap lies below it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeat))).alias("cap"),
    )
    # One row per source: these windows see the list of sources, not the corpus.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    levels = weighted.select("*", (left / F.sum("weight").over(later)).alias("level"))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).cast("double").alias("target"))


def closest_draws(sizes: DataFrame, targets: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``(source, source_size, target, rate, draw)``: which of ``draws`` sets of draws brings each source closest to its target.

    ``sizes`` has ``source, size, hash`` of every document.  One set scatters by
    about a document's size times the root of their number, which is much for a
    source with few documents.  All sets are summed up in one partial
    aggregation, so a source never meets in one task.
    """
    key = F.struct("source")
    rated = targets.select(key.alias("key"), "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    taken = [F.sum(F.col("size") * copies("rate", "hash", F.lit(i))).alias(f"taken_{i}") for i in range(draws)]
    summed = sizes.select(key.alias("key"), "size", "hash").join(rated, "key").groupBy("key", "source_size", "target", "rate").agg(*taken)
    distances = F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), F.lit(i).alias("draw")) for i in range(draws)])
    return summed.select("key.source", "source_size", "target", "rate", F.array_min(distances)["draw"].alias("draw"))


def copies(rate: str | Column, row_hash: str | Column, draw: Column) -> Column:
    """The whole part of ``rate``, plus one with probability equal to its fraction."""
    rate, row_hash = (F.col(c) if isinstance(c, str) else c for c in (rate, row_hash))
    chance = F.shiftrightunsigned(F.xxhash64(row_hash, draw), 11) / F.lit(float(2**53))
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def copies_per_document(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeat: float = 3.0,
                        seed: int = 20240501) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size, source_size, target, copies``.

    ``size`` is the number of words.  A source's rate is ``target /
    source_size``; each of its documents is taken ``floor(rate)`` times, plus
    once more with probability equal to the fraction, drawn from a hash of the
    seed, the id and the text.  Rows that agree in both are drawn alike.  Of
    several such sets of draws, each source takes the one that brings it
    closest to its target.  Documents of a source without words get 0 copies.

    The word counts are summed per source before any row moves.  Documents
    then only look up their source's rate, so a source with most of the corpus
    is one row on one side of the join and is split on the other.
    """
    name = free_name(docs, "mix")
    source, size = F.col("source").cast("string"), F.regexp_count(text_of(), F.lit(WORD)).cast("long")
    row_hash = F.xxhash64(F.lit(seed), id_of(), text_of())
    sizes = stored(docs.select(source.alias("source"), size.alias("size"), row_hash.alias("hash")), "document-sizes")
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat),
                     "source-targets")
    rates = stored(closest_draws(sizes, targets), "source-rates").select(
        F.struct(F.struct("source").alias("key"), "source_size", "target", "rate", "draw").alias(free_name(docs, "rates")))
    found = F.col(rates.columns[0])
    return docs.join(rates, F.struct(source.alias("source")) == found["key"]).select(
        *[docs[f"`{c}`"] for c in docs.columns],
        F.struct(size.alias("size"), found["source_size"].alias("source_size"), found["target"].alias("target"),
                 copies(found["rate"], row_hash, found["draw"]).cast("long").alias("copies")).alias(name))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeat: float = 3.0,
                seed: int = 20240501) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks, with the columns of ``docs``."""
    mixed = copies_per_document(docs, weights, max_repeat, seed)
    taken = F.col(mixed.columns[-1])["copies"]
    turn = free_name(mixed, "turn")
    return mixed.where(taken > 0).select("*", F.explode(F.sequence(F.lit(1).cast("long"), taken)).alias(turn)).select(
        *[F.col(f"`{c}`") for c in docs.columns])
