"""Removing lines that recur across documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triadic.llm.common import SPACES, free_name, id_of, text_of
from triadic.session import stored


def line_key(line: Column) -> Column:
    """A line as it is compared: stripped of white space at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and a struct column ``lines``: ``total, dropped``.

    A line repeats when its key has at least ``min_chars`` characters and
    occurs in at least ``min_documents`` documents.  It stays only in the
    document of smallest id that holds it (there, each time it occurs).  The
    other lines keep their order and are joined by line feeds.  An empty or
    null text has one empty line and becomes an empty text.  Rows that share
    an id are one document here, but each keeps its own row.

    Lines travel as 128-bit hashes with their position.  Occurrences are first
    reduced to one per key and document, then counted per key, both with
    partial sums before the shuffle, so a line found in a third of the corpus
    spreads over all tasks.
    """
    name = free_name(docs, "lines")
    text, doc = text_of(), id_of()
    lines = docs.select(doc.alias("doc"), F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    keyed = lines.select("doc", "row", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    places = stored(keyed.select("doc", "row", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
                    "line-places")
    repeated = stored(
        places.select("h1", "h2", "doc").distinct().groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents).select("h1", "h2", "keeper"), "repeated-lines")
    drops = (places.join(repeated, ["h1", "h2"]).where(F.col("doc") != F.col("keeper"))
             .groupBy("doc", "row").agg(F.collect_set("at").alias("gone")))
    dropped = free_name(docs, "drops")
    found = drops.select(F.struct("doc", "row", "gone").alias(dropped))
    gone = F.col(dropped)
    # The small side is hashed, so the texts are not sorted for the join.
    joined = docs.join(found.hint("shuffle_hash"), (doc == gone["doc"]) & (F.xxhash64(text) == gone["row"]), "left")
    all_lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone["gone"])
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")
    new_text = F.when(gone.isNull(), text).otherwise(rebuilt)
    return joined.select(
        *[(new_text.alias(c) if c == "text" else docs[f"`{c}`"]) for c in docs.columns],
        F.struct(F.size(all_lines).cast("long").alias("total"),
                 F.coalesce(F.size(gone["gone"]), F.lit(0)).cast("long").alias("dropped")).alias(name))
