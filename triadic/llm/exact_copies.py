"""Exact duplicate documents, found through an extendible-hash index on shared files.

A document's key is the 64-bit hash of its normalised text.  The index has one
entry per distinct text, filed in buckets by the leading bits of its key:

1. ``bucket_directory`` doubles: while a bucket holds more than ``capacity``
   keys it splits on one more leading bit, so dense key ranges get long
   prefixes and sparse ones short prefixes.
2. Every bucket belongs to one owner task.  Texts that share a key are compared
   byte by byte; different texts behind one key are chained as entries 0, 1, ...
3. A document finds its bucket in the directory, then its entry there by key,
   and by text where a chain is longer than one entry.

Only Spark SQL expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triadic.llm.common import SPACE_RUN, id_of, public_id, text_of
from triadic.session import stored

BUCKET_CAPACITY = 100_000


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text, SPACE_RUN, " ")


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``(slot, depth, bucket)`` for distinct 64-bit ``key`` values.

    A slot is a key's leading ``d`` bits, ``d`` being the directory's depth;
    neighbouring slots whose keys fit into one bucket share it and so have a
    smaller own depth.  The depth starts where buckets would be half full on average and
    doubles the directory until no slot holds more than ``capacity`` keys, or
    all 64 bits are used.  The directory has about ``2 * keys / capacity`` slots.
    """
    total = keys.count()
    depth = max(1, math.ceil(math.log2(max(2 * total / capacity, 2))))
    while True:
        slots = keys.groupBy(slot_of("key", depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
        if depth >= 63 or slots.where(F.col("n") > capacity).isEmpty():
            break
        depth += 1
    # A slot's bucket is its shortest prefix that is not overfull.
    prefixes = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - depth)"))
    fill = Window.partitionBy("depth", "prefix")
    fits = (F.sum("n").over(fill) <= capacity) | (F.col("depth") == depth)
    shortest = prefixes.withColumn("fits", fits).where("fits").groupBy("slot").agg(F.min("depth").alias("depth"))
    # A bucket is named by its first slot, so bucket order is key order.
    return shortest.select(
        "slot", "depth", F.expr(f"shiftleft(shiftright(slot, {depth} - depth), {depth} - depth)").alias("bucket"),
        F.lit(depth).alias("directory_depth"))


def slot_of(key: str, depth: int) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(F.col(key), 64 - depth)


def in_bucket(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory names for their ``key``."""
    depth = directory.select("directory_depth").first()
    return rows.withColumn("slot", slot_of("key", depth[0] if depth else 1)).join(directory.select("slot", "bucket"), "slot").drop("slot")


def index_texts(docs: DataFrame, keyed: DataFrame, keys: DataFrame, directory: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    """The stored index: ``(bucket, key, chain, text, keeper, copies)``, one entry per distinct text.

    A bucket's entries are written by one task, in order of keys and chains.
    ``text`` is kept only where a key has several entries.  ``keyed`` holds
    ``(doc, key)`` of every document, ``keys`` each distinct key with its number
    of ``copies`` and smallest document.  A key seen once needs no comparison.
    For the others the texts are fetched by document id and reduced to one row
    per distinct text inside each task before they are shuffled, so thousands
    of copies of one text cost one row per task.
    """
    single = keys.where("copies = 1").select("key", F.lit(0).alias("chain"), F.lit(None).cast("string").alias("text"),
                                             "keeper", "copies")
    shared = keyed.join(keys.where("copies > 1").select("key"), "key", "left_semi").select("doc").distinct()
    texts = docs.select(id_of().alias("doc"), text_of().alias("text")).join(shared.hint("shuffle_hash"), "doc", "left_semi")
    text = normalised(F.col("text"))
    distinct = (texts.select("doc", text.alias("text")).withColumn("key", key(F.col("text")))
                .groupBy("key", "text").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("keeper")))
    chain = Window.partitionBy("key")
    chained = distinct.select(
        "key", (F.row_number().over(chain.orderBy("keeper", "text")) - 1).alias("chain"),
        F.when(F.count(F.lit(1)).over(chain) > 1, F.col("text")).alias("text"), "keeper", "copies")
    # Rows that share an id may bring along texts whose key is not shared.
    entries = single.unionByName(chained.join(keys.where("copies > 1").select("key"), "key", "left_semi"))
    return stored(in_bucket(entries, directory).repartition("bucket").sortWithinPartitions("bucket", "key", "chain"), "text-index")


def exact_copies(docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Documents are equal when their texts are identical after replacing each
    run of white space by one space.  Of equal documents the one of smallest
    id is kept; a null text equals an empty one.  If a kept id occurs in
    several equal rows, all of them are marked kept.  ``key`` maps a
    normalised text to the 64-bit key it is filed under.
    """
    text = normalised(text_of())
    keyed = stored(
        docs.select(id_of().alias("doc"), text.alias("text"))
        .select("doc", key(F.col("text")).cast("long").alias("key"), F.sha2("text", 256).alias("sha")), "text-hashes")
    keys = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("keeper")), "text-keys")
    directory = stored(bucket_directory(keys, capacity), "text-directory")
    entries = index_texts(docs, keyed.select("doc", "key"), keys, directory, key)
    plain = in_bucket(keyed, directory).join(entries.where("text IS NULL").select("bucket", "key", "keeper", "copies"), ["bucket", "key"])
    found = plain.select("doc", "keeper", "copies", "sha")
    chained = entries.where("text IS NOT NULL")
    if not chained.isEmpty():
        # Different texts behind one key: those documents compare their texts.
        rows = docs.select(id_of().alias("doc"), text.alias("text")).withColumn("key", key(F.col("text")).cast("long"))
        by_text = in_bucket(rows, directory).join(chained.select("bucket", "key", "text", "keeper", "copies"), ["bucket", "key", "text"])
        found = found.unionByName(by_text.select("doc", "keeper", "copies", F.sha2("text", 256).alias("sha")))
    return found.select(
        public_id("doc").alias("doc_id"), public_id("keeper").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("doc") == F.col("keeper")).alias("kept"), F.col("sha").alias("text_sha256"))
