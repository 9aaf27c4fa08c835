"""Near-duplicate documents by b-bit MinHash.

1. Each distinct set of word shingles gets ``BANDS * ROWS`` minima.  Bands of
   them become bucket keys; of every minimum only the lowest two bits are kept,
   packed into integers.
2. Members of a bucket meet each other, large buckets in blocks.  Their
   packed bits are compared by counting equal pairs, corrected for chance
   agreement.  Pairs that look at least half alike connect documents to
   families.  Frequent passages fill buckets with unlike documents, so no
   single member could stand for the others here.
3. Inside a family the full shingle sets are compared exactly, in blocks of
   bounded size, and confirmed links form the result's components.

A set can only be linked with one of similar size.  Buckets and families that
overflow a block are therefore taken apart by size first, see ``meeting``.

Two sets at similarity 0.8 miss each other in all bands with probability
``(1 - 0.8^4)^24``, about 4 in a million; at 0.85 it is 2 in 100 million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from triadic.llm.common import id_of, public_id, text_of
from triadic.operators.components import connected_components
from triadic.session import stored

BANDS, ROWS = 24, 4
# Two members of a bucket belong to one family from this estimated similarity on.
# It is well below any threshold in use, so that an estimate that comes out low
# does not part two linked documents.
FAMILY_SIMILARITY = 0.5
# Members of a bucket that are compared together in one block, and rows of small
# buckets that are handed to Python together.
BLOCK_MEMBERS, GROUP_ROWS = 1024, 4096
# Documents and shingles that are compared together in one block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 2_000_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit integer."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(found) - width + 1 + i])
    return np.unique(runs)


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function, a slice of the set at a time."""
    least = np.full(len(FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(items), 2048):
        least = np.minimum(least, (items[at:at + 2048] * FACTORS[:, None] + SHIFTS[:, None]).min(axis=1))
    return mix(least)


def sketch(items: np.ndarray) -> tuple[int, int, int, np.ndarray, np.ndarray]:
    """Size, 128-bit digest, band keys and packed low bits of a shingle set."""
    digest = np.frombuffer(hashlib.blake2b(items.tobytes(), digest_size=16).digest(), np.int64)
    if not len(items):
        return 0, int(digest[0]), int(digest[1]), np.empty(0, np.int64), np.empty(0, np.int64)
    least = minima(items)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    bits = (least & np.uint64(3)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    packed = np.bitwise_or.reduce(bits, axis=1)
    return len(items), int(digest[0]), int(digest[1]), keys.view(np.int64), packed.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each row of ``a`` with that of ``b``, from packed two-bit minima.

    Two different minima agree in both bits once in four, hence the correction.
    """
    apart = a ^ b
    either = (apart | (apart >> np.uint64(1))) & np.uint64(0x5555555555555555)
    agreeing = 1 - np.bitwise_count(either).sum(axis=1) / (BANDS * ROWS)
    return (agreeing - 0.25) / 0.75


def bucket_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of whole buckets or pairs of blocks (``key, low, high``), as few as connect what looks alike.

    Every member is compared with the next one of its bucket, then with the one
    after that, and so on, for all buckets at once.  Pairs that are connected
    already are passed over, and so are those whose sizes ``n`` are too far
    apart for a similarity of ``percent``.
    """
    rows = rows.sort_values(["key", "low", "high", "doc"])
    bucket = rows.groupby(["key", "low", "high"]).ngroup().to_numpy()
    last = np.searchsorted(bucket, bucket, side="right") - 1
    doc, size, bits = rows["doc"].to_numpy(), rows["n"].to_numpy(), np.stack(rows["bits"].to_list()).view(np.uint64)
    # The first row of each row's component; rows are in the order of their ids.
    home, at, step = np.arange(len(rows)), np.arange(len(rows)), 1
    while len(at := at[at + step <= last[at]]):
        new = at[home[at] != home[at + step]]
        new = new[100 * np.minimum(size[new], size[new + step]) >= percent * np.maximum(size[new], size[new + step])]
        new = new[estimated_similarity(bits[new], bits[new + step]) >= FAMILY_SIMILARITY]
        while len(new := new[home[new] != home[new + step]]):
            a, b = home[new], home[new + step]
            np.minimum.at(home, np.maximum(a, b), np.minimum(a, b))
            while (home != home[home]).any():
                home = home[home]
        step += 1
    linked = home != np.arange(len(rows))
    return pd.DataFrame({"a": doc[linked], "b": doc[home[linked]]})


def family_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Confirmed links of one pair of blocks, as few as connect what is linked."""
    sets = [np.asarray(s).view(np.uint64) for s in rows["items"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [low, low + 8192])
        present = np.zeros((len(sets), 8192), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    doc = rows["doc"].to_numpy()
    left, links = np.ones(len(sets), bool), []
    # Smallest id first, so everything that is reached links to its component's smallest document.
    for root in np.argsort(doc, kind="stable"):
        frontier = [root] if left[root] else []
        left[root] = False
        while frontier:
            new = np.flatnonzero(linked[frontier.pop()] & left)
            left[new] = False
            links += [(doc[root], doc[n]) for n in new]
            frontier += list(new)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def size_class(percent: int) -> Column:
    """A number for the set size ``n``; sets that can be linked have the same number or neighbouring ones."""
    # A little wider than the largest ratio of two linked sizes, so that rounding can't part them.
    return F.floor(F.log("n") / math.log(101 / percent)).cast("int")


def group_loads(members: DataFrame) -> DataFrame:
    """``(key, n, loads)`` of every group of at least two members.

    Each member fills the part ``load`` of a block.  Groups that need more than
    one block have in ``loads`` how many each of their size classes fills.
    """
    groups = stored(members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("load")).where("n > 1"), "groups")
    classes = members.join(groups.where("load > 1").select("key"), "key").groupBy("key", "size").agg(F.sum("load").alias("load"))
    loads = classes.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("size", "load"))).alias("loads"))
    return stored(groups.join(loads, "key", "left").select("key", "n", "loads"), "group-loads")


def meeting(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` that belong to ``groups``, with the ``parts`` of the group in which they meet others.

    A group that fits in a block is one part.  A larger one has a part for every
    two neighbouring size classes, so each member is in two parts and meets
    there all that it can be linked with.
    """
    def filled(size: Column) -> Column:
        return F.coalesce(F.try_element_at("loads", size), F.lit(0.0))

    def part(size: Column) -> Column:
        return F.struct(size.alias("part"), F.greatest(F.ceil(filled(size) + filled(size + 1)), F.lit(1)).cast("int").alias("blocks"))

    whole = F.array(F.struct(F.lit(-2).alias("part"), F.lit(1).alias("blocks")))
    parts = F.when(F.col("loads").isNull(), whole).otherwise(F.array(part(F.col("size") - 1), part(F.col("size"))))
    return members.join(groups.select("key", "loads"), "key").withColumn("parts", parts).drop("loads", "load", "size")


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Deals the members of each part out to its blocks and repeats each for every pair ``low, high`` of blocks with its own."""
    placed = members.select(*[c for c in members.columns if c != "parts"], F.inline("parts"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    spread = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "blocks")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``words``-word shingles.  ``component_id`` is the smallest id that
    links reach, ``kept`` marks the document that bears it.  Documents without
    words are linked with nothing.  Equal sets are one node of the graph, so
    copies are never paired with each other.
    """
    fields = [StructField("n", LongType()), StructField("d1", LongType()), StructField("d2", LongType()),
              StructField("bands", ArrayType(LongType())), StructField("bits", ArrayType(LongType()))]

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sketch(shingles(t, words)) for t in texts], columns=["n", "d1", "d2", "bands", "bits"])

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, words).view(np.int64) for t in texts])

    describe.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    hashed.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    sketches = stored(docs.select(id_of().alias("doc"), F.pandas_udf(describe, StructType(fields))(text_of()).alias("s"))
                      .select("doc", "s.*"), "sketches")
    sets = stored(sketches.where("n > 0").groupBy("d1", "d2").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "shingle-sets")

    size = size_class(percent).alias("size")
    members = sets.select("doc", size, F.lit(1 / BLOCK_MEMBERS).alias("load"), F.explode("bands").alias("key"))
    buckets = group_loads(members)
    fullest = F.coalesce(F.array_max(F.map_values("loads")), F.lit(0.0))
    n_rows = buckets.agg(F.sum(F.col("n") * (1 + F.ceil(4 * fullest)))).first()[0] or 0
    pairs = in_block_pairs(meeting(members, buckets).join(sets.select("doc", "n", "bits"), "doc"))
    group = F.pmod(F.xxhash64("key", "part", "low", "high"), F.lit(n_rows // GROUP_ROWS + 1))
    alike = pairs.select(F.xxhash64("key", "part").alias("key"), "low", "high", "doc", "n", "bits", group.alias("group")).groupBy(
        "group").applyInPandas(lambda rows: bucket_links(rows, percent), "a long, b long")
    families = connected_components(alike)

    load = F.greatest(F.lit(1 / BLOCK_DOCUMENTS), F.col("n") / BLOCK_SHINGLES).alias("load")
    relatives = families.join(sets.select(F.col("doc").alias("node"), "n"), "node").select(
        F.col("node").alias("doc"), F.col("component").alias("key"), size, load)
    places = stored(meeting(relatives, group_loads(relatives)), "families")
    items = (docs.select(id_of().alias("doc"), text_of().alias("text")).join(places.hint("shuffle_hash"), "doc")
             .select("doc", "key", "parts", F.pandas_udf(hashed, ArrayType(LongType()))("text").alias("items")))
    links = in_block_pairs(items).groupBy("key", "part", "low", "high").applyInPandas(
        lambda rows: family_links(rows, percent), "a long, b long")
    components = connected_components(links)

    found = stored(sets.select("d1", "d2", "doc").join(components.withColumnRenamed("node", "doc"), "doc", "left")
                   .select("d1", "d2", F.coalesce("component", "doc").alias("component")), "components")
    rows = sketches.join(found, ["d1", "d2"], "left").select("doc", "n", F.coalesce("component", "doc").alias("component"))
    return rows.select(public_id("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                       public_id("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept"))
