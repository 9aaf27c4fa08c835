"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents of one source form a hash tree in order of their ids, and the roots
of all sources form another tree above them.  Every 16 consecutive nodes of a
level are hashed to one node of the next.

Trees are cut into aligned subtrees of at most ``HEIGHT`` steps from root to leaf.  Each is built
by one task and stored as one row; its root is a leaf of the next layer of
subtrees.  Inside a row, nodes lie in van Emde Boas order: the subtree is split
at half its height, the upper part comes first, then each lower part, and every
part is ordered in the same way.  ``addresses`` works out where a node lies, for
building and for finding siblings alike, so nothing depends on the size of a
cache or page, and a path from leaf to root crosses few distant places.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triadic.llm.common import id_of, public_id
from triadic.session import stored

ARITY, HEIGHT = 16, 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCKS = "tree string, block long, size long, height int, nodes binary, root binary"
PATH = "before array<string>, after array<string>"


def node_count(levels: int) -> int:
    """Nodes of a full tree with ``levels`` levels."""
    return (ARITY**levels - 1) // (ARITY - 1)


def addresses(level: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes ``index`` of ``level`` (0 is the root's) lie in a tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if level < upper:
        return addresses(level, index, upper)
    width = ARITY**(level - upper)
    return node_count(upper) + index // width * node_count(levels - upper) + addresses(level - upper, index % width, levels - upper)


def hashed(digests: np.ndarray) -> np.ndarray:
    """SHA-256 of the digests' hexadecimal text."""
    return np.frombuffer(hashlib.sha256(digests.tobytes().hex().encode()).digest(), np.uint8)


def build_subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes above and including ``leaves``, up to the last address in use."""
    nodes = np.zeros((node_count(height + 1), 32), np.uint8)
    at = addresses(height, np.arange(len(leaves)), height + 1)
    nodes[at], used = leaves, at[-1] + 1
    for level in range(height - 1, -1, -1):
        runs = np.split(at, range(ARITY, len(at), ARITY))
        at = addresses(level, np.arange(len(runs)), height + 1)
        nodes[at], used = [hashed(nodes[run]) for run in runs], max(used, at[-1] + 1)
    return nodes[:used]


def sibling_digests(nodes: np.ndarray, n_leaves: int, height: int) -> tuple[list[list[str]], list[list[str]]]:
    """For every leaf and level, the siblings before and after the node on its path, as joined hexadecimal text."""
    before, after = [[] for _ in range(n_leaves)], [[] for _ in range(n_leaves)]
    width, n = 1, n_leaves
    for level in range(height, 0, -1):
        at = addresses(level, np.arange(n), height + 1)
        runs = [nodes[run].tobytes().hex() for run in np.split(at, range(ARITY, n, ARITY))]
        for leaf in range(n_leaves):
            run, own = runs[leaf // width // ARITY], leaf // width % ARITY * 64
            before[leaf].append(run[:own])
            after[leaf].append(run[own + 64:])
        width, n = width * ARITY, len(runs)
    return before, after


def build_block(rows: pd.DataFrame, tallest: int) -> pd.DataFrame:
    """The subtree over one aligned stretch of a tree's nodes; ``size`` becomes the number of such stretches."""
    rows = rows.sort_values("place")
    size, height, span = int(rows["size"].iloc[0]), tallest, ARITY**tallest
    while size <= ARITY**(height - 1) and height:
        height -= 1
    nodes = build_subtree(np.frombuffer(b"".join(rows["digest"]), np.uint8).reshape(-1, 32), height)
    root = nodes[0].tobytes()
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["place"].iloc[0] // span, "size": -(-size // span),
                         "height": height, "nodes": [nodes.tobytes()], "root": [root]})


def block_paths(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one block with their siblings up to the topmost root."""
    rows, block = rows.sort_values("place"), block.iloc[0]
    nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32)
    before, after = sibling_digests(nodes, len(rows), int(block["height"]))
    above, beyond = list(block["before"]), list(block["after"])
    return rows.assign(before=[b + above for b in before], after=[a + beyond for a in after])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position in their ``tree`` (from 0), and ``size``, the rows of that tree.

    Rows are sorted over all tasks at once.  Only the counts per tree and task
    are summed up, so a tree with most rows is spread like any other.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "manifest-order")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


class HashTrees(NamedTuple):
    """``layers``: each layer's nodes (``tree, place, size, digest``) and the stored blocks over them, lowest first."""

    layers: list[tuple[DataFrame, DataFrame]]
    height: int

    def roots(self) -> DataFrame:
        """``(tree, digest)``: the root of every tree."""
        tops = [blocks.where("size = 1").select("tree", F.col("root").alias("digest")) for _, blocks in self.layers]
        return _union(tops)


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _by_block(rows: DataFrame, height: int) -> DataFrame:
    return rows.withColumn("block", F.expr(f"place div {ARITY**height}"))


def hash_trees(nodes: DataFrame, height: int = HEIGHT) -> HashTrees:
    """Builds the trees over ``nodes``, a layer of blocks at a time; with 3 steps, a layer has 4096 times fewer nodes than the one below."""
    layers = []
    while True:
        members = nodes.select("tree", "place", "size", "digest")
        blocks = stored(_by_block(members, height).groupBy("tree", "block").applyInPandas(
            lambda rows: build_block(rows, height), BLOCKS), "manifest-blocks")
        layers.append((nodes, blocks))
        rest = blocks.where("size > 1")
        if rest.isEmpty():
            return HashTrees(layers, height)
        nodes = rest.select("tree", F.col("block").alias("place"), "size", F.col("root").alias("digest"))


def tree_paths(trees: HashTrees, above: DataFrame) -> DataFrame:
    """The lowest layer's nodes with ``before`` and ``after``: their siblings, level by level.

    ``above`` has ``tree, before, after``: the path that continues from each
    tree's own root.  Layers are visited from the top; each block takes over
    the path of its root, which is a node of the layer above.
    """
    path = None
    for nodes, blocks in reversed(trees.layers):
        upper = blocks.where("size = 1").select("tree", "block").join(above, "tree")
        if path is not None:
            upper = upper.unionByName(path.select("tree", F.col("place").alias("block"), "before", "after"))
        found = blocks.select("tree", "block", "height", "nodes").join(upper, ["tree", "block"])
        members = _by_block(nodes, trees.height)
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in members.schema)}, {PATH}"
        path = members.groupBy("tree", "block").cogroup(found.groupBy("tree", "block")).applyInPandas(block_paths, schema)
    return path


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_proofs(docs: DataFrame, fields: tuple[str, ...] = FIELDS, received: Column | None = None,
                    height: int = HEIGHT) -> DataFrame:
    """``(doc_id, leaf, received, subroot, root, before, after)`` for every row of ``docs``.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its
    source and ``root`` that of the dataset; ``before`` and ``after`` hold the
    siblings from the leaf up, see ``folded_root``.  ``received`` is a digest to
    carry along, such as that of the same document in a copy of the dataset;
    by default the leaf itself.

    ``height`` is that of the subtrees built at once; it does not change any digest.

    Documents are ordered by id within their source; a null source comes first.
    Rows without an id come last, rows of equal id in order of their digests, so
    repeated rows are leaves of their own and any order of the input gives the
    same root.  An empty table has no rows and no root.
    """
    leaf = record_digest(*[F.col(f"`{f}`") for f in fields])
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(source.alias("tree"), id_of().alias("doc"), F.unhex(leaf).alias("digest"),
                         F.unhex(leaf if received is None else received).alias("received"))
    documents = hash_trees(stored(numbered(leaves, ["doc", "digest"]), "manifest-leaves"), height)
    subroots = documents.roots().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = hash_trees(stored(numbered(subroots, ["name"]), "manifest-sources"), height)
    root = sources.roots().first()
    nothing = F.array().cast("array<string>")
    top = sources.roots().select("tree", nothing.alias("before"), nothing.alias("after"))
    above = stored(tree_paths(sources, top).select(F.col("name").alias("tree"), "digest", "before", "after"), "manifest-source-paths")
    paths = tree_paths(documents, above.drop("digest")).join(above.select("tree", F.col("digest").alias("subroot")), "tree")
    return paths.select(public_id("doc").alias("doc_id"), *[F.lower(F.hex(c)).alias(n) for c, n in (
        ("digest", "leaf"), ("received", "received"), ("subroot", "subroot"))],
        F.lit(root["digest"].hex() if root else None).alias("root"), "before", "after")


def folded_root(digest: str | Column, before: str = "before", after: str = "after") -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), start,
                       lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(before: str = "before", after: str = "after") -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)


def verify_documents(docs: DataFrame, received_text: str, fields: tuple[str, ...] = FIELDS, height: int = HEIGHT) -> DataFrame:
    """Checks texts that came back from a copy of the dataset against the manifest of ``docs``.

    ``received_text`` names the column with those texts; all other fields are
    taken from the row.  Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified`` for every row, see ``document_proofs`` for nulls and
    repeated rows.
    """
    copy = record_digest(*[F.col(f"`{received_text if f == 'text' else f}`") for f in fields])
    proofs = document_proofs(docs, fields, copy, height)
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"),
                         folded_root("received").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
