"""Ranked lexical search: the best documents for each of a set of queries.

1. One pass over the texts keeps, of each document, its length and how often it
   has each term that occurs in any query.
2. These vectors, with their rarest terms first, form a trie: documents that
   begin with the same terms share a path.  Every node knows the largest count
   of each term and the smallest length norm among its documents.
3. Each query searches the trie depth first.  A node whose documents can't
   reach the query's best scores so far is left out with all that is below it.

Weights and norms come from counts over the whole corpus.  Scores are integers,
so they don't depend on the order in which documents are seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from triadic.llm.common import id_of, public_id, text_of
from triadic.session import stored

# Texts of queries that are sent to all tasks together.
BLOCK_BYTES = 16_000_000
# Nodes with no more documents than this are not divided further.
LEAF_DOCUMENTS = 32
# Ranges over which each query's results are merged before the last merge.
MERGES = 256

# ASCII digits, letters (in lower case) and all bytes of other characters form terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

VECTOR = StructType([StructField("n", LongType()), StructField("terms", ArrayType(IntegerType())),
                     StructField("counts", ArrayType(IntegerType()))])


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


def share(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """A term's part of a score, in millionths of its weight; grows with its count and shrinks with the length norm."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All integers from ``low[0]`` up to ``high[0]``, then from ``low[1]`` on, and so forth."""
    size = high - low
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


class Children(NamedTuple):
    """The nodes below one node: their documents (``low`` to ``high``), and the node table ``below`` those that are ``inner``.

    ``term, child, most`` list, in order of terms, the largest share that each
    term has in any document of a child, or more.
    """

    low: np.ndarray
    high: np.ndarray
    inner: np.ndarray
    below: dict[int, Children]
    term: np.ndarray
    child: np.ndarray
    most: np.ndarray

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What no document below each child can exceed.  Sums stay far below 2**53, so they are exact."""
        first, last = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        at = ranges(first, last)
        return np.bincount(self.child[at], np.repeat(weights, last - first) * self.most[at], len(self.low)).astype(np.int64)


class DocumentTrie:
    """Term vectors in lexicographic order; a node is a stretch of documents with the same first terms.

    Terms are numbered from the rarest on.
    """

    def __init__(self, doc: np.ndarray, norm: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], n_terms: int) -> None:
        size = np.array([len(t) for t in terms])
        term, count = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.int64)
        by_term = np.lexsort((term, np.repeat(np.arange(len(doc)), size)))
        term, count, start = term[by_term], count[by_term], np.r_[0, np.cumsum(size)]
        # Big-endian integers compare like the terms.
        raw = term.astype(">i4").tobytes()
        keys = [raw[4 * a:4 * b] for a, b in zip(start.tolist(), start[1:].tolist())]
        order = np.array(sorted(range(len(doc)), key=keys.__getitem__))
        moved = ranges(start[order], start[order + 1])
        self.doc, self.norm, self.size = doc[order], norm[order], size[order]
        self.start, self.term, self.count = np.r_[0, np.cumsum(self.size)], term[moved], count[moved]
        self.share = share(self.count, np.repeat(self.norm, self.size))
        self.weight = np.zeros(n_terms, np.int64)
        self.root = self._grow()

    def _divide(self, low: int, high: int) -> Children:
        """Documents ``low`` to ``high``, which are not all alike, by the first term in which any differ."""
        one, other = self._terms(low), self._terms(high - 1)
        depth = next((i for i, (a, b) in enumerate(zip(one.tolist(), other.tolist())) if a != b), min(len(one), len(other)))
        ended = self.size[low:high] <= depth
        following = np.where(ended, -1, self.term[np.where(ended, 0, self.start[low:high] + depth)])
        first = np.r_[0, np.flatnonzero(np.diff(following)) + 1]
        members = np.diff(np.r_[first, high - low])
        norm = np.minimum.reduceat(self.norm[low:high], first)
        entries = slice(self.start[low], self.start[high])
        key = self.term[entries] * len(first) + np.repeat(np.repeat(np.arange(len(first)), members), self.size[low:high])
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.r_[0, np.flatnonzero(np.diff(key)) + 1]
        child = key[new] % len(first)
        most = share(np.maximum.reduceat(self.count[entries][order], new), norm[child])
        return Children(low + first, low + first + members, np.zeros(len(first), bool), {}, key[new] // len(first), child, most)

    def _grow(self) -> Children:
        root = self._divide(0, len(self.doc))
        waiting = [root]
        while waiting:
            parent = waiting.pop()
            for i in np.flatnonzero(parent.high - parent.low > LEAF_DOCUMENTS).tolist():
                low, high = int(parent.low[i]), int(parent.high[i])
                if not np.array_equal(self._terms(low), self._terms(high - 1)):
                    parent.inner[i], parent.below[i] = True, self._divide(low, high)
                    waiting.append(parent.below[i])
        return root

    def _terms(self, at: int) -> np.ndarray:
        return self.term[self.start[at]:self.start[at + 1]]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: TopDocuments) -> None:
        """Adds to ``best`` all documents that belong there."""
        self.weight[terms] = weights
        waiting = [(self.root, best.least)]
        while waiting:
            nodes, above = waiting.pop()
            if above < best.least:
                continue
            bound = nodes.bounds(terms, weights)
            order = np.argsort(-bound, kind="stable")
            leaves, step = order[~nodes.inner[order]], 8
            # The most promising leaves come first; each step leaves out what can't be among the best any more.
            while len(leaves := leaves[bound[leaves] >= best.least]):
                self._score(nodes.low[leaves[:step]], nodes.high[leaves[:step]], best)
                leaves, step = leaves[step:], 4 * step
            waiting += [(nodes.below[i], bound[i]) for i in order[nodes.inner[order]][::-1].tolist()]
        self.weight[terms] = 0

    def _score(self, low: np.ndarray, high: np.ndarray, best: TopDocuments) -> None:
        docs = ranges(low, high)
        at = ranges(self.start[low], self.start[high])
        best.add(self.doc[docs], np.add.reduceat(self.weight[self.term[at]] * self.share[at], np.cumsum(self.size[docs]) - self.size[docs]))


class TopDocuments:
    """The ``k`` best documents seen so far: highest score first, then smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.doc, self.score = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, doc: np.ndarray, score: np.ndarray) -> None:
        fit = score >= self.least
        if fit.any():
            doc, score = np.r_[self.doc, doc[fit]], np.r_[self.score, score[fit]]
            order = np.lexsort((doc, -score))[:self.k]
            self.doc, self.score = doc[order], score[order]
            if len(order) == self.k:
                self.least = int(self.score[-1])


def query_blocks(queries: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    """Queries with their distinct terms, in blocks whose texts have at most ``BLOCK_BYTES`` (or one query each).

    Rows of equal ``item_id`` are one query.
    """
    items = stored(queries.select(id_of("item_id").alias("item"), text_of().alias("text")), "search-queries")
    blocks, n_items = 1, items.select("item").distinct().count()
    while True:
        block = F.pmod(F.xxhash64("item"), F.lit(blocks))
        largest = items.groupBy(block).agg(F.sum(F.octet_length("text")).alias("size")).agg(F.max("size")).first()[0] or 0
        if largest <= BLOCK_BYTES or blocks > 2 * n_items:
            break
        blocks *= 2
    for number in range(blocks):
        found: dict[int, set[bytes]] = {}
        for row in items.where(block == number).toLocalIterator():
            found.setdefault(row["item"], set()).update(terms_of(row["text"]))
        if found:
            yield {item: sorted(terms) for item, terms in found.items()}


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc, n, terms, counts)``: each document's number of terms, and its counts of those in ``vocabulary``."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = terms_of(text)
                known = np.array([n for n in map(vocabulary.get, found) if n is not None], np.int32)
                rows.append((len(found), *np.unique(known, return_counts=True)))
            yield pd.DataFrame(rows, columns=VECTOR.names)

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return stored(docs.select(id_of().alias("doc"), F.pandas_udf(count, VECTOR)(text_of()).alias("v")).select("doc", "v.*"), "term-vectors")


def search_block(docs: DataFrame, queries: dict[int, list[bytes]], k: int) -> DataFrame:
    """``(item, doc, score)``: every task's ``k`` best documents for each query of a block."""
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*queries.values())))}
    vectors = term_vectors(docs, vocabulary)
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        holders[row["term"]] = row["n"]
    # Terms numbered from the rarest on.
    by_rarity = np.argsort(holders, kind="stable")
    place = np.empty_like(by_rarity)
    place[by_rarity] = np.arange(len(by_rarity))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders[by_rarity].tolist()], np.int64)
    wanted = {item: np.sort(place[[vocabulary[t] for t in terms]]) for item, terms in queries.items() if terms}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: TopDocuments(k) for item in wanted}
        for rows in batches:
            if len(rows):
                norm = np.array([10 + 90 * n * n_docs // n_terms for n in rows["n"].tolist()], np.int64)
                trie = DocumentTrie(rows["doc"].to_numpy(), norm, [place[t] for t in rows["terms"]], list(rows["counts"]), len(place))
                for item, terms in wanted.items():
                    trie.search(terms, weight[terms], best[item])
        for item, top in best.items():
            yield pd.DataFrame({"item": item, "doc": top.doc, "score": top.score})

    return vectors.where(F.size("terms") > 0).mapInPandas(search, "item long, doc long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring rows of ``docs`` for each query.

    ``queries`` has ``item_id`` and ``text``.  Terms are runs of ASCII letters
    and digits and of all other characters beyond ASCII, with A-Z in lower
    case.  Only scores above 0 count; ties go to the smaller id.  Null texts
    have no terms: such documents are never found, such queries find nothing.
    Rows without ``doc_id`` sort last, and repeated rows are found repeatedly.

    Queries are searched in blocks of bounded size, each with a pass over all
    documents.  A task passes on ``k`` documents for each query.
    """
    found = None
    for block in query_blocks(queries):
        results = search_block(docs, block, k)
        found = results if found is None else found.unionByName(results)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc long, score long")
    order = [F.col("score").desc(), F.col("doc")]
    # First among a part of the tasks, so that no query's results of all tasks meet in one place.
    part = Window.partitionBy("item", "part").orderBy(*order)
    merged = found.withColumn("part", F.spark_partition_id() % MERGES).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    best = merged.select("item", "doc", "score", F.row_number().over(Window.partitionBy("item").orderBy(*order)).alias("rank"))
    return best.where(F.col("rank") <= k).select(public_id("item").alias("item_id"), "rank", public_id("doc").alias("doc_id"), "score")
