import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from triadic.llm import lexical_search
from triadic.llm.lexical_search import DocumentTrie, TopDocuments, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NO_ID = 2**63 - 1


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, queries, k):
    known = [(NO_ID if doc is None else doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n_docs, n_terms = len(known), sum(sum(c.values()) for _, c in known)
    holders, merged = Counter(t for _, c in known for t in c), {}
    for item, text in queries:
        merged.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in merged.items():
        found = []
        for doc, counts in known:
            norm = 10 + 90 * sum(counts.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm))
                        for t in wanted if t in counts)
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, None if doc == NO_ID else doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with common and rare words, many copies and near copies, and empty ones."""
    random.seed(8)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(random.choices(words, [1 / (j + 1) for j in range(60)], k=random.randrange(1, 30)))) for i in range(300)]
    rows += [(i, "Copy of w50, w51 (w52)! ÄÖ") for i in range(300, 400)] + [(i, f"near copy w1 w2 w3 w4 w5 x{i}") for i in range(400, 500)]
    return rows + [(500, None), (501, ""), (502, "-- ,"), (None, "w59 w58"), (None, "w59 w58"), (503, "w59 w58"), (504, "w7 " * 5000)]


QUERIES = [(1, "W1 w50 w59"), (2, "w2 W2 w2"), (3, "copy w51 äö ÄÖ x450"), (4, None), (5, "unknown"), (6, "w58"), (6, "w7"), (None, "w3 w4")]


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 10])
def test_results_equal_scoring_every_document(corpus_spark, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs = corpus_spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id long, text string, score int, item string").repartition(3)
    queries = corpus_spark.createDataFrame(QUERIES, "item_id long, text string")
    got = best_documents(docs, queries, 10).collect()
    assert sorted(map(tuple, got), key=repr) == expected(texts, QUERIES, 10)


def test_odd_and_empty_tables(corpus_spark, odd_documents, no_documents):
    queries = corpus_spark.createDataFrame([(1, "line word"), (2, "")], "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, best_documents(odd_documents, queries).collect()), key=repr) == expected(rows, [(1, "line word")], 10)
    assert best_documents(no_documents, queries).count() == 0
    assert best_documents(odd_documents, queries.where("false")).count() == 0


def test_search_leaves_out_documents_that_cannot_win():
    """Once a rare term's holders fill the result, documents with only a common term are not scored."""
    vectors = [np.array([0, 9])] * 20 + [np.array([i % 8 + 1, 9]) for i in range(2000)]
    trie = DocumentTrie(np.arange(2020), np.full(2020, 100), vectors, [np.ones(2, int)] * 2020, 10)
    scored = []
    trie._score = lambda low, high, best, score=trie._score: (scored.append(int((high - low).sum())), score(low, high, best))
    best = TopDocuments(10)
    best.add(np.arange(5000, 5010), np.full(10, 6_000_000))
    trie.search(np.array([0, 9]), np.array([9000, 10]), best)
    assert sum(scored) == 20 and list(best.doc) == list(range(10))
