import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from triadic.llm import exact_copies
from triadic.llm import near_copies as near_copies_module
from triadic.llm.exact_copies import bucket_directory
from triadic.llm.near_copies import BANDS, ROWS, bucket_links, minima, near_copies, shingles

NO_ID = 2**63 - 1


def expected_copies(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(NO_ID if doc is None else doc)
    out = []
    for text, docs in groups.items():
        keep = min(docs)
        for doc in docs:
            out.append((None if doc == NO_ID else doc, None if keep == NO_ID else keep, len(docs), doc == keep,
                        hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_exact_copies_of_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, exact_copies.exact_copies(odd_documents).collect()), key=repr) == expected_copies(rows)
    assert exact_copies.exact_copies(no_documents).count() == 0


def test_different_texts_behind_one_key_are_told_apart(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    colliding = exact_copies.exact_copies(odd_documents, key=lambda text: F.shiftleft(F.pmod(F.xxhash64(text), F.lit(3)), 61), capacity=2)
    assert sorted(map(tuple, colliding.collect()), key=repr) == expected_copies(rows)


def test_copies_are_found_through_the_directory(odd_documents, monkeypatch):
    """With a directory that names wrong buckets for the documents' keys, documents don't find their entries."""
    found = exact_copies.exact_copies(odd_documents, capacity=2).count()
    true_bucket, calls = exact_copies.in_bucket, []

    def misled(rows, directory):
        calls.append(1)
        return true_bucket(rows, directory if len(calls) == 1 else directory.withColumn("bucket", F.col("bucket") + 1))

    monkeypatch.setattr(exact_copies, "in_bucket", misled)
    assert found == odd_documents.count() and exact_copies.exact_copies(odd_documents, capacity=2).count() == 0


def test_a_bucket_has_one_owner(spark):
    """Every bucket of the index lies in one file, although buckets hold many keys."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 2000).alias("text"))
    keyed = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("key"))
    keys = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("keeper"))
    index = exact_copies.index_texts(docs, keyed, keys, bucket_directory(keys, 100), F.xxhash64)
    files = index.withColumn("file", F.input_file_name()).groupBy("bucket").agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("keys"))
    assert index.count() == 2000 and files.agg(F.max("files"), F.max("keys") > 50, F.max("keys") <= 100).first() == (1, True, True)


def test_directory_splits_full_buckets(spark):
    """Dense keys get longer prefixes than sparse ones, and no bucket is overfull."""
    keys = spark.range(64).select((F.col("id") * 2**50).alias("key")).union(spark.range(4).select((F.col("id") * 2**61).alias("key"))).distinct()
    slots = bucket_directory(keys, capacity=10)
    depth = slots.first()["directory_depth"]
    filled = keys.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(slots, "slot")
    assert filled.count() == keys.count()
    assert filled.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 10
    assert slots.agg(F.min("depth") < F.max("depth")).first()[0]


def expected_groups(rows, words, percent):
    sets = {}
    for doc, text in rows:
        found = (text or "").encode().lower().split()
        sets[doc] = {tuple(found[i:i + words]) for i in range(max(len(found) - words, 0) + 1)} if found else set()
    home = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    home[a] = home[b] = min(home[a], home[b])
    return sorted((doc, len(sets[doc]), home[doc], home[doc] == doc) for doc in sets)


def test_near_copies_match_comparing_all_pairs(corpus_spark):
    """Edited copies on both sides of the threshold, and chains linked only through a third document."""
    random.seed(3)
    rows = []
    for family in range(6):
        base = [f"w{random.randrange(4000)}" for _ in range(120)]
        for _ in range(9):
            copy = list(base)
            for _ in range(random.randrange(8)):
                copy[random.randrange(len(copy))] = f"e{random.randrange(4000)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, ""), (101, None), (102, "two words"), (103, "Two  WORDS"), (104, "two"), (105, "É x y z"), (106, "é x y z")]
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 85), (5, 80)):
        assert sorted(map(tuple, near_copies(docs, words, percent).collect())) == expected_groups(rows, words, percent)


def test_near_copies_meet_among_unlike_documents_with_the_same_passages(corpus_spark):
    """Made-up texts: in every bucket of the two near copies, the smallest id is a text of only a few of their passages."""
    passages = [" ".join(f"w{i}" for i in range(at, at + 8)) for at in range(0, 248, 8)]
    copies = [" ".join(passages[:30]), " ".join(passages[1:])]
    least = np.stack([minima(shingles(p, 1)) for p in passages[:30]])
    holders = (least == minima(shingles(copies[0], 1))).argmax(axis=0).reshape(BANDS, ROWS)
    rows = list(enumerate([" ".join(passages[i] for i in sorted(set(band))) for band in holders] + copies))
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies(docs, 1, 85).where(f"doc_id >= {BANDS}").collect()}
    assert got == {BANDS: BANDS, BANDS + 1: BANDS}


def test_large_buckets_are_compared_whole():
    """In random order of ids, what looks alike is connected, and nothing else."""
    random.seed(6)
    kinds = [np.random.default_rng(i).integers(0, 2**63, 3) for i in range(40)]
    rows = [(key, 0, 0, doc, 9, kinds[random.randrange(40)]) for key in (5, 6) for doc in range(300)]
    links = bucket_links(pd.DataFrame(rows, columns=["key", "low", "high", "doc", "n", "bits"]), 80)
    first = {}
    want = sorted((doc, first[key, *bits]) for key, _, _, doc, _, bits in rows if first.setdefault((key, *bits), doc) != doc)
    assert sorted(links.itertuples(index=False, name=None)) == want


@pytest.mark.parametrize("percent", [85, 100])
def test_overfull_groups_are_taken_apart_by_size(corpus_spark, monkeypatch, percent):
    """Beginnings of one text, each a little longer than the one before: every group holds many sizes and overflows its blocks."""
    monkeypatch.setattr(near_copies_module, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(near_copies_module, "BLOCK_DOCUMENTS", 3)
    words = [f"w{i}" for i in range(400)]
    lengths = [17, 20, 34, 40, 41, *range(60, 90, 3), *range(120, 400, 23)]
    rows = [(doc, " ".join(words[:n])) for doc, n in enumerate(lengths)]
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copies(docs, 1, percent).collect())) == expected_groups(rows, 1, percent)


def test_large_groups_are_copied_to_few_blocks(corpus_spark):
    """Of 100,000 sets of mixed sizes in one group, each meets only sets of like size."""
    members = corpus_spark.range(100_000).select(
        F.col("id").alias("doc"), F.lit(1).alias("key"), F.exp(F.col("id") % 1000 / 1000 * 7 + 2).alias("n")).select(
        "doc", "key", near_copies_module.size_class(80).alias("size"), F.lit(1 / 1024).alias("load"))
    copies = near_copies_module.in_block_pairs(near_copies_module.meeting(members, near_copies_module.group_loads(members))).count()
    assert copies < 20 * 100_000


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    got = near_copies(odd_documents, 3, 85).collect()
    assert len(got) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id in (1, 5, 9, 10)} == {1: 1, 5: 1, 9: 9, 10: 9}
    assert near_copies(no_documents).count() == 0
