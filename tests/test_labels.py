import hashlib
import struct

import triadic
from triadic.operators.labels import label_hash_collisions, labels_sharing_ids


def py_label_id(label):
    trimmed = label
    while trimmed and ord(trimmed[0]) <= 0x20:
        trimmed = trimmed[1:]
    while trimmed and ord(trimmed[-1]) <= 0x20:
        trimmed = trimmed[:-1]
    return struct.unpack("<q", hashlib.md5(trimmed.encode("utf-8")).digest()[:8])[0]


def test_label_ids_match_md5_little_endian(spark):
    labels = ["a", "alice", "1", "é", "  padded\t", "Ab", "ab", "", "\r\nops-bot ", "x" * 5000, "名前"]
    df = spark.createDataFrame([(s, "b") for s in labels], "src_name string, dst_name string")
    got = {r.src_name: r.src for r in triadic.hash_vertex_ids(df).collect()}
    for s in labels:
        assert got[s] == py_label_id(s)
    assert got["a"] == -6289574019528802036
    assert got["alice"] == -735411544692456349
    assert got["Ab"] != got["ab"]


def test_null_label_gives_null_id(spark):
    df = spark.createDataFrame([("a", None)], "src_name string, dst_name string")
    row = triadic.hash_vertex_ids(df).first()
    assert row.dst is None and row.dst_name is None


def test_dictionary_counts_rows_once_per_label(spark):
    rows = [("a", "b"), (" a", "a"), ("b", None), ("c", ""), ("A", "b")]
    df = spark.createDataFrame(rows, "src_name string, dst_name string")
    got = {r.label: (r.id, r.n_rows) for r in triadic.named_vertex_dictionary(df).collect()}
    assert {k: v[1] for k, v in got.items()} == {"a": 2, "b": 3, "c": 1, "": 1, "A": 1}
    assert got["a"][0] == py_label_id("a")


def test_collisions_found_when_ids_are_shared(spark):
    """Made-up ids, as no two short labels are known to collide."""
    ided = spark.createDataFrame([(1, "b"), (1, "é"), (1, "a"), (2, "c")], "id long, label string")
    pairs = {(r.id, r.label_a, r.label_b) for r in labels_sharing_ids(ided).collect()}
    assert pairs == {(1, "a", "b"), (1, "a", "é"), (1, "b", "é")}
    assert label_hash_collisions(spark.createDataFrame([("a", "b"), ("c", "d")], "src_name string, dst_name string")).count() == 0
