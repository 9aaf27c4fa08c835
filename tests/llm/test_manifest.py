import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from triadic.llm.dataset_manifest import addresses, document_proofs, node_count, verify_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def reduced(nodes):
    """The root over ``nodes`` and every node's siblings on the way there, computed level by level."""
    own, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(own):
            paths[leaf].append((runs[at // 16][:at % 16], runs[at // 16][at % 16 + 1:]))
            own[leaf] = at // 16
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """``rows`` of (doc_id, source, text, received text)."""
    sources, roots, out = {}, [], []
    for doc, source, text, received in rows:
        sources.setdefault(source, []).append((2**63 - 1 if doc is None else doc, record(doc, source, text), record(doc, source, received), doc))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    below = []
    for source in order:
        leaves = sorted(sources[source], key=lambda r: r[:2])
        root, paths = reduced([r[1] for r in leaves])
        roots.append(root)
        below.append((leaves, paths))
    root, above = reduced(roots)
    for (leaves, paths), subroot, upper in zip(below, roots, above):
        for (_, leaf, node, doc), path in zip(leaves, paths):
            for before, after in path + upper:
                node = digest("".join(before) + node + "".join(after))
            proof = digest("".join("".join(b + a) for b, a in path + upper))
            out.append((doc, leaf, subroot, root, proof, node, node == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_an_address_of_its_own(levels):
    found = np.concatenate([addresses(level, np.arange(16**level), levels) for level in range(levels)])
    assert sorted(found) == list(range(node_count(levels)))


def test_lower_parts_of_a_tree_are_stored_together():
    """With four levels, the two lower ones form 256 stretches of a node and its 16 children."""
    parents, children = addresses(2, np.arange(256), 4), addresses(3, np.arange(4096), 4)
    assert (np.diff(np.c_[parents, children.reshape(256, 16)]) == 1).all()


@pytest.mark.parametrize("height", [1, 2, 3])
def test_manifest_equals_one_computed_level_by_level(corpus_spark, height):
    """Made-up rows: trees of 1, 16, 17 and 300 leaves, repeated rows, ids and texts that are null, some texts received altered."""
    rows = [(i, "big", f"Text {i}", f"Text {i}" if i % 7 else f"text {i}") for i in range(300)]
    rows += [(i, "run", "Same", "Same") for i in range(16)] + [(i, None, None, None) for i in range(17)]
    rows += [(5, "Twice", "A", "A"), (5, "Twice", "A", "A"), (5, "Twice", "B", "B"), (None, "Twice", "c", ""), (1, "é", "", None), (1, "", "x", "x")]
    rows += [(i, f"s{i}", "t", "t") for i in range(20)]
    docs = corpus_spark.createDataFrame(rows, "doc_id long, source string, text string, received string")
    docs = docs.repartition(5).withColumns({"tree": F.lit("x"), "place": F.lit(1), "digest": F.lit(2)})
    got = verify_documents(docs, "received", ("doc_id", "source", "text"), height).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_manifest_of_no_documents(no_documents):
    assert document_proofs(no_documents, ("doc_id", "source", "text")).count() == 0
