import hashlib
import random
from collections import Counter

import pytest

from triadic.llm import repeated_passages
from triadic.llm.repeated_lines import drop_repeated_lines
from triadic.llm.suffix_order import shared_windows, sort_suffixes

NO_ID = 2**63 - 1
SPACES = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def test_repeated_lines_stay_in_the_first_document(odd_documents, no_documents):
    rows = [(NO_ID if r.doc_id is None else r.doc_id, r.text or "") for r in odd_documents.collect()]
    holders = {}
    for doc, text in rows:
        for line in text.split("\n"):
            holders.setdefault(line.strip(SPACES).translate(LOWER), set()).add(doc)

    def goes(doc, line):
        key = line.strip(SPACES).translate(LOWER)
        return len(key) >= 10 and len(holders[key]) >= 2 and doc != min(holders[key])

    want = []
    for doc, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if not goes(doc, line)]
        want.append((None if doc == NO_ID else doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = drop_repeated_lines(odd_documents)
    assert got.columns[:-1] == odd_documents.columns
    assert sorted(map(tuple, got.select("doc_id", "lines.total", "lines.dropped", "text").collect()), key=repr) == sorted(want, key=repr)
    assert any(w[2] for w in want)
    assert drop_repeated_lines(no_documents).count() == 0


def test_suffixes_sort_like_bytes():
    random.seed(1)
    for _ in range(60):
        found = [bytes(random.choice(b"ab") for _ in range(random.randrange(60))) for _ in range(random.randrange(1, 80))]
        found += [b"a" * 30 + s for s in found[:20]]
        assert [found[i] for i in sort_suffixes(found)] == sorted(found)


def test_shared_windows_match_comparing_all_texts():
    random.seed(2)
    for _ in range(200):
        at = [random.randrange(9) for _ in range(random.randrange(2, 9))]
        texts = [bytes(random.choice(b"ab") for _ in range(a)) + b"X" + bytes(random.choice(b"ab") for _ in range(9)) for a in at]
        want = {(i, d) for i, t in enumerate(texts) for d in range(at[i] + 1)
                if len(t[at[i] - d:][:8]) == 8 and any(j != i and d <= at[j] and texts[j][at[j] - d:][:8] == t[at[i] - d:][:8] for j in range(len(texts)))}
        assert {(i, d) for i, low, high in shared_windows(texts, at, 8) for d in range(max(low, 0), high + 1)} == want


@pytest.mark.parametrize("together", [5000, 2])
def test_removed_passages_match_counting_every_window(corpus_spark, odd_documents, together):
    """Made-up texts from shared passages around the window's length, also repeated within one text."""
    random.seed(5)
    passages = ["".join(random.choice("ab c") for _ in range(n)) for n in (150, 199, 200, 201, 260, 420)]

    def part():
        return random.choice(passages)[random.choice([0, 0, 7]):] if random.random() < 0.6 else "xyz " * random.randrange(20)

    made = [(i, "".join(part() for _ in range(random.randrange(6)))) for i in range(80)]
    made += [(r.doc_id, r.text) for r in odd_documents.collect()]
    counts = Counter(raw[p:p + 200] for raw in ((t or "").encode() for _, t in made) for p in range(len(raw) - 199))
    want = []
    for doc, text in made:
        raw = (text or "").encode()
        gone = {q for p in range(len(raw) - 199) if counts[raw[p:p + 200]] > 1 for q in range(p, p + 200)}
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        want.append((doc, len(raw), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    docs = corpus_spark.createDataFrame(made, "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(docs, together).select(
        "doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans", "passages.kept_sha256")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert repeated_passages.remove_repeated_passages(docs.where("false")).count() == 0


def test_a_frequent_phrase_with_many_surroundings_is_divided(corpus_spark):
    """Made-up texts around one phrase: most differ close to it, some share a window to its left, its right or around it."""
    random.seed(7)
    phrase = "the phrase that stands in every single one of the documents of this corpus"

    def noise(n):
        return "".join(random.choice("abcdefgh ") for _ in range(n))

    left, right = noise(150), noise(150)
    made = [(i, noise(180) + phrase + noise(180)) for i in range(60)] + [(i, noise(40) + left + phrase + noise(180)) for i in range(60, 70)]
    made += [(i, noise(180) + phrase + right + noise(9)) for i in range(70, 80)] + [(i, noise(99) + left[70:] + phrase + right[:70] + noise(99)) for i in range(80, 90)]
    docs = corpus_spark.createDataFrame(made, "doc_id long, text string")
    want = {r.doc_id: r.passages.kept_sha256 for r in repeated_passages.remove_repeated_passages(docs).collect()}
    got = {r.doc_id: r.passages.kept_sha256 for r in repeated_passages.remove_repeated_passages(docs, 4).collect()}
    counts = Counter(t[p:p + 200] for _, t in made for p in range(len(t) - 199))
    shared = {i for i, t in made if any(counts[t[p:p + 200]] > 1 for p in range(len(t) - 199))}
    assert got == want and shared == {i for i, t in made if got[i] != hashlib.sha256(t.encode()).hexdigest()} == set(range(60, 90))
