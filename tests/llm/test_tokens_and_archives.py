import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triadic.llm import token_files, web_archives
from triadic.llm.jobs import page_payloads
from triadic.llm.pattern_packing import pack_documents, plan_sequences
from triadic.llm.token_files import SequenceFile, id_type, read_token_files, write_token_files
from triadic.llm.token_ids import WordEncoder, send_tokenizer

NO_ID = 2**63 - 1


@pytest.fixture(scope="module")
def tokenizer(corpus_spark):
    return send_tokenizer(corpus_spark)


@pytest.fixture(scope="module")
def token_ids():
    """Encodes a text by the tokenizers library alone."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text, end: np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_special_tokens_get_the_ids_of_the_library(token_ids):
    words = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("end <|endoftext|> start", "a<|startoftext|>b É<|endoftext|><|endoftext|>", "<|ENDOFTEXT|> <| endoftext |>"):
        assert words.encode(text) == token_ids(text, 0)[:-1].tobytes()
    assert len(words.encode("end <|endoftext|> start")) == 3 * 4


def test_token_files_round_trip(odd_documents, no_documents, tokenizer, token_ids):
    index = write_token_files(odd_documents, tokenizer, length=64)
    start, want = 0, []
    for row in sorted(odd_documents.collect(), key=lambda r: (NO_ID if r.doc_id is None else r.doc_id, r.text or "")):
        ids = token_ids(row.text, 1)
        want.append((row.doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    got = read_token_files(index).select("doc_id", "start", "n_tokens", "ids").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == want
    file = SequenceFile(index.first()["file"])
    batch = file.file.get_batch(file.file.num_record_batches - 1)
    assert file.length == 64 and not batch.column("mask")[-1].as_py()[-1]
    assert read_token_files(write_token_files(no_documents, tokenizer)).count() == 0


def test_ids_of_any_vocabulary_fit():
    assert [id_type(n) for n in (1, 49_407, 65_535, 65_536, 200_000)] == ["uint16"] * 3 + ["uint32"] * 2


def test_files_are_read_back_in_slices(corpus_spark, tokenizer, monkeypatch):
    docs = corpus_spark.range(2**53, 2**53 + 300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 90).cast("int")).alias("text"))
    index = write_token_files(docs, tokenizer, length=64)
    monkeypatch.setattr(token_files, "SLICE_IDS", 500)
    got = read_token_files(index).select("doc_id", "start", F.octet_length("ids").alias("size")).orderBy("doc_id").collect()
    sizes = [r.doc_id % 90 + 1 for r in got]
    assert [r.doc_id for r in got] == list(range(2**53, 2**53 + 300)) and [r["size"] for r in got] == [4 * n for n in sizes]
    assert [r.start for r in got] == [sum(sizes[:i]) for i in range(300)]


def test_packed_documents_fill_sequences_without_gaps(odd_documents, no_documents, tokenizer, token_ids):
    placed = pack_documents(odd_documents, tokenizer).collect()
    want = []
    for row in odd_documents.collect():
        ids = token_ids(row.text, 0)
        want += [(row.doc_id, i // 2048, i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes())) for i in range(0, len(ids), 2048)]
    assert sorted((tuple(r)[:5] for r in placed), key=repr) == sorted(want, key=repr)
    filled = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    assert pack_documents(no_documents, tokenizer).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_place_everything_in_few_sequences(seed):
    lengths = np.clip(np.random.default_rng(seed).lognormal(6, 1, 3000).astype(int), 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    placed, sequences = np.zeros(2049, int), 0
    for pattern, repeats in plan_sequences(counts):
        assert sum(pattern) <= 2048
        np.add.at(placed, list(pattern), repeats)
        sequences += repeats
    assert (placed == counts).all()
    assert sequences <= 1.02 * -(-lengths.sum() // 2048) + 1


def test_archives_give_back_what_was_written(corpus_spark):
    """Made-up pages: empty, repeated, longer than a file, and one that itself looks like an archive."""
    payloads = {1: b"", 2: b"a" * 1500, 3: b"a" * 1500, 4: b"small", 5: b"small", 6: bytes(range(256)) * 60, 9: b"a" * 1500,
                7: b"WARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 40}
    rows = [(i, f"http://x/{i} z", web_archives.chunked_response(p, 700), hashlib.sha1(p).hexdigest(), len(p)) for i, p in payloads.items()]
    captures = corpus_spark.createDataFrame(rows, "capture_id long, uri string, message binary, payload_digest string, payload_bytes int").repartition(2)
    for sizes in ({"file_bytes": 4000}, {"segment_bytes": 3000}):
        files = web_archives.write_archives(web_archives.mark_revisits(captures), "2026-03-01T00:00:00Z", **sizes)
        records = web_archives.read_records(files)
        assert records.where("record_type = 'continuation'").count() > 2
        got = {r.capture_id: r for r in web_archives.describe_payloads(web_archives.assemble_responses(records)).collect()}
        assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {i: (len(p), hashlib.sha1(p).hexdigest()) for i, p in payloads.items()}
        assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 9, 3: 9}
    broken = web_archives.assemble_responses(records.where("segment IS NULL OR segment <> 2"))
    assert broken.where("record_type = 'response' AND payload IS NULL").count() >= 1
    assert web_archives.read_records(files.where("false")).count() == 0


def test_every_page_row_comes_back(corpus_spark, tmp_path):
    """Made-up pages: ids that are null, repeated or beyond the whole numbers of a double, in rows that repeat each other's html."""
    long, other = "<p>é</p>" * 300, "<b>x</b>" * 300
    rows = [(2**53 + 1, "u", long), (2**53, "u", long), (2**53 + 1, "u", long), (None, None, long), (7, "u", other), (7, "v", other), (7, "v", long),
            (None, "n", "n" * 2000), (None, "n", "n" * 2000), (8, "u", None), (9, "u", ""), (10, "u", "short"), (11, None, "short")]
    corpus_spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    found, want = {}, []
    for page, _, html in rows:
        found.setdefault(html or "", []).append(page)
    for page, _, html in rows:
        raw = (html or "").encode()
        largest = max((p for p in found[html or ""] if p is not None), default=None)
        again = len(raw) >= 1000 and page != largest
        want.append((page, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", largest if again else None))
    assert sorted(map(tuple, page_payloads(corpus_spark, str(tmp_path)).collect()), key=repr) == sorted(want, key=repr)


def test_broken_chunks_are_noticed():
    assert web_archives.decode_chunks(b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    for body in (b"", b"3\r\nab", b"zz\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        assert web_archives.decode_chunks(body) is None
