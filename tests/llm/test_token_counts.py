import os
import random

import pytest
from tokenizers import Tokenizer

from triadic.llm.token_counts import TokenCounter, count_tokens, merges_of
from triadic.llm.token_ids import send_tokenizer

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def test_merges_by_trying_every_pair_anew():
    """Against rescanning all neighbours after each merge, on short strings with many ties."""
    random.seed(4)
    pairs = [(a, b) for a in ("a", "b", "ab", "ba", "aa") for b in ("a", "b", "ab", "ba", "aa")]
    for _ in range(300):
        ranks = {pair: rank for rank, pair in enumerate(random.sample(pairs, 8))}
        text = "".join(random.choice("ab") for _ in range(random.randrange(12)))
        parts = list(text)
        while known := [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]:
            at = min(known)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        assert merges_of(text, ranks) == len(text) - len(parts)


def test_counts_equal_the_tokenizer(path):
    """Made-up texts of pieces that are split or merged in unusual ways, characters of many scripts and the special token."""
    tokenizer, counter = Tokenizer.from_file(path), TokenCounter(path)
    odd = ["<|endoftext|>", "<|ENDOFTEXT|>", " ", "  ", "\n", "\t", "\x85", "\xa0", "a", "the", " The", "'s", "'S", "😀", "中文", "क़", "Ａ", "1", "½", "!!",
           "é", "é", "\U000107bb", "࢏", "﻿", "\0"]
    random.seed(1)
    for _ in range(3000):
        text = "".join(random.choice(odd) for _ in range(random.randrange(12)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
    long = "abc" * 50_000
    assert counter.count(long) == len(tokenizer.encode(long, add_special_tokens=False).ids)


def test_counts_of_odd_rows(odd_documents, no_documents, corpus_spark, path):
    name = send_tokenizer(corpus_spark, name=FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = count_tokens(odd_documents.withColumnRenamed("rate", "n_tokens"), name).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.n_tokens_ == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows)
    assert count_tokens(no_documents, name).count() == 0
