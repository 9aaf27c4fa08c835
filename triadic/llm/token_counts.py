"""Counting a text's tokens without producing their ids.

For byte-level BPE vocabularies.  A piece of text starts as one symbol per
byte; every merge joins two neighbours into one, so the number of tokens is the
number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from triadic.llm.common import free_name, text_of
from triadic.llm.token_ids import REMEMBERED, byte_characters

# How byte-level vocabularies split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class no Unicode version has changed: Latin to Cyrillic,
# dashes and quotation marks, kana, Chinese characters and Hangul.  Texts with
# any other are split by the tokenizer itself, whose Unicode version decides.
UNSETTLED = re.compile("[^\0-ԯ‐-‧ぁ-ゖ一-龥가-힣]")


def merges_of(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many merges ``symbols`` allow when the pair of lowest rank, leftmost first, is always joined next.

    The symbols form a linked list; a heap holds the pairs of neighbours.  A
    pair that has changed since it entered the heap is skipped when it comes up.
    """
    part: list[str | None] = list(symbols)
    after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
    heap = [(ranks[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, at, left, right = heappop(heap)
        gone = after[at]
        if part[at] != left or gone == len(part) or part[gone] != right:
            continue
        merges += 1
        part[at], part[gone] = left + right, None
        after[at] = following = after[gone]
        if following < len(part):
            before[following] = at
            if (pair := (part[at], part[following])) in ranks:
                heappush(heap, (ranks[pair], at, *pair))
        if (previous := before[at]) >= 0 and (pair := (part[previous], part[at])) in ranks:
            heappush(heap, (ranks[pair], previous, *pair))
    return merges


class TokenCounter(dict):
    """Token counts of pieces, worked out once for each distinct piece."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(merges)}
        self.characters = byte_characters()
        tokenizer = Tokenizer.from_file(path)
        self.splitter = tokenizer.pre_tokenizer
        names = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or "(?!)")

    def __missing__(self, piece: str) -> int:
        symbols = piece.encode().decode("latin-1").translate(self.characters)
        count = len(symbols) - merges_of(symbols, self.ranks)
        if len(self) < REMEMBERED:
            self[piece] = count
        return count

    def pieces(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string in it is one token."""
        parts = self.special.split(text or "")
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)


@lru_cache(maxsize=1)
def counter(file_name: str) -> TokenCounter:
    """The counter of a file sent by ``send_tokenizer``; kept while the Python process lives."""
    return TokenCounter(SparkFiles.get(file_name))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with a column ``n_tokens``: what the tokenizer gives for the whole text, without added begin or end.

    ``tokenizer`` names a byte-level BPE file sent by ``send_tokenizer``.
    Null and empty texts have 0 tokens; every row is counted, also repeated
    ones.  Documents stay where they are: nothing is shuffled.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = counter(tokenizer)
        for texts in batches:
            yield texts.map(known.count)

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(free_name(docs, "n_tokens"), F.pandas_udf(count, LongType())(text_of()))
