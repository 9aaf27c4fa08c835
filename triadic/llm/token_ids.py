"""Encoding texts with a word-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words and pieces of words remembered by each Python process.
REMEMBERED = 400_000

# Lower-case letters of the Latin-1 block, and words made only of them, their
# capitals and printable ASCII characters.
LATIN = "a-zß-öø-ÿ"
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]*")
# How the tokenizer splits such words, in lower case.
PLAIN_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")


def byte_characters() -> dict[int, int]:
    """The characters that stand for single bytes in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from
    U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class _Pieces(dict):
    """Ids of pieces that the tokenizer's model sees as one unit."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.model, self.characters = tokenizer.model, byte_characters()

    def __missing__(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))
        ids = array("I", [t.id for t in tokens]).tobytes()
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids


class WordEncoder(dict):
    """Ids of white-space-separated words, as little-endian unsigned 32-bit integers.

    For tokenizer files that lower-case the text, drop white space and mark
    word ends: their ids for a text are those of its words, one after the
    other, so each distinct word is encoded once and then looked up.  Words of
    Latin letters and ASCII characters are split here; all others go through
    the tokenizer as a whole, and so do words that contain a special token.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # In any case, as some tokenizers look for them in the lower-cased text.
        self.special = re.compile("|".join(names) or "(?!)", re.IGNORECASE)
        self.pieces = _Pieces(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text) and not self.special.search(text):
            ids = b"".join(map(self.pieces.__getitem__, PLAIN_PIECES.findall(text.lower())))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def encoder(file_name: str) -> WordEncoder:
    """The encoder of a file sent by ``send_tokenizer``; kept while the Python process lives."""
    return WordEncoder(SparkFiles.get(file_name))


def send_tokenizer(spark: SparkSession, path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Sends a tokenizer file to all executors and returns the name they know it by.

    Without a path, it is the file ``name`` in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
