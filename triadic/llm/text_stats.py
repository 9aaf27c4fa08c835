"""Counts that describe how a text is written, shared by the quality operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
STOPS = b".,;:?"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_doubled_words", "n_upper", "n_lower", "n_digits", "n_stops", "n_exclaims",
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text (all 0, but one line, for an empty or null one).

    Words are split at ASCII white space, which is what ``bytes.split`` does.
    A line counts as repeated when it has a word and equals an earlier line.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = raw.split(b"\n")
    with_words = [line for line in lines if line.strip()]
    size = len(raw)

    def occurrences(of: bytes) -> int:
        return size - len(raw.translate(None, of))

    return (
        len(words), len(text) - size + sum(map(len, words)), occurrences(SYMBOLS), len(with_words) - len(set(with_words)),
        repeated_words(words), len(lines), len(set(words)), sum(map(eq, words, words[1:])),
        occurrences(UPPER), occurrences(LOWER), occurrences(DIGITS), occurrences(STOPS), raw.count(b"!"),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Struct of ``COUNTS`` for a text column; whole texts, one pass."""
    for texts in batches:
        yield pd.DataFrame(list(map(count_text, texts)), columns=COUNTS, dtype="int64")
