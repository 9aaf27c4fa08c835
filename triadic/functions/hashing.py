"""Deterministic hashes: seeded uniform draws and label-to-id hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A draw is Spark's xxhash64 of (seed, tag, keys...) cut to its low 52 bits:
# an exact integer, cheap to compute, and the same in every Spark deployment.
UNIT_HASH_BITS = 52
UNIT_HASH_SCALE = 1 << UNIT_HASH_BITS


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def unit_hash(seed: Column | int, tag: str, *keys: Column | str) -> Column:
    """52-bit non-negative integer hash of ``(seed, tag, keys...)``; divide by 2**52 for a uniform draw.

    The value depends only on the seed, the tag and the row's keys, never on
    partitioning, row order or task retries, so every sampled result is
    reproducible.  Different tags give independent draws for the same keys.
    """
    h = F.xxhash64(_col(seed).cast("long"), F.lit(tag), *[_col(k).cast("long") for k in keys])
    return h.bitwiseAND(F.lit(UNIT_HASH_SCALE - 1))


# Characters at or below U+0020 (controls and space) are padding around labels.
_CONTROL_PADDING = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def trim_controls(label: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(label), _CONTROL_PADDING, "")


def label_id(label: Column | str) -> Column:
    """64-bit vertex id of a string label.

    The label is trimmed of control/space padding, encoded as UTF-8 and hashed
    with MD5; the id is the digest's first 8 bytes read little-endian as a
    signed integer.  Null labels give null ids.
    """
    digest = F.md5(trim_controls(label))
    little_endian = F.concat(*[F.substring(digest, 2 * i + 1, 2) for i in reversed(range(8))])
    return F.conv(little_endian, 16, -10).cast("long")
