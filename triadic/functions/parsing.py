"""Strict parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK_PADDING = "^[ \\t\\r]+|[ \\t\\r]+\\z"
_SIGNED_DECIMAL = "^-?[0-9]+\\z"


def trim_blanks(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, _BLANK_PADDING, "")


def strict_long(field: Column) -> Column:
    """A base-10 signed 64-bit integer, or null.

    Only an optional leading '-' and ASCII digits are accepted; signs like '+',
    decimals, exponents, full-width digits and out-of-range values give null.
    """
    return F.when(field.rlike(_SIGNED_DECIMAL), field.try_cast("long"))
