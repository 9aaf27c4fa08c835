"""Degree bins and wedge counts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def degree_bin(degree: Column | str, tau: int = 1000, omega: float = 2) -> Column:
    """Bin id of a degree: the degree itself below ``tau``, then bins that widen.

    From ``tau`` up the bin is ``floor(ln(1 + (omega-1)*(d-tau)/ln(omega))) + tau``
    with natural logarithms.  The division by ``ln(omega)`` sits inside the outer
    logarithm, so consecutive bins widen by about ``e`` rather than ``omega``;
    this keeps bin ids comparable with profiles produced by earlier tools.
    """
    d = _col(degree)
    scaled = (F.lit(omega - 1) * (d - F.lit(tau))).cast("double") / F.lit(math.log(omega))
    grown = F.floor(F.log(F.lit(1.0) + scaled)) + F.lit(tau)
    return F.when(d < F.lit(tau), d).otherwise(grown).cast("long")


def wedge_count(degree: Column | str) -> Column:
    """``d(d-1)/2`` in exact 64-bit arithmetic (the product is always even)."""
    d = _col(degree).cast("long")
    return F.shiftright(d * (d - F.lit(1)), 1)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
