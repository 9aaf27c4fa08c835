"""Column expressions shared by the operators (all JVM-side built-ins)."""

from triadic.functions.binning import degree_bin, utc_date, wedge_count
from triadic.functions.hashing import label_id, trim_controls, unit_hash, UNIT_HASH_SCALE
from triadic.functions.parsing import strict_long, trim_blanks

__all__ = [
    "UNIT_HASH_SCALE",
    "degree_bin",
    "label_id",
    "strict_long",
    "trim_blanks",
    "trim_controls",
    "unit_hash",
    "utc_date",
    "wedge_count",
]
