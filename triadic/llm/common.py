"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.session import send_code as send_code

# ASCII white space, as a set of characters and as a regular expression.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

NO_ID = 2**63 - 1


def text_of(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_of(column: str = "doc_id") -> Column:
    """The document id; rows without one share an id that sorts last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def public_id(column: str) -> Column:
    """Undoes ``id_of``: null for rows that had no id."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
