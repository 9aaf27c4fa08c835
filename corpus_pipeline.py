"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is the previous
stage's result and ``folder`` holds the input tables.  ``run`` writes every
stage's result to the shared work folder and reads it back for the next one.

All stages take null texts for empty ones, rows without an id for one document
that sorts last, and tables without rows.  Repeated rows are copies: one of
them stays from the third stage on, as rows of equal id are kept or dropped
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.llm.common import WORD, documents, free_name, id_of, send_code
from triadic.llm.jobs import GOOD_QUALITY
from triadic.llm.near_copies import near_copies
from triadic.llm.pattern_packing import pack_documents
from triadic.llm.quality_classifier import score_quality
from triadic.llm.repeated_lines import drop_repeated_lines
from triadic.llm.source_mixing import mix_sources
from triadic.llm.token_ids import send_tokenizer
from triadic.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier takes for bad."""
    send_code(spark)
    scored = score_quality(docs, documents(spark, folder, "labels"))
    return scored.where(F.col(scored.columns[-1]) >= GOOD_QUALITY).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves each repeated line only in the first document that has it; ``n_chars`` follows the text.

    Documents of which only white space is left go.  Those that had no more
    than that from the start stay.
    """
    cut = drop_repeated_lines(docs)
    emptied = (F.col(cut.columns[-1])["dropped"] > 0) & ~F.col("text").rlike(WORD)
    cut = cut.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves the document of smallest id of each group of near copies (five-word shingles, 80% alike)."""
    send_code(spark)
    name = free_name(docs, "kept_id")
    kept = near_copies(docs, words=5, percent=80).where("kept").select(id_of().alias(name))
    return docs.join(kept.hint("shuffle_hash"), id_of() == F.col(name), "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins the documents of each source to its target share."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places all token ids in sequences of 2048."""
    send_code(spark)
    return pack_documents(docs, send_tokenizer(spark))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder`` and returns the last one's result."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
