"""Corpus jobs over the tables of a data folder: each takes ``(spark, folder)`` and returns one row per document or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triadic.llm import exact_copies, lexical_search, near_copies, pattern_packing, quality_classifier
from triadic.llm import quality_rules, repeated_lines, repeated_passages, source_mixing, token_counts, token_files, web_archives
from triadic.llm.common import documents, send_code, text_of
from triadic.llm.token_ids import send_tokenizer

# From this probability of good quality on, a document is taken for good.
GOOD_QUALITY = 0.3
# Few pages are longer than this.
PAGE_SEGMENT_BYTES = 16_384


def page_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads them back: size and digest of every page, and which page it repeats."""
    send_code(spark)
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = documents(spark, folder, "pages").select(
        F.col("page_id").cast("long").alias("capture_id"), F.col("url").cast("string").alias("uri"), html.alias("html"),
        F.sha1(html).alias("payload_digest"), F.octet_length(html).alias("payload_bytes"))
    marked = web_archives.mark_revisits(captures).withColumn("message", web_archives.chunked_responses("html"))
    files = web_archives.write_archives(marked, date="2026-03-01T00:00:00Z", segment_bytes=PAGE_SEGMENT_BYTES)
    found = web_archives.describe_payloads(web_archives.assemble_responses(web_archives.read_records(files)))
    return found.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when all passages of 200 bytes or more that occur twice are removed."""
    send_code(spark)
    cut = repeated_passages.remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans", "passages.kept_sha256")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    send_code(spark)
    return near_copies.near_copies(documents(spark, folder), words=3, percent=85)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal up to white space."""
    return exact_copies.exact_copies(documents(spark, folder))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to documents that have them too, and a checksum of the rest."""
    cut = repeated_lines.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                      F.sha2("text", 256).alias("kept_sha256"))


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and reads every document's ids back."""
    send_code(spark)
    index = token_files.write_token_files(documents(spark, folder), send_tokenizer(spark))
    return token_files.read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they look at."""
    send_code(spark)
    judged = quality_rules.apply_quality_rules(documents(spark, folder), documents(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's score of every document and whether it was set aside for evaluation."""
    send_code(spark)
    scored = quality_classifier.score_quality(documents(spark, folder).select("doc_id", "text"), documents(spark, folder, "labels"))
    return scored.select("doc_id", quality_classifier.held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = source_mixing.copies_per_document(documents(spark, folder).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    send_code(spark)
    return pattern_packing.pack_documents(documents(spark, folder), send_tokenizer(spark))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    send_code(spark)
    tokenizer = send_tokenizer(spark, name="byte_bpe_50k.json")
    counted = token_counts.count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer)
    return counted.select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    send_code(spark)
    return lexical_search.best_documents(documents(spark, folder), documents(spark, folder, "benchmark"))
