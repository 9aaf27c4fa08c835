import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triadic.llm.quality_classifier import held_out, score_quality
from triadic.llm.quality_rules import apply_quality_rules, binomial_tail, certified_level
from triadic.llm.source_mixing import copies_per_document, mix_sources, source_targets
from triadic.llm.text_stats import COUNTS, count_text


def test_text_counts_match_their_definitions():
    for text in ("", None, "a b c a b c a", "x\nx\n \n \nX!!", "é É # |\n\x0bword\x0c", "a a a a", "one two three four one two three"):
        got = dict(zip(COUNTS, count_text(text)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == len({i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)})


@pytest.fixture(scope="module")
def labelled(corpus_spark, data_root):
    folder = f"{data_root}/sf0.1"
    return corpus_spark.read.parquet(f"{folder}/documents.parquet"), corpus_spark.read.parquet(f"{folder}/labels.parquet")


def test_classifier_is_right_about_held_out_documents(labelled):
    docs, labels = labelled
    scored = score_quality(docs, labels).where(held_out()).join(labels, "doc_id").select("quality", "quality_score").collect()
    assert len(scored) > 500
    assert sum((r.quality_score >= 0.3) == (r.quality == 1) for r in scored) / len(scored) > 0.97


def test_classifier_defines_a_score_without_usable_labels(odd_documents, no_documents, labelled):
    labels = odd_documents.select("doc_id", F.lit(1).alias("quality"))
    assert {r.quality_score for r in score_quality(odd_documents, labels.where("false")).collect()} == {0.5}
    assert {r.quality_score for r in score_quality(odd_documents, labels).collect()} == {1.0}
    assert score_quality(no_documents, labels).count() == 0


def test_rules_reject_few_good_documents(labelled):
    docs, labels = labelled
    judged = apply_quality_rules(docs, labels).join(labels, "doc_id").where("NOT base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in judged}
    assert kept[1] > 0.95 and kept[0] < 0.2


def test_rules_without_labels_apply_the_base_rule_only(odd_documents, labelled):
    rows = apply_quality_rules(odd_documents, labelled[1].where("false")).collect()
    assert len(rows) == odd_documents.count() and all(r.kept != r.base_failed for r in rows)


def test_levels_are_certified_by_exact_bounds():
    assert binomial_tail(0, 100, 0.05) == pytest.approx(0.95**100)
    assert binomial_tail(2, 3, 0.5) == pytest.approx(7 / 8)
    assert certified_level([0, 0, 99], [3, 5, 1], 0.05, 0.05) == 1
    assert certified_level([0, 30, 69], [3, 5, 1], 0.05, 0.05) == 0
    assert certified_level([0, 0, 20], [3, 5, 1], 0.05, 0.05) is None


def water_level(sizes, weights, most):
    """Targets by repeated capping."""
    targets, open_ = {}, dict(sizes)
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return targets | share
        for s in over:
            targets[s] = most * open_.pop(s)
    return targets


def test_targets_match_repeated_capping(spark):
    sizes = {"a": 1000, "b": 3, "c": 20, "d": 400, "é": 1, "z": 0, None: 50}
    weights = dict(zip(sizes, [1, 2, 3, 1, 2, 3, 1]))
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(water_level(sizes, weights, 3))


def test_mix_comes_near_its_targets_and_agrees_with_itself(spark):
    rows = [(i, "w " * (1 + i % 7), "hot" if i % 3 else f"s{i % 5}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = copies_per_document(docs)
    taken = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"))
    assert all(abs(r.taken - r.target) < 0.12 * r.target for r in taken.collect())
    assert mixed.agg(F.max("mix.copies")).first()[0] <= 3
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(7)).collect())


@pytest.mark.parametrize("folder", ["sf0.001", None])
def test_sources_of_few_documents_come_near_their_targets(spark, data_root, folder):
    """Within a tenth of the target, or half the source's longest document where that is more."""
    if folder:
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    else:
        random.seed(2)
        rows = [(i, "w " * int(random.lognormvariate(4, 1.2)), f"s{i % 40}") for i in range(400)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = copies_per_document(docs).groupBy("source").agg(
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"), F.max("mix.size").alias("longest"))
    assert [r for r in mixed.collect() if abs(r.taken - r.target) > max(0.1 * r.target, r.longest / 2)] == []


def test_a_source_without_words_gets_no_copies(spark):
    docs = spark.createDataFrame([(1, "some words", "a"), (2, "", "b"), (3, None, "b")], "doc_id long, text string, source string")
    got = {r.doc_id: (r.mix.source_size, r.mix.target, r.mix.copies) for r in copies_per_document(docs).collect()}
    assert got == {1: (2, 2.0, 1), 2: (0, 0.0, 0), 3: (0, 0.0, 0)}
    assert [r.doc_id for r in mix_sources(docs).collect()] == [1]


def test_mixing_odd_rows(odd_documents, no_documents):
    assert copies_per_document(odd_documents).count() == odd_documents.count()
    assert mix_sources(odd_documents).columns == odd_documents.columns
    assert mix_sources(no_documents).count() == 0
