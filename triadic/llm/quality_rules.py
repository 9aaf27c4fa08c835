"""Filtering rules whose cutoffs are chosen with a guarantee on wrongly rejected documents.

Every rule compares one statistic of a text with a cutoff.  The cutoffs of all
rules move together through ``LEVELS``, from lax to strict.  For each stratum
of documents the labelled holdouts decide how far they may go: a level is
certified when an exact binomial test shows that it rejects at most ``risk`` of
the stratum's good documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triadic.llm.common import id_of, public_id, text_of
from triadic.llm.text_stats import COUNTS, text_counts
from triadic.session import stored

# Multiples of the value that 99 in 100 good documents stay below.
LEVELS = (16.0, 8.0, 4.0, 3.0, 2.0, 1.5, 1.0)
# Strata by length: from 50, and from 300 words on.
STRATA = (50, 300)
DAMPING = 10.0


def statistics() -> dict[str, Column]:
    """What the rules look at, by name; a higher value is worse.  Short texts are damped by ten ordinary words."""
    words = F.col("n_words") + DAMPING
    return {
        "symbols": F.col("n_symbols") / words,
        "exclaims": F.col("n_exclaims") / words,
        "doubled": F.col("n_doubled_words") / words,
        "repeats": F.col("n_repeat_words") / words,
        "capitals": F.col("n_upper") / (F.col("n_upper") + F.col("n_lower") + 5 * DAMPING),
        "dup_lines": F.col("n_dup_lines") / (F.col("n_lines") + DAMPING),
    }


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    """Index of the last entry of ``STRATA`` that the text's length reaches."""
    return sum((F.col("n_words") >= least).cast("int") for least in STRATA[1:])


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def certified_level(good: list[int], bad: list[int], risk: float, error: float) -> int | None:
    """The level to apply in a stratum, or None for no rule at all.

    ``good[i]`` and ``bad[i]`` count the holdouts that level ``i`` is the first
    to reject; the last entry counts those that none rejects.  Levels are
    tested from lax to strict and testing stops at the first failure, so each
    stratum as a whole errs with probability at most ``error``.  Of the
    certified levels the one that best separates bad from good is taken, the
    laxest of equals.
    """
    n_good, n_bad = sum(good), max(sum(bad), 1)
    best, best_gain, lost, caught = None, 0.0, 0, 0
    for level in range(len(good) - 1):
        lost += good[level]
        caught += bad[level]
        if not n_good or binomial_tail(lost, n_good, risk) > error:
            break
        gain = caught / n_bad - lost / n_good
        if gain > best_gain:
            best, best_gain = level, gain
    return best


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """``(doc_id, <text counts>, base_failed, kept)`` for every row of ``docs``.

    A quarter of the labelled good documents sets the scale of the statistics;
    all other labelled documents are holdouts.  With probability ``1 - error``
    over all strata together (Bonferroni), the rules reject at most ``risk`` of
    the good documents that pass the base rule in each stratum.  Strata with
    too few holdouts to show that keep everything that passes the base rule,
    as do all without labels.  Empty and null texts fail the base rule.
    Labels without id or quality are skipped; where labels of an id disagree,
    the lowest counts.
    """
    counts = stored(docs.select(id_of().alias("doc"), text_counts(text_of()).alias("c")).select("doc", "c.*"), "text-counts")
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy(
        F.col("doc_id").cast("long").alias("doc")).agg(F.min("quality").alias("quality"))
    stats = statistics()
    labelled = counts.where(~base_failed()).join(known, "doc").select(
        "quality", stratum().alias("stratum"), *[v.alias(k) for k, v in stats.items()],
        ((F.col("quality") == 1) & (F.pmod(F.xxhash64("doc"), F.lit(4)) == 0)).alias("scales"))
    scale = labelled.where("scales").agg(*[F.percentile_approx(k, 0.99, 10000).alias(k) for k in stats]).first()
    chosen: dict[int, int | None] = {}
    if scale[0] is not None:
        cutoffs = {k: [0.01 + level * scale[k] for level in LEVELS] for k in stats}

        def rejected(level: int, columns: dict[str, Column]) -> Column:
            return F.greatest(*[columns[k] > F.lit(cutoffs[k][level]) for k in stats])

        named = {k: F.col(k) for k in stats}
        first = F.coalesce(*[F.when(rejected(i, named), F.lit(i)) for i in range(len(LEVELS))], F.lit(len(LEVELS)))
        tally = labelled.where("NOT scales").groupBy("stratum", "quality", first.alias("level")).count().collect()
        for s in range(len(STRATA)):
            found = {(r["quality"], r["level"]): r["count"] for r in tally if r["stratum"] == s}
            good, bad = ([found.get((q, i), 0) for i in range(len(LEVELS) + 1)] for q in (1, 0))
            chosen[s] = certified_level(good, bad, risk, error / len(STRATA))
    verdict = F.lit(False)
    for s, level in chosen.items():
        if level is not None:
            verdict = verdict | ((stratum() == s) & rejected(level, stats))
    return counts.select(public_id("doc").alias("doc_id"), *COUNTS, base_failed().alias("base_failed"),
                         (~base_failed() & ~verdict).alias("kept"))
