"""A quality classifier: regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triadic.llm.common import free_name, text_of
from triadic.llm.text_stats import text_counts

# Training reads at most this many labelled documents, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
# Ratios are formed as if each text had this many more ordinary words, so that
# one odd word does not decide about a very short text.
DAMPING = 10.0


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): its mean, the inverse of its covariance's Cholesky factor, and its constant term.

    The factor is computed once, when the model is fitted.  ``share`` is the
    score of every document when the training rows hold only one class.
    """

    means: tuple[np.ndarray, ...]
    factors: tuple[np.ndarray, ...]
    constants: tuple[float, ...]
    share: float | None = None


def features(counts: Column) -> list[Column]:
    """Transformed statistics of a text from its ``text_counts``; each is near normal for ordinary prose."""
    words = counts["n_words"] + F.lit(DAMPING)

    def per_word(name: str, scale: float) -> Column:
        return F.log1p(scale * counts[name] / words)

    return [
        F.log(words), F.log((counts["word_chars"] + 5 * DAMPING) / words),
        per_word("n_symbols", 20), per_word("n_exclaims", 20), per_word("n_doubled_words", 20),
        per_word("n_repeat_words", 5), (counts["n_distinct_words"] + DAMPING) / words,
        per_word("n_upper", 5), per_word("n_stops", 5),
    ]


def fit_discriminant(rows: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fits the classes from ``rows`` with columns ``label`` (0 or 1) and ``x`` (array of features).

    Each class covariance is ``(1 - shrinkage)`` of its own plus ``shrinkage``
    of the diagonal of all rows'.  Only sums leave Spark, one row per class.
    """
    first = rows.first()
    if first is None:
        return Discriminant((), (), (), 0.5)
    d = len(first["x"])
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.col("x")[i] for i in range(d)]
    sums = {r["label"]: r for r in rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("ss")).collect()}
    if len(sums) < 2:
        return Discriminant((), (), (), float(next(iter(sums))))

    def moments(n: float, s: np.ndarray, ss: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, ss):
            second[i, j] = second[j, i] = v
        mean = s / n
        return mean, (second / n) - np.outer(mean, mean)

    parts = {c: (float(r["n"]), np.array(r["s"]), np.array(r["ss"])) for c, r in sums.items()}
    total = sum(p[0] for p in parts.values())
    pooled = moments(total, parts[0][1] + parts[1][1], parts[0][2] + parts[1][2])[1]
    spread = np.diag(np.maximum(np.diag(pooled), 1e-6))
    means, factors, constants = [], [], []
    for c in (0, 1):
        n, s, ss = parts[c]
        mean, own = moments(n, s, ss)
        lower = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(float(np.log(n / total) - np.log(np.diag(lower)).sum()))
    return Discriminant(tuple(means), tuple(factors), tuple(constants))


def class_one_probability(model: Discriminant, x: Column) -> Column:
    """The model's probability of class 1 for a feature array: the logistic of the log-density difference."""
    if model.share is not None:
        return F.lit(model.share)

    def log_density(c: int) -> Column:
        centred = [x[i] - F.lit(float(m)) for i, m in enumerate(model.means[c])]
        distance = F.lit(0.0)
        for i, row in enumerate(model.factors[c]):
            z = F.lit(0.0)
            for j in range(i + 1):
                z = z + F.lit(float(row[j])) * centred[j]
            distance = distance + z * z
        return F.lit(model.constants[c]) - distance / 2

    gap = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), log_density(0) - log_density(1)))
    return 1 / (1 + F.exp(gap))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for evaluation: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1,
                  max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``docs`` with a double column ``quality_score``: the probability that ``labels.quality`` is 1.

    The model learns from labelled documents that are not ``held_out``, at most
    ``max_training_rows`` of them, and sees nothing but their texts.  Labels
    without id or quality are skipped; where labels of an id disagree, the
    lowest counts.  Without labels every score is 0.5, with labels of one class
    only it is that class.  Empty texts are scored like any other.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy(
        F.col("doc_id").cast("long").alias("labelled")).agg(F.min("quality").cast("int").alias("label"))
    # Bounded by max_training_rows, hence safe to broadcast.
    sample = F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_training_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("labelled"), text_of().alias("text")).join(sample, "labelled")
    counted = texts.select("label", text_counts("text").alias("counts"))
    training = counted.select("label", F.array(*features(F.col("counts"))).alias("x"))
    model = fit_discriminant(training.persist(), shrinkage)
    training.unpersist()
    name, x = free_name(docs, "quality_score"), free_name(docs, "x")
    counts = free_name(docs, "counts")
    rows = docs.select("*", text_counts(text_of()).alias(counts))
    rows = rows.select(*[F.col(f"`{c}`") for c in docs.columns], F.array(*features(F.col(counts))).alias(x))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], class_one_probability(model, F.col(x)).alias(name))
