"""A toxicity classifier on character n-grams.

Each n-gram that occurs in a text is a feature, and each that is repeated there
is another: a long clean text holds many a telling n-gram once, by chance.
A feature is scaled by the logarithm of how much more often toxic texts have it
than others (the log-count ratio of naive Bayes). A logistic regression on the
scaled features gives the score. The model is trained on a bounded sample of
labelled texts. Length, strength and steps below gave the least log loss in a
cross-validation among training labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import free_name, per_text, small_batches, stored
from ledgerwatch.llm.source_mixing import uniform

BUCKETS = 1 << 18
# One feature for an n-gram's occurrence and one for its repetition.
FEATURES = 2 * BUCKETS
LENGTH = 6
# Texts of each class to train on, in expectation: the bound of what the one
# training task holds. Held-out accuracy hardly changes beyond.
TRAINING_TEXTS = 3000
# Features in fewer training texts have no weight.
LEAST_TEXTS = 5
SMOOTHING = 1.0
# Features whose log-count ratio is nearer to 0 have no weight either.
LEAST_RATIO = 0.4
# Nor have those whose shares of toxic and other texts differ by fewer standard
# errors. Without this, a small training set drowns telling n-grams in chance ones.
LEAST_DEVIATION = 3.0
SHRINKAGE = 0.1
STEPS = 300
THRESHOLD = 0.7


def ngrams(text: str, active: np.ndarray | None = None) -> np.ndarray:
    """The features of a text, each once. ``active`` marks the features to keep."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(codes) < LENGTH:
        return np.empty(0, np.int32)
    codes *= np.uint64(0x9E3779B97F4A7C15)
    mixed = codes[:len(codes) - LENGTH + 1]
    for n in range(1, LENGTH):
        mixed = mixed * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[n:len(codes) - LENGTH + 1 + n] >> np.uint64(7)
    bucket = (mixed >> np.uint64(46)).astype(np.int32)
    if active is not None:
        bucket = bucket[(active[:BUCKETS] | active[BUCKETS:])[bucket]]
    once, times = np.unique(bucket, return_counts=True)
    features = np.concatenate([once, once[times > 1] + BUCKETS]).astype(np.int32)
    return features if active is None else features[active[features]]


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float) -> tuple[np.ndarray, float]:
    """Feature weights and intercept. ``toxic_share`` is the share of toxic texts to expect."""
    rows = [ngrams(t) for t in texts]
    sizes = np.array([len(r) for r in rows], np.int64)
    columns = np.concatenate([*rows, np.empty(0, np.int32)])
    is_toxic = np.repeat(toxic, sizes)
    with_it = [np.bincount(columns[is_toxic == label], minlength=FEATURES) for label in (False, True)]
    totals = [(~toxic).sum() + 2 * SMOOTHING, toxic.sum() + 2 * SMOOTHING]
    shares = [(with_it[label] + SMOOTHING) / totals[label] for label in (0, 1)]
    ratio = np.log(shares[1]) - np.log(shares[0])
    overall = (with_it[0] + with_it[1] + 2 * SMOOTHING) / sum(totals)
    error = np.sqrt(overall * (1 - overall) * (1 / totals[0] + 1 / totals[1]))
    ratio[(with_it[0] + with_it[1] < LEAST_TEXTS) | (abs(ratio) < LEAST_RATIO)
          | (abs(shares[1] - shares[0]) < LEAST_DEVIATION * error)] = 0
    ratio = ratio.astype(np.float32)
    # Both classes count as if they had their expected shares.
    importance = np.where(toxic, toxic_share / max(1, toxic.sum()), (1 - toxic_share) / max(1, (~toxic).sum()))
    row_of = np.repeat(np.arange(len(rows)), sizes)
    values = ratio[columns]
    used = values != 0
    row_of, columns, values = row_of[used], columns[used], values[used]
    weights, intercept = np.zeros(FEATURES), math.log(toxic_share / (1 - toxic_share))
    mean, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, STEPS + 1):
        margin = np.clip(np.bincount(row_of, weights[columns] * values, len(rows)) + intercept, -30, 30)
        error = importance * (1 / (1 + np.exp(-margin)) - toxic)
        slope = np.append(np.bincount(columns, error[row_of] * values, FEATURES) + SHRINKAGE * weights / len(rows), error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
        weights -= move[:-1]
        intercept -= move[-1]
    return (weights * ratio).astype(np.float32), float(intercept)


def training_sample(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, seed: int = 1) -> tuple[DataFrame, float]:
    """About ``texts`` labelled texts of each class (``text``, ``toxic``), and the share of toxic ones among all labels.

    ``labels`` has ``doc_id`` and ``toxic``. Rows without either are left out; an id labelled both
    ways counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(1.0, texts / max(1, counts.get(True, 0)))).otherwise(
        min(1.0, texts / max(1, counts.get(False, 0))))
    drawn = stored(known.where(uniform(seed, F.col("doc_id")) < share), "labels")
    return docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic"), (
        counts.get(True, 0) / max(1, sum(counts.values())))


def train(sample: DataFrame, toxic_share: float) -> tuple[np.ndarray, float]:
    """Fits the classifier in one task to a sample of bounded size. Without labels all texts score alike."""
    share = min(0.999, max(0.001, toxic_share))

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        weights, intercept = fit(texts.text.fillna("").tolist(), texts.toxic.to_numpy(bool), share)
        yield pd.DataFrame({"weights": [weights.tobytes()], "intercept": [intercept]})

    small_batches(sample.sparkSession)
    row = sample.repartition(1).mapInPandas(fit_all, "weights binary, intercept double").first()
    if row is None:
        return np.zeros(FEATURES, np.float32), math.log(share / (1 - share))
    return np.frombuffer(bytes(row[0]), np.float32), row[1]


def score_column(docs: DataFrame, model: tuple[np.ndarray, float]) -> Column:
    """The probability that a text is toxic. Null and empty texts are scored like others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> dict[str, list]:
        weights, intercept = shared.value
        active = weights != 0
        margins = np.array([weights[ngrams(t, active)].sum(dtype=float) for t in texts]) + intercept
        return {"score": 1 / (1 + np.exp(-np.clip(margins, -30, 30)))}

    small_batches(docs.sparkSession)
    return per_text(score, "score double")["score"]


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with their columns unchanged."""
    score = free_name(docs, "toxicity")
    scored = docs.withColumn(score, score_column(docs, model))
    return scored.where(F.col(score) < threshold).drop(score)
