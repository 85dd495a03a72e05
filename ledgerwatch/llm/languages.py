"""The languages of a document and their shares.

A text is taken as a mixture of languages, each with its own frequencies of
character trigrams. Expectation-maximisation estimates the shares; languages are
added one by one as long as the likelihood gains more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import per_text, small_batches, with_text_columns
from ledgerwatch.llm.source_mixing import uniform

BUCKETS = 1 << 15
# Texts of each language to learn from, in expectation: the bound of what a training task holds.
TEXTS_PER_LANGUAGE = 2000
SMOOTHING = 0.5
ITERATIONS = 20
# What a further language must add to the log likelihood: a fixed part, and a part for
# each trigram. Trigrams overlap, so chance gains grow with the text.
PENALTY, PENALTY_PER_TRIGRAM = 10.0, 0.05
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Names of the languages, and the probability of each bucket (rows) in each language (columns)."""

    names: list[str]
    probabilities: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur. Characters that aren't letters count as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xC0) | np.isin(codes, [0xAA, 0xB5, 0xBA])
    codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])].astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + codes[2:] * np.uint64(0x165667B19E3779F9))
    return np.bincount(((mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)


def learn_languages(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE, seed: int = 1) -> LanguageModel:
    """Trigram frequencies of each value of ``lang``, from about ``texts`` texts of each.

    Rows without ``lang`` are left out.
    """
    known = labelled.where("lang is not null").select("lang", "text")
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, texts / n)))])
    drawn = known.where(uniform(seed, F.col("text")) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.text.fillna("").groupby(batch.lang):
                total = sum(map(trigrams, texts), np.zeros(BUCKETS, np.int64))
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    small_batches(labelled.sparkSession)
    # At most BUCKETS rows for each language, however many texts were drawn.
    rows = drawn.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts)
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    table[rows.bucket, [names.index(lang) for lang in rows.lang]] += rows.n
    return LanguageModel(names, table / table.sum(axis=0))


def mixture(counts: np.ndarray, likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """The languages' shares by expectation-maximisation, and the log likelihood."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    total = counts.sum()
    for _ in range(ITERATIONS):
        shares = shares * (counts / (likelihoods @ shares) @ likelihoods) / total
    return shares, float(counts @ np.log(likelihoods @ shares))


def identify(text: str, model: LanguageModel) -> tuple[str, float, list[str], list[float]]:
    """The main language, its share in the mixture of all languages, and the selected set with shares."""
    if not model.names or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, [], []
    counts = trigrams(text)
    buckets = np.flatnonzero(counts)
    counts, likelihoods = counts[buckets].astype(float), model.probabilities[buckets]
    every, _ = mixture(counts, likelihoods)
    order = np.argsort(-every, kind="stable")
    chosen, shares, best = order[:1], np.ones(1), float(counts @ np.log(likelihoods[:, order[0]]))
    for size in range(2, len(order) + 1):
        more, gained = mixture(counts, likelihoods[:, order[:size]])
        if gained - best <= PENALTY + PENALTY_PER_TRIGRAM * counts.sum():
            break
        chosen, shares, best = order[:size], more, gained
    first = int(np.argmax(shares))
    return (model.names[chosen[first]], float(min(1.0, every[chosen[first]])),
            [model.names[i] for i in chosen], shares.tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the text), ``languages`` and ``shares``.

    Texts that are null or have no letter get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["lang_pred", "score", "languages", "shares"]

    def measure(texts: list[str]) -> dict[str, list]:
        found = [identify(t, shared.value) for t in texts]
        return {name: [f[i] for f in found] for i, name in enumerate(names)}

    small_batches(docs.sparkSession)
    schema = "lang_pred string, score double, languages array<string>, shares array<double>"
    return with_text_columns(docs, per_text(measure, schema), names)
