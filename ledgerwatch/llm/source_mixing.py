"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings its share of the text to the
target. A document's number of copies is drawn from a Poisson distribution with
that mean by inverting it at a number hashed from the document, so the draw is
the same in every run and needs no state. The copies are then shuffled globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import free_name, quoted

# A Poisson number with a large mean is a sum of ones with at most this mean,
# whose probabilities a double can hold.
LARGEST_STEP = 16.0
# Beyond this many copies at a mean of 16, less than 1e-17 of the distribution is left.
MOST_PER_STEP = 64


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns, in steps of 2^-53."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, weights: dict[str, float], size: Column,
                     epochs: float = 1.0) -> tuple[dict[str, float], float]:
    """The mean number of copies of a document of each source in ``weights``, and of all others.

    ``weights`` are shares of the output's text, 1 in all at most; the other
    sources keep their proportions in what is left. Sources without text get
    rate 0. At most one number for each entry of ``weights`` reaches the driver.
    """
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be shares that add up to 1 at most")
    group = F.when(F.col("source").isin(list(weights)), F.col("source"))
    sizes = {r[0]: r[1] or 0 for r in docs.groupBy(group.alias("source")).agg(F.sum(size.cast("double"))).collect()}
    total = epochs * sum(sizes.values())
    rate = {s: w * total / sizes[s] if sizes.get(s) else 0.0 for s, w in weights.items()}
    rest = max(0.0, 1 - sum(weights.values()))
    return rate, rest * total / sizes[None] if sizes.get(None) else 0.0


def distribution(mean: float) -> list[float]:
    """The Poisson distribution function at 0, 1, 2, ..."""
    term = below = math.exp(-mean)
    steps = [below]
    for k in range(1, MOST_PER_STEP + 1):
        term *= mean / k
        below += term
        steps.append(below)
    return steps


def copies(mean_of: dict[str, float], other_mean: float, key: Column, seed: int) -> Column:
    """The Poisson number of a document: the distribution of its source, inverted.

    A large mean is cut into equal parts, each inverted at a number of its own.
    """
    def by_source(value) -> Column:
        if not mean_of:
            return F.lit(value(other_mean))
        entries = [x for source, mean in mean_of.items() for x in (F.lit(source), F.lit(value(mean)))]
        return F.coalesce(F.try_element_at(F.create_map(*entries), F.col("source")), F.lit(value(other_mean)))

    def parts(mean: float) -> int:
        return max(1, math.ceil(mean / LARGEST_STEP))

    steps = by_source(lambda mean: distribution(mean / parts(mean)))
    return F.aggregate(
        F.sequence(F.lit(1), by_source(parts)), F.lit(0),
        lambda n, part: n + F.size(F.filter(steps, lambda below: below <= uniform(seed, key, part))))


def mix_sources(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0,
                seed: int = 1) -> DataFrame:
    """Copies of documents, in random order, in which each source has its target share.

    The result has the columns of ``docs``, with a row for each copy; text is
    measured in UTF-8 bytes. Documents equal in ``doc_id`` and text get equally
    many copies. A null ``source`` counts as a source without a stated weight, and
    documents without text go along with their source. ``epochs`` is the output's
    expected size relative to the input's.
    """
    rates, others = repetition_rates(docs, weights, F.octet_length("text"), epochs)
    key, copy, place = (free_name(docs, name) for name in ("document_key", "copy_number", "place"))
    replicated = (
        docs.withColumn(key, F.xxhash64("doc_id", "text"))
        .select("*", F.posexplode(F.array_repeat(F.lit(True), copies(rates, others, F.col(key), seed)))
                .alias(copy, free_name(docs, "present")))
        .withColumn(place, F.xxhash64(F.lit(seed), key, copy)))
    return (replicated.repartition(F.col(place)).sortWithinPartitions(place)
            .select(*[quoted(c) for c in docs.columns]))
