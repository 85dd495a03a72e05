"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in few bits are found exactly. A tree of vantage points
splits the fingerprints by their distance to one of them. By the triangle
inequality, only fingerprints close to the border of a split can have partners
on its other side, so only those go to both sides. The upper tree, built from a
sample, deals the fingerprints to shards; each shard continues it in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.links import components
from ledgerwatch.llm.common import free_name, per_text, quoted, small_batches, stored

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42

# The sample has so many fingerprints for each shard of the upper tree.
SAMPLED_PER_SHARD = 16
# Fingerprints that are compared with each other directly.
LEAF_SIZE = 256

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is set if it is in over half the shingles' hashes.

    Words are separated by ASCII white space; only A-Z are lower-cased. A text
    with fewer words than a shingle is one shingle; without words it gets 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    begins, ends = starts[:-shingle_words].tolist(), (starts[shingle_words:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes())


def distances(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def choose_split(points: np.ndarray, most_bits: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that send the fewest points to both sides.

    Each side gets a quarter of the points at least. None if no split leaves
    both sides smaller than the whole.
    """
    best, cost = None, len(points)
    for vantage in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
        inside = np.cumsum(np.bincount(distances(points, vantage), minlength=65))
        for radius in range(64):
            border = int(inside[radius] - (inside[radius - most_bits] if radius >= most_bits else 0))
            if len(points) <= 4 * inside[radius] <= 3 * len(points) and border + max(inside[radius], len(points) - inside[radius]) * 0.1 < cost:
                if border + len(points) - inside[radius] < len(points):
                    best, cost = (vantage, radius), border + max(inside[radius], len(points) - inside[radius]) * 0.1
    return best


def sides(points: np.ndarray, vantage: np.uint64, radius: int, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points go to the inner side, and which to the outer.

    Points within the radius but closer than ``most_bits`` to the border go to both.
    """
    away = distances(points, vantage)
    return away <= radius, away > radius - most_bits


def upper_tree(sample: np.ndarray, depth: int, most_bits: int) -> list:
    """Nested lists [vantage, radius, inner, outer]; an empty list is a shard."""
    split = choose_split(sample, most_bits) if depth and len(sample) > 1 else None
    if split is None:
        return []
    inner, outer = sides(sample, *split, most_bits)
    return [*split, upper_tree(sample[inner], depth - 1, most_bits), upper_tree(sample[outer], depth - 1, most_bits)]


def shards_of(points: np.ndarray, tree: list, most_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions of its points); two points within ``most_bits`` meet in a shard."""
    todo, shard = [(tree, np.arange(len(points)))], 0
    while todo:
        node, rows = todo.pop()
        if node:
            inner, outer = sides(points[rows], node[0], node[1], most_bits)
            todo += [(node[2], rows[inner]), (node[3], rows[outer])]
        else:
            yield shard, rows
            shard += 1


def linked(points: np.ndarray, most_bits: int) -> list[np.ndarray]:
    """Pairs (representative, member) that connect the same points as all links in ``points`` do.

    Groups are flooded from one point after the other, so a dense group gives
    one pair for each member and not one for each link.
    """
    found, todo = [], [points]
    while todo:
        part = todo.pop()
        split = choose_split(part, most_bits) if len(part) > LEAF_SIZE else None
        if split:
            inner, outer = sides(part, *split, most_bits)
            todo += [part[inner], part[outer]]
            continue
        left = part
        while len(left) > 1:
            group, left = [left[0]], left[1:]
            for point in group:
                near = distances(left, point) <= most_bits
                if near.any():
                    group += left[near].tolist()
                    left = left[~near]
            if len(group) > 1:
                members = np.array(group, np.uint64)
                found.append(np.stack([np.full(len(members) - 1, members[0]), members[1:]]))
    return found


def link_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``fingerprint`` within ``most_bits`` bits."""
    total = fingerprints.count()
    depth = math.ceil(math.log2(max(1, total)) / 2)
    share = min(1.0, SAMPLED_PER_SHARD * 2 ** depth / max(1, total))
    drawn = fingerprints.where(F.shiftrightunsigned(F.xxhash64("fingerprint"), 11) < int(share * 2 ** 53))
    sample = np.sort(np.array([r[0] for r in drawn.collect()], np.int64).view(np.uint64))
    tree = upper_tree(sample, depth, most_bits)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch.fingerprint.to_numpy()
            for shard, rows in shards_of(points.view(np.uint64), tree, most_bits):
                if len(rows):
                    yield pd.DataFrame({"shard": shard, "fingerprint": points[rows]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(shard.fingerprint.to_numpy()).view(np.uint64)
        pairs = np.concatenate([np.empty((2, 0), np.uint64), *linked(points, most_bits)], axis=1).view(np.int64)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    dealt = fingerprints.mapInPandas(deal, "shard int, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in ``most_bits`` bits at most.

    Returns for each row ``doc_id``, ``text_hash`` (which tells apart texts that share an
    id), ``fingerprint`` as 16 hexadecimal digits, ``component_id`` (the smallest id of its group) and
    ``first`` (whether the row is the group's first by id and text hash; a row
    repeated as a whole is first each time). Null ids come last; a group with no
    other ids has a null ``component_id``. Empty and null texts form a group.
    """
    small_batches(docs.sparkSession)

    def fingerprints(texts: list[str]) -> dict[str, list]:
        values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return {"fingerprint": values.view(np.int64)}

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), per_text(fingerprints, "fingerprint long").alias("found"))
    rows = stored(found.select("doc_id", "text_hash", "found.fingerprint"), "fingerprints")
    # The first document of each fingerprint stands for all that share it.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(place).alias("place")), "distinct")
    roots = stored(components(link_fingerprints(distinct.select("fingerprint"), most_bits)), "roots")
    member = distinct.join(roots.withColumnRenamed("key", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    lead = member.groupBy("root").agg(F.min("place").alias("lead"))
    groups = stored(member.join(lead, "root").select("fingerprint", "lead"), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("lead.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("lead.doc_id")) & (F.col("text_hash") == F.col("lead.text_hash"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Keeps the columns of ``docs``. Of rows repeated as a whole, one stays.
    """
    hashed, copy, kept_id, kept_hash = (free_name(docs, name) for name in ("text_hash", "copy", "kept_id", "kept_hash"))
    kept = near_duplicate_groups(docs, shingle_words, most_bits).where("first").select(
        F.col("doc_id").alias(kept_id), F.col("text_hash").alias(kept_hash)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(hashed) == F.col(kept_hash))
    stay = docs.withColumn(hashed, F.xxhash64("text")).join(stored(kept, "kept"), same, "left_semi")
    once = stay.withColumn(copy, F.row_number().over(Window.partitionBy("doc_id", hashed).orderBy(hashed)))
    return once.where(F.col(copy) == 1).select(*[quoted(c) for c in docs.columns])
