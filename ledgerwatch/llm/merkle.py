"""Fingerprints of documents as Merkle trees.

A document's sections hold paragraphs, and paragraphs hold short passages. Each
node is the hash of its children, so equal roots mean equal texts, and only
branches whose hashes differ need to be followed to locate an edit.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import small_batches

# A passage ends with a sentence, or at the first space after so many characters.
PASSAGE = regex.compile(r"[^.!?]{0,30}[^.!?\s]{0,30}[.!?\s]*")
# A section ends after a blank line, or after a paragraph whose hash says so (one
# in 8), so that an edit moves no other section's borders.
PARAGRAPHS_PER_SECTION = 8
# Groups of neighbouring documents for each shuffle partition, to even out their sizes.
GROUPS_PER_PARTITION = 8
# Characters that a fingerprint gives to the root's hash, and to that of a section or paragraph.
ROOT = 32
BRANCH = 8


def tree(text: str) -> list[list[list[str]]]:
    """The hashes of a text's passages, by section and paragraph."""
    sections: list[list[list[str]]] = []
    section: list[list[str]] = []
    for line in text.split("\n") if text else []:
        passages = [xxhash.xxh3_64_hexdigest(p) for p in PASSAGE.findall(line) if p]
        section.append(passages)
        if not passages or int(node(passages)[:4], 16) % PARAGRAPHS_PER_SECTION == 0:
            sections.append(section)
            section = []
    if section:
        sections.append(section)
    return sections


def node(children: list[str]) -> str:
    return hashlib.blake2b(",".join(children).encode(), digest_size=16).hexdigest()


def branch(children: list[str]) -> str:
    """The part of a node's hash that a fingerprint shows."""
    return node(children)[:BRANCH]


def shown_passages(paragraph: list[str]) -> str:
    """Three bytes of each passage's hash, as four characters."""
    return base64.urlsafe_b64encode(bytes.fromhex("".join(p[:6] for p in paragraph))).decode()


def fingerprint(text: str) -> str:
    """The root's hash, then the tree with a hash for every node.

    ``/`` divides sections. A section is its own hash followed by its paragraphs,
    each after a ``;``; a paragraph is its own hash followed by its passages.
    All hashes below the root are shortened, but the root covers whole ones.
    """
    sections = tree(text)
    root = node([node([node(paragraph) for paragraph in section]) for section in sections])
    return root + ":" + "/".join(
        branch([node(paragraph) for paragraph in section])
        + "".join(f";{branch(paragraph)}{shown_passages(paragraph)}" for paragraph in section) for section in sections)


def branches(print_: str) -> list[tuple[str, list[str]]]:
    """The sections of a fingerprint: each one's hash and its paragraphs."""
    parts = (section.split(";") for section in print_[ROOT + 1:].split("/"))
    return [(own, paragraphs) for own, *paragraphs in parts if own]


def likeness(a: str, b: str) -> float:
    """The share of passages that two fingerprints have in common, from 0 to 1."""
    if a[:ROOT] == b[:ROOT]:
        return 1.0
    left, right = (Counter(paragraph[i:i + 4] for _, paragraphs in branches(x) for paragraph in paragraphs
                           for i in range(BRANCH, len(paragraph), 4)) for x in (a, b))
    return 2 * (left & right).total() / max(1, left.total() + right.total())


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) places in ``a``'s tree that ``b`` doesn't have, counted from 0.

    Only the hashes of branches are compared, and sections that both have are passed over whole.
    """
    if a[:ROOT] == b[:ROOT]:
        return []
    theirs = branches(b)
    whole, parts = {own for own, _ in theirs}, {p[:BRANCH] for _, paragraphs in theirs for p in paragraphs}
    return [(i, j) for i, (own, paragraphs) in enumerate(branches(a)) if own not in whole
            for j, paragraph in enumerate(paragraphs) if paragraph[:BRANCH] not in parts]


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in groups of neighbours by descending ``doc_id``.

    The rows of a ``group`` follow each other; after them, marked as ``guest``,
    comes the first row of the next group (after the last group: of the first).
    Only the borders of the groups reach the driver.
    """
    spark = docs.sparkSession
    groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = F.lit(-2 ** 63)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), lowest).alias("place"))
    borders = keyed.select(F.percentile_approx("place", [i / groups for i in range(1, groups)], 100 * groups)).first()[0]
    borders = np.unique(np.array(borders or [], np.int64))

    def group_of(place: pd.Series) -> pd.Series:
        return pd.Series(len(borders) - np.searchsorted(borders, place, side="right"), dtype="int32")

    group_of = F.pandas_udf(group_of, "int")
    firsts = sorted((r[0], r[1]) for r in keyed.groupBy(group_of("place").alias("group")).agg(F.max("place")).collect())
    # The first row of each group is also a guest of the group before it.
    host = {place: firsts[i - 1][0] for i, (_, place) in enumerate(firsts)}

    def groups_of(place: pd.Series) -> pd.Series:
        own = len(borders) - np.searchsorted(borders, place, side="right")
        return pd.Series([[g] if p not in host else [g, -1 - host[p]] for g, p in zip(own.tolist(), place.tolist())])

    return keyed.withColumn("group", F.explode(F.pandas_udf(groups_of, "array<int>")("place"))).select(
        "doc_id", "text", "place", (F.col("group") < 0).alias("guest"),
        F.when(F.col("group") < 0, -1 - F.col("group")).otherwise(F.col("group")).alias("group"))


def compare(doc_id, text: str, own: str, after: str, after_print: str) -> tuple:
    """The row of a document, given its fingerprint and the next document's text and fingerprint."""
    cut = len(text) // 3
    edited = text[:len(text) - cut] + after[:cut]
    edited_print = fingerprint(edited) if edited != text else own
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, edited_print,
            likeness(own, edited_print), likeness(own, after_print))


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints each text and an edited form of it, and compares them.

    In the edited text the last third of the characters is replaced by as many
    from the start of the next document by descending ``doc_id`` (after the last:
    the first). Rows with the same ``doc_id`` are ordered by their texts' hashes;
    null ids come last. A null text is an empty one. Two empty texts are alike (1).
    """
    names = [field.split()[0] for field in COMPARED.split(", ")]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = []
            for doc_id, text, group, guest in zip(batch.doc_id.astype(object), batch.text, batch.group, batch.guest):
                if guest and waiting is None:
                    continue  # a further row with the guest's id
                own = fingerprint(text)
                if waiting is not None:
                    rows.append(compare(*waiting, text, own))
                waiting = None if guest else (None if pd.isna(doc_id) else int(doc_id), text, own)
            out = pd.DataFrame(rows, columns=names)
            yield out.assign(doc_id=out.doc_id.astype("Int64"))

    small_batches(docs.sparkSession)
    return (with_next_document(docs).repartition("group")
            .sortWithinPartitions("group", "guest", F.desc("place"), F.xxhash64("text"))
            .select("doc_id", "text", "group", "guest").mapInPandas(walk, COMPARED))
