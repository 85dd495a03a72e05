"""Removal of long passages that repeat across documents, byte for byte.

Each byte covered by a string of ``window`` bytes that also starts earlier (in a
document with a smaller id, or further left in the same one) goes. The steps:

1. Every window is assigned to an anchor, the short string in it with the lowest
   hash, so equal windows have equal anchors. An anchor stands for a whole range
   of windows. Repeats within a batch of documents are settled there.
2. Anchors meet by their hashes. If the bytes around an anchor are the same as at
   an earlier place, all its windows repeat. If they partly differ, their text is needed.
3. Those texts meet by anchor in a run-length index, which tells exactly which of
   their windows start earlier.
4. Each document gathers the ranges to remove.

Anchors, texts and ranges travel as packed arrays, many to a row.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import free_name, quoted, small_batches, stored
from ledgerwatch.llm.run_index import repeated_windows

WINDOW = 100
ANCHOR = 40
# Anchors with more different surroundings than this are looked up window by
# window, so that a passage in very many documents doesn't meet in one task.
MOST_SURROUNDINGS = 50_000

STEP = np.uint64(0x5851F42D4C957F2D)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
LAST_PLACE = 2 ** 63 - 1

PACKED = "kind int, bucket int, data binary"
RANGES, QUESTIONS, TEXTS = 0, 1, 2
DOCUMENT = ["place", "mark"]


def pack(table: dict[str, np.ndarray], more: bytes = b"") -> bytes:
    """Arrays by byte position, which compresses sorted numbers well."""
    planes = {k: (a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(len(a), -1).T.tobytes()) for k, a in table.items()}
    return zstandard.compress(pickle.dumps((planes, more)), 1)


def unpack(data: bytes) -> tuple[dict[str, np.ndarray], bytes]:
    planes, more = pickle.loads(zstandard.decompress(data))
    return {k: np.frombuffer(b, np.uint8).reshape(np.dtype(t).itemsize, -1).T.copy().view(t)[:, 0] if b else np.empty(0, t)
            for k, (t, b) in planes.items()}, more


def joined(tables: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([t[k] for t in tables]) for k in tables[0]} if tables else {}


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values.view(np.uint64) * MIX >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)


def dealt(kind: int, table: dict[str, np.ndarray], by: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Packed rows of a table, one for each bucket in ``by``."""
    order = np.argsort(by, kind="stable")
    edges = np.flatnonzero(np.diff(by[order], prepend=-1))
    for rows in np.split(order, edges[1:]) if len(order) else []:
        yield kind, int(by[rows[0]]), pack({k: a[rows] for k, a in table.items()})


class Hasher:
    """Hashes of substrings from sums over prefixes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def prepare(self, size: int) -> None:
        if size >= len(self.powers):
            self.powers = np.cumprod(np.append(np.uint64(1), np.full(2 * size, STEP)))
            self.inverses = np.cumprod(np.append(np.uint64(1), np.full(2 * size, BACK)))

    def anchors(self, data: bytes, window: int, anchor: int) -> dict[str, np.ndarray]:
        """The anchors of a text: ``value``, the range of window starts ``first``..``last``, and ``around``, a
        hash of all bytes of those windows and of the anchor's place in them."""
        size = len(data)
        self.prepare(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * self.powers[:size], out=sums[1:])
        value = (sums[anchor:] - sums[:-anchor]) * self.inverses[:size - anchor + 1]
        value = (value ^ value >> np.uint64(32)) * MIX
        value ^= value >> np.uint64(29)
        # The least of (hash, place) over each window; lower places win ties.
        least, span, width = value & ~LOW | np.arange(len(value), dtype=np.uint64), 1, window - anchor + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        at = (least & LOW).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        around = (sums[last + window] - sums[first]) * self.inverses[first]
        around = (around ^ around >> np.uint64(31)) * MIX + ((at[first] - first) * 65536 + last - first).astype(np.uint64)
        return {"value": value[at[first]], "around": around ^ around >> np.uint64(30),
                "first": first.astype(np.uint32), "last": last.astype(np.uint32)}


def ranges(table: dict[str, np.ndarray], rows: np.ndarray, window: int) -> dict[str, np.ndarray]:
    return {"place": table["place"][rows], "mark": table["mark"][rows],
            "start": table["first"][rows], "end": table["last"][rows] + np.uint32(window)}


def as_rows(found: Iterator[tuple[int, int, bytes]]) -> pd.DataFrame:
    return pd.DataFrame(list(found), columns=["kind", "bucket", "data"])


def by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator]]:
    """The rows of each bucket; they follow each other."""
    return groupby((row for batch in batches for row in batch.itertuples(index=False)), key=lambda row: row.bucket)


def find_anchors(buckets: int, window: int, anchor: int):
    """Step 1: anchors by hash bucket, and ranges that repeat within a batch by document bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            tables = []
            for place, mark, text in batch.drop_duplicates(DOCUMENT).sort_values(DOCUMENT).itertuples(index=False):
                data = text.encode()
                if len(data) >= window:
                    table = hasher.anchors(data, window, anchor)
                    size = len(table["value"])
                    tables.append(table | {"place": np.full(size, place), "mark": np.full(size, mark, np.uint32)})
            if not tables:
                continue
            table = joined(tables)
            _, firsts = np.unique(table["value"] * MIX ^ table["around"], return_index=True)
            again = np.ones(len(table["value"]), bool)
            again[firsts] = False
            found = ranges(table, again, window)
            sent = {k: a[~again] for k, a in table.items()}
            yield as_rows(dealt(RANGES, found, bucket_of(found["place"], buckets)))
            yield as_rows(dealt(QUESTIONS, sent, bucket_of(sent["value"], buckets)))
    return run


def compare_anchors(buckets: int, window: int, most: int):
    """Step 2: ranges that repeat as a whole, and anchors whose surroundings differ."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket, rows in by_bucket(batches):
            tables = []
            for row in rows:
                if row.kind == RANGES:
                    yield as_rows(iter([(RANGES, bucket, row.data)]))
                else:
                    tables.append(unpack(row.data)[0])
            if not tables:
                continue
            table = joined(tables)
            order = np.lexsort([table[k] for k in ("first", "mark", "place", "around", "value")])
            table = {k: a[order] for k, a in table.items()}
            value = np.diff(table["value"], prepend=~table["value"][:1]) != 0
            leads = value | (np.diff(table["around"], prepend=np.uint64(0)) != 0)
            lead = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
            same = np.all([table[k] == table[k][lead] for k in ("place", "mark", "first")], axis=0)
            found = ranges(table, ~same, window)
            yield as_rows(dealt(RANGES, found, bucket_of(found["place"], buckets)))
            surroundings = np.bincount(np.cumsum(value) - 1, leads)[np.cumsum(value) - 1]
            open_ = leads & (surroundings > 1)
            asked = {k: table[k][open_] for k in ("place", "mark", "value", "first", "last")} | {"single": surroundings[open_] > most}
            yield as_rows(dealt(QUESTIONS, asked, bucket_of(asked["place"], buckets)))
    return run


def cut_texts(buckets: int, window: int):
    """Step 3a: the texts around the anchors in question, by anchor bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in by_bucket(batches):
            tables, asked, at = [], None, {}
            pieces: list[tuple] = []
            for row in rows:
                if row.kind == QUESTIONS:
                    tables.append(unpack(row.data)[0])
                    continue
                if asked is None and tables:
                    asked = joined(tables)
                    order = np.lexsort([asked["first"], asked["mark"], asked["place"]])
                    asked = {k: a[order] for k, a in asked.items()}
                    edges = np.flatnonzero(np.diff(asked["place"], prepend=~asked["place"][:1]) | np.diff(asked["mark"].astype(np.int64), prepend=-1))
                    at = {(int(asked["place"][a]), int(asked["mark"][a])): (a, b) for a, b in zip(edges, [*edges[1:], len(order)])}
                for place, mark, text in pickle.loads(zstandard.decompress(row.data)):
                    a, b = at.pop((place, mark), (0, 0))
                    for i in range(a, b):
                        value, first, last = asked["value"][i], int(asked["first"][i]), int(asked["last"][i])
                        if asked["single"][i]:
                            for start in range(first, last + 1):
                                piece = text[start:start + window]
                                key = int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest())
                                pieces.append((key, place, mark, start, piece))
                        else:
                            pieces.append((int(value), place, mark, first, text[first:last + window]))
                if len(pieces) > 20_000:
                    yield as_rows(sent(pieces, buckets, window))
                    pieces = []
            yield as_rows(sent(pieces, buckets, window))
    return run


def sent(pieces: list[tuple], buckets: int, window: int) -> Iterator[tuple[int, int, bytes]]:
    """Packed pieces by anchor bucket. A piece that repeats here as a whole is settled at once."""
    pieces.sort(key=lambda p: p[1:4])
    seen, kept, again = set(), [], []
    for piece in pieces:
        (again if piece[4] in seen else kept).append(piece)
        seen.add(piece[4])
    for kind, part in ((RANGES, again), (QUESTIONS, kept)):
        if part:
            value, place, mark, first, texts = zip(*part)
            table = {"value": np.array(value, np.uint64), "place": np.array(place, np.int64), "mark": np.array(mark, np.uint32),
                     "first": np.array(first, np.uint32), "size": np.array(list(map(len, texts)), np.uint32)}
            if kind == RANGES:
                table = {k: table[k] for k in DOCUMENT} | {"start": table["first"], "end": table["first"] + table["size"]}
                yield from dealt(kind, table, bucket_of(table["place"], buckets))
                continue
            by = bucket_of(table["value"], buckets)
            for bucket in np.unique(by):
                rows = np.flatnonzero(by == bucket)
                yield kind, int(bucket), pack({k: a[rows] for k, a in table.items()}, b"".join(texts[i] for i in rows))


def look_up_texts(buckets: int, window: int):
    """Step 3b: which windows of the texts in a bucket start earlier, by the run-length index."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket, rows in by_bucket(batches):
            tables, texts = [], []
            for row in rows:
                if row.kind == RANGES:
                    yield as_rows(iter([(RANGES, bucket, row.data)]))
                    continue
                table, data = unpack(row.data)
                ends = np.cumsum(table["size"].astype(np.int64))
                texts += [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                tables.append(table)
            if not tables:
                continue
            table = joined(tables)
            order = np.lexsort([table["first"], table["mark"], table["place"]])
            table = {k: a[order] for k, a in table.items()}
            repeats = repeated_windows([texts[i] for i in order], window)
            which = np.repeat(np.arange(len(order)), list(map(len, repeats)))
            flags = np.concatenate(repeats)
            offset = np.arange(len(flags)) - np.repeat(np.cumsum(list(map(len, repeats))) - list(map(len, repeats)), list(map(len, repeats)))
            border = np.diff(which, prepend=-1) != 0
            begins = np.flatnonzero(flags & (border | ~np.append(False, flags[:-1])))
            ends = np.flatnonzero(flags & np.append(border[1:] | ~flags[1:], True))
            found = {"place": table["place"][which[begins]], "mark": table["mark"][which[begins]],
                     "start": (table["first"][which[begins]] + offset[begins]).astype(np.uint32),
                     "end": (table["first"][which[begins]] + offset[ends] + window).astype(np.uint32)}
            yield as_rows(dealt(RANGES, found, bucket_of(found["place"], buckets)))
    return run


def merge_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Step 4: the joined ranges of each document."""
    for _, rows in by_bucket(batches):
        table = joined([unpack(row.data)[0] for row in rows])
        order = np.lexsort([table["start"], table["mark"], table["place"]])
        place, mark, start, end = (table[k][order].astype(np.int64) for k in ("place", "mark", "start", "end"))
        document = np.cumsum((np.diff(place, prepend=~place[:1]) != 0) | (np.diff(mark, prepend=-1) != 0))
        # Ends count up over all documents, so that the furthest end so far stays in its own.
        reach = np.maximum.accumulate(document * 2 ** 33 + end)
        begins = np.append(True, document[1:] * 2 ** 33 + start[1:] > reach[:-1])
        firsts = np.flatnonzero(begins)
        ends = reach[np.append(firsts[1:], len(reach)) - 1] % 2 ** 33
        heads = np.flatnonzero(np.diff(document[firsts], prepend=0))
        yield pd.DataFrame({
            "place": place[firsts[heads]], "mark": mark[firsts[heads]],
            "starts": np.split(start[firsts], heads[1:]), "ends": np.split(ends, heads[1:])})


def find_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, most: int = MOST_SURROUNDINGS) -> DataFrame:
    """The byte ranges to remove: ``place``, ``mark``, ``starts``, ``ends``, for documents that have any.

    ``place`` and ``mark`` name a document as ``document_key`` does.
    """
    spark = docs.sparkSession
    small_batches(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(*document_key(), F.coalesce("text", F.lit("")).alias("text"))

    def pack_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by = bucket_of(batch.place.to_numpy(np.int64), buckets)
            for bucket, rows in batch.groupby(by):
                data = [(place, mark, text.encode()) for place, mark, text in rows.itertuples(index=False) if len(text) * 4 >= window]
                yield as_rows(iter([(TEXTS, int(bucket), zstandard.compress(pickle.dumps(data), 3))]))

    def meet(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "kind")

    compared = stored(meet(texts.mapInPandas(find_anchors(buckets, window, anchor), PACKED))
                      .mapInPandas(compare_anchors(buckets, window, most), PACKED), "compared")
    asked = compared.where(F.col("kind") == QUESTIONS).union(texts.mapInPandas(pack_texts, PACKED))
    looked_up = meet(meet(asked).mapInPandas(cut_texts(buckets, window), PACKED)).mapInPandas(look_up_texts(buckets, window), PACKED)
    found = compared.where(F.col("kind") == RANGES).union(looked_up)
    return meet(found).mapInPandas(merge_ranges, "place long, mark long, starts array<long>, ends array<long>")


def document_key() -> list:
    """``place``: the id, or the last place if it is null; ``mark`` tells apart texts with the same id."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_PLACE)).alias("place"),
            F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF)).alias("mark")]


def with_ranges(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with ``removed_from`` and ``removed_to``, the byte ranges to remove (null: none).

    Texts with the same id are ordered by hash, and null ids come last. Rows
    equal in id and text are one document and share its ranges. Texts shorter
    than a window have none.
    """
    found = stored(find_repeats(docs, **settings), "ranges")
    place, mark = free_name(docs, "document_place"), free_name(docs, "document_mark")
    found = found.select(F.col("place").alias(place), F.col("mark").alias(mark),
                         F.col("starts").alias("removed_from"), F.col("ends").alias("removed_to"))
    keys = document_key()
    kept = [quoted(c) for c in docs.columns if c not in ("removed_from", "removed_to")]
    return docs.select(*kept, keys[0].alias(place), keys[1].alias(mark)).join(found, [place, mark], "left").drop(place, mark)


def remaining(data: bytes, starts, ends) -> bytes:
    if starts is None:
        return data
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))


def remaining_digest(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what is left of each text: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``."""
    def digest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, starts, ends):
            data = (text or "").encode()
            left = remaining(data, a, b)
            rows.append((len(data), len(data) - len(left), 0 if a is None else len(a), hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    column = F.pandas_udf(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string").asNondeterministic()
    return docs.select("doc_id", column("text", "removed_from", "removed_to").alias("left")).select("doc_id", "left.*")


def remove_repeats(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    A character that loses a part of its bytes goes as a whole. A text of which
    nothing is left becomes empty; a null text stays null.
    """
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or a is None else remaining(t.encode(), a, b).decode("utf-8", "ignore")
                          for t, a, b in zip(texts, starts, ends)], dtype=object)

    marked = with_ranges(docs, **settings)
    return marked.withColumn("text", F.pandas_udf(cut, "string")("text", "removed_from", "removed_to")).select(
        *[quoted(c) for c in docs.columns])
