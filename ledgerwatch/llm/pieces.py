"""Encoding texts into vocabulary pieces and decoding them again.

A text is cut into the pieces with the highest sum of log scores (Viterbi over
a trie of all pieces, stored as a double array). Spaces are written as a marker
character, which pieces contain; characters that no piece covers become the
pieces of their UTF-8 bytes. Decoding gives back exactly the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame

from ledgerwatch.llm.common import Remembered, per_text, small_batches, with_text_columns

MARKER = "▁"
# Added to the lowest score for a character that only its bytes can write.
BYTES_PENALTY = -10.0
# Places of the double array that are tried at once.
WINDOW = 16384


@dataclass
class Vocabulary:
    """Pieces as text (None: not used for encoding), their log scores, and the ids of the 256 byte pieces."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]


def read_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a model file with byte pieces.

    Files of merge vocabularies hold ranks from 0 downwards instead of log
    scores. Those become log scores by Zipf's law: the piece of rank r has a
    probability in proportion to 1 / (r + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, scores, byte_ids = [], [], [0] * 256
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        usable = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pieces.append(piece if usable else None)
        scores.append(model.get_score(i))
    used = [s for p, s in zip(pieces, scores) if p]
    if used and all(s == int(s) for s in used):
        norm = math.log(sum(1 / (r + 1) for r in range(len(used))))
        scores = [-math.log(1 - s) - norm for s in scores]
    return Vocabulary(pieces, scores, byte_ids)


class DoubleArrayTrie:
    """A trie over bytes: from state s, byte b leads to ``base[s] + b`` if ``check`` there is s."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for b in key:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][b]
            values[node] = value
        # Nodes with many children are placed first; the others then fill the gaps.
        start_of, free, gap = [0] * len(children), np.ones(4 * len(children) + 2 * WINDOW, bool), 1
        free[0] = False
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            steps = sorted(children[node])
            if len(steps) == 1:
                while gap <= steps[0] or not free[gap]:
                    gap += 1
                start = gap - steps[0]
            elif steps:
                start = first_fit(free, steps)
            else:
                break
            start_of[node] = start
            free[[start + b for b in steps]] = False
        size = 256 + max(start_of) + 256
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        todo = [(0, 0)]
        while todo:
            node, state = todo.pop()
            self.value[state], self.base[state] = values[node], start_of[node]
            for b, child in children[node].items():
                self.check[start_of[node] + b] = state
                todo.append((child, start_of[node] + b))


def first_fit(free: np.ndarray, steps: list[int]) -> int:
    """The first start from which all ``steps`` lead to free places."""
    for low in range(1, len(free), WINDOW):
        fits = np.ones(WINDOW, bool)
        for b in steps:
            found = free[low + b: low + b + WINDOW]
            fits[:len(found)] &= found
        if fits.any():
            return low + int(fits.argmax())
    raise AssertionError("the array is larger than all nodes together")


class Encoder(Remembered):
    """The piece ids of a segment of marked text, packed as 32-bit integers, computed at first use."""

    def __init__(self, vocabulary: Vocabulary, trie: DoubleArrayTrie):
        super().__init__()
        self.vocabulary, self.trie = vocabulary, trie
        used = [s for p, s in zip(vocabulary.pieces, vocabulary.scores) if p]
        self.fallback = min(used, default=0.0) + BYTES_PENALTY

    def compute(self, segment: str) -> bytes:
        return np.array(self.best_pieces(segment.encode()), np.int32).tobytes()

    def best_pieces(self, data: bytes) -> list[int]:
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.vocabulary.scores
        size = len(data)
        best = [-math.inf] * (size + 1)
        best[0] = 0.0
        source, piece = [0] * (size + 1), [-1] * (size + 1)
        start = 0
        while start < size:
            lead = data[start]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            so_far, state, end, alone = best[start], 0, start, False
            while end < size:
                following = base[state] + data[end]
                if check[following] != state or not base[state]:
                    break
                state = following
                end += 1
                found = value[state]
                if found >= 0:
                    alone |= end == start + width
                    if so_far + scores[found] > best[end]:
                        best[end], source[end], piece[end] = so_far + scores[found], start, found
            end = start + width
            if not alone and so_far + self.fallback > best[end]:
                best[end], source[end], piece[end] = so_far + self.fallback, start, -1
            start = end
        ids: list[int] = []
        end = size
        while end:
            start = source[end]
            ids += [piece[end]] if piece[end] >= 0 else [self.vocabulary.byte_ids[b] for b in reversed(data[start:end])]
            end = start
        return ids[::-1]


class PieceCodec:
    """Encodes texts to piece ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary, trie: DoubleArrayTrie | None = None):
        self.vocabulary = vocabulary
        keys = {p.encode(): i for i, p in enumerate(vocabulary.pieces) if p}
        self.encoder = Encoder(vocabulary, trie or DoubleArrayTrie(keys))
        # Where no piece reaches across the borders between letters, other characters,
        # markers and line feeds, the best pieces of a text are those of its segments.
        crossing = regex.compile(rf"[^{MARKER}]{MARKER}|\p{{L}}[^\p{{L}}]|[^\p{{L}}{MARKER}]\p{{L}}|(?s:.)\n|\n(?s:.)")
        self.segments = regex.compile(
            r"(?s).+" if any(crossing.search(p) for p in vocabulary.pieces if p)
            else rf"{MARKER}*\p{{L}}+|{MARKER}*[^\p{{L}}{MARKER}\n]+|{MARKER}+|\n")
        self.literal = np.array([vocabulary.byte_ids[b] for b in MARKER.encode()], np.int32).tobytes()
        self.decoded = [b"" if p is None else p.replace(MARKER, " ").encode() for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            self.decoded[i] = bytes([b])

    def encode(self, text: str) -> np.ndarray:
        """Ids of the best pieces. The text gets a marker in front; a marker character
        in the text itself is written by its bytes, so that it isn't taken for a space."""
        if not text:
            return np.empty(0, np.int32)
        parts = []
        for i, part in enumerate((" " + text).split(MARKER)):
            if i:
                parts.append(self.literal)
            parts += map(self.encoder.__getitem__, self.segments.findall(part.replace(" ", MARKER)))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces``, and ``restored``: whether decoding gives the text again.

    Null and empty texts have no pieces.
    """
    trie = DoubleArrayTrie({p.encode(): i for i, p in enumerate(vocabulary.pieces) if p})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, trie))
    loaded: list[PieceCodec] = []

    def encode(texts: list[str]) -> dict[str, list]:
        if not loaded:
            loaded.append(PieceCodec(*shared.value))
        ids = [loaded[0].encode(t) for t in texts]
        return {"piece_ids": ids, "n_pieces": [len(i) for i in ids],
                "restored": [loaded[0].decode(i) == t for i, t in zip(ids, texts)]}

    small_batches(docs.sparkSession)
    schema = "piece_ids array<int>, n_pieces long, restored boolean"
    return with_text_columns(docs, per_text(encode, schema, text), ["piece_ids", "n_pieces", "restored"])


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text`` restored from ``piece_ids`` (null: an empty text)."""
    from pyspark.sql import functions as F

    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    loaded: list[PieceCodec] = []

    def decode(ids):
        if not loaded:
            loaded.append(PieceCodec(shared.value))
        return ids.map(lambda i: "" if i is None else loaded[0].decode(np.asarray(i, np.int32)))

    from pandas import Series

    decode.__annotations__ = {"ids": Series, "return": Series}
    return encoded.withColumn("text", F.pandas_udf(decode, "string")("piece_ids"))
