"""Token counts of texts by byte-pair merging, without producing token ids.

A text is normalised and cut into words as the vocabulary file says. In each
word the adjacent pair of lowest rank is merged again and again; a heap holds
the pairs and a linked list the symbols. Each merge lowers the number of
symbols by one, so the count is the number of bytes minus the merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.common import Remembered, per_text, small_batches, with_text_columns

CONTEXT_TOKENS = 2048
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
RUN = regex.compile(r"\P{White_Space}+")


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself
    where printable in Latin-1, else the next free code point from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordCounter(Remembered):
    """Tokens of a word, computed at first use.

    ``merges`` are the pairs of symbols in the order of their ranks. Symbols are
    numbered: bytes, bytes at a word's end, then what merges make.
    """

    def __init__(self, merges: list[tuple[str, str]], word_end: str):
        super().__init__()
        inner = printable_bytes()
        number = {s: i for i, s in enumerate(dict.fromkeys([*inner, *(s + word_end for s in inner)]))}
        self.inner, self.last = [number[s] for s in inner], [number[s + word_end] for s in inner]
        self.ranks = {}
        self.made = [number.setdefault(left + right, len(number)) for left, right in merges]
        for rank, (left, right) in enumerate(merges):
            self.ranks.setdefault((number[left], number[right]), rank)

    def compute(self, word: str) -> int:
        return self.count(word.encode())

    def count(self, word: bytes) -> int:
        rank_of, made, inner = self.ranks.get, self.made, self.inner
        parts = [inner[b] for b in word]
        parts[-1] = self.last[word[-1]]
        size = len(parts)
        # A heap entry holds the rank above the position of the pair's left symbol.
        heap = [rank << 32 | i for i, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(heap)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        merges = 0
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= size or rank_of((parts[i], parts[j])) != rank:
                continue  # one of the two was merged since
            merges += 1
            symbol = parts[i] = made[rank]
            parts[j] = -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of((symbol, parts[k]))) is not None:
                    heapq.heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of((parts[h], symbol))) is not None:
                heapq.heappush(heap, rank << 32 | h)
        return size - merges


class ChunkCounter(Remembered):
    """Tokens of a run of characters without white space, which no word crosses."""

    def __init__(self, split: Callable[[str], list[str]], words: WordCounter):
        super().__init__()
        self.split, self.words = split, words

    def compute(self, chunk: str) -> int:
        return sum(map(self.words.__getitem__, self.split(chunk)))


def runs(text: str) -> list[str]:
    """The runs of characters without white space. ``str.split`` is faster but also
    splits at four control characters that Unicode doesn't call white space."""
    return RUN.findall(text) if SEPARATORS.search(text) else text.split()


def text_counter(vocabulary: dict) -> Callable[[str], int]:
    """The token count of a text under a parsed vocabulary file.

    Covers files with NFC and lower-case normalisation, one split pattern that
    keeps what it matches, and a suffix for word ends.
    """
    model = vocabulary["model"]
    words = WordCounter([tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"] or "")
    steps = vocabulary["pre_tokenizer"]["pretokenizers"]
    word = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split").replace(r"\s", r"\p{White_Space}"))
    special = regex.compile("|".join(regex.escape(t["content"]) for t in vocabulary["added_tokens"]) or "(?!)")

    chunks = ChunkCounter(word.findall, words)

    def count(text: str) -> int:
        sections = special.split(text)
        total = len(sections) - 1
        for section in sections:
            # Letter by letter: a sigma at a word's end gets no form of its own.
            plain = unicodedata.normalize("NFC", section).replace("Σ", "σ").lower()
            total += sum(map(chunks.__getitem__, runs(plain)))
        return total

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, context: int = CONTEXT_TOKENS) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``context`` tokens).

    Empty and null texts have no tokens. Special strings inside a text count as
    one token each, as the vocabulary's own library does by default.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    loaded: list = []

    def measure(texts: list[str]) -> dict[str, list]:
        if not loaded:
            loaded.append(text_counter(shared.value))
        counts = [loaded[0](t) for t in texts]
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts,
                "over_limit": [c > context for c in counts]}

    small_batches(docs.sparkSession)
    schema = "n_bytes long, n_tokens long, over_limit boolean"
    return with_text_columns(docs, per_text(measure, schema), ["n_bytes", "n_tokens", "over_limit"])
