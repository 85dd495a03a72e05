"""Finds passwords, keys and tokens in texts.

Known forms are found by pattern. Other random strings stand out by the Shannon
entropy of their characters, measured in a window that slides over each long run
of letters and digits. Strings known to be harmless are left out.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import per_text, small_batches, with_text_columns

# Order of kinds among spans that start together. The last two are found by entropy.
KINDS = ("assign", "access", "hex", "random_hex", "random_text")
KNOWN_KINDS = KINDS[:3]

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
LEAST_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20


class CharacterClass(NamedTuple):
    """Candidates made of one set of characters, and the entropy from which they look random."""

    kind: str
    candidates: re.Pattern
    least_bits: float


# The least entropy lies a little under that of random windows: 3.4 bits on average
# for 16 different characters, 4.0 bits for 64.
CLASSES = (
    CharacterClass("random_hex", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![0-9A-Za-z])"), 3.0),
    CharacterClass("random_text", re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}"), 3.8),
)

# Candidates that are no secrets although their characters are well mixed.
HARMLESS = re.compile(
    r"[^0-9]*|[^a-zA-Z]*"  # words, names and paths without a digit; dates and numbers
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|([A-Za-z]+|[0-9]+)([-_/+]+([A-Za-z]+|[0-9]+))*"  # words and numbers joined by marks
    r"|.*(?i:example|sample|placeholder|changeme|x{6}|abcdefgh|0123456|1234567).*")

# n * log2(n) for each count of a character in a window.
WEIGHTS = [0.0, *(n * float(np.log2(n)) for n in range(1, WINDOW + 1))]


def random_part(candidate: str, least_bits: float) -> tuple[int, int] | None:
    """Start and end of the windows whose entropy is ``least_bits`` or more, the gaps between them included.

    The entropy of a window is log2(WINDOW) less the mean weight of its counts;
    a step changes the counts of two characters only.
    """
    counts = dict.fromkeys(candidate, 0)
    most, total = (float(np.log2(WINDOW)) - least_bits) * WINDOW + 1e-9, 0.0
    first = last = None
    for i, character in enumerate(candidate):
        n = counts[character]
        total += WEIGHTS[n + 1] - WEIGHTS[n]
        counts[character] = n + 1
        if i >= WINDOW - 1:
            if total <= most:
                first, last = i - WINDOW + 1 if first is None else first, i + 1
            n = counts[candidate[i - WINDOW + 1]]
            total += WEIGHTS[n - 1] - WEIGHTS[n]
            counts[candidate[i - WINDOW + 1]] = n - 1
    return None if first is None else (first, last)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start and then by kind."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    taken = bytearray(len(text))
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    for kind, candidates, least_bits in CLASSES:
        for match in candidates.finditer(text):
            start, end = match.span()
            if 1 in taken[start:end] or HARMLESS.fullmatch(match[0]):
                continue
            part = random_part(match[0], least_bits)
            if part:
                spans.append((kind, start + part[0], start + part[1]))
                taken[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in characters) of each secret in a text.

    Spans of the known kinds may overlap each other; what entropy adds never
    overlaps another span. Null and empty texts have none.
    """
    def scan(texts: list[str]) -> dict[str, list]:
        return {"secrets": [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text)] for text in texts]}

    small_batches(docs.sparkSession)
    return with_text_columns(docs, per_text(scan, "secrets array<struct<kind: string, start: long, end: long>>"), ["secrets"])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
