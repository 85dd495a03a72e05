"""Quality rules that clean a document line by line before judging it.

Each line is checked for its punctuation, for being navigation and for being
boilerplate. Lines that fail are removed; a document that loses too much of its
text that way is rejected as a whole.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.common import per_text, small_batches, with_text_columns

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

# Documents with fewer words, or with more words in repeated passages, fail at once.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# The least share of its characters that a document must keep.
LEAST_KEPT_SHARE = 0.5

# A line without a sentence's end passes if it has this many words: it is then
# more likely a broken sentence than a heading or menu.
LONG_LINE_WORDS = 12
# Most marks inside a line, for each of its words.
MOST_MARKS_PER_WORD = 0.3
# Separators for each word from which on a line is navigation.
NAVIGATION_PER_WORD = 0.2

SENTENCE_END = regex.compile(r"""[.!?…:;。！？]["'”’»)\]]*\s*$""")
# Symbols and repeated sentence marks, which prose has few of.
MARKS = regex.compile(r"[#*$%&<>{}=\\^~]{2,}|[!?]{2,}")
SEPARATOR = regex.compile(r"[|»›•·]|(?<= )[>/](?= )")
BOILERPLATE = regex.compile(
    r"(?i)\b(all rights reserved|licensed under|released under the|this work is licensed|cookie policy|privacy policy"
    r"|terms of (?:use|service)|enable javascript|lorem ipsum|subscribe to our newsletter|copyright (?:©|\(c\)|\d{4})"
    r"|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados|todos os direitos reservados"
    r"|tutti i diritti riservati|alle rechten voorbehouden|wszelkie prawa zastrzeżone|все права защищены)"
    r"|版权所有|版權所有|無断転載|© ?\d{4}")
# Scripts written without spaces between words; two of their characters count as a word.
UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")


def line_fails(line: str) -> str | None:
    """The rule that a line with a word fails: ``boilerplate``, ``navigation`` or ``punctuation``."""
    words = line.count(" ") + 1 + (0 if line.isascii() else len(UNSPACED.findall(line)) // 2)
    if BOILERPLATE.search(line):
        return "boilerplate"
    if len(SEPARATOR.findall(line)) > NAVIGATION_PER_WORD * words:
        return "navigation"
    if len(MARKS.findall(line)) > MOST_MARKS_PER_WORD * words or words < LONG_LINE_WORDS and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + (h[2:] ^ (h[2:] >> np.uint64(29)))
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def judge(text: str) -> tuple:
    """The measures of a text, its verdicts, and the text without failed lines."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    kept_lines = [line for line in lines if not line_fails(line)]
    n_repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * n_repeated > MOST_REPEATED_PERCENT * len(words)
    share = sum(map(len, kept_lines)) / max(1, sum(map(len, lines)))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), n_repeated, failed, share, not failed and share >= LEAST_KEPT_SHARE,
            "\n".join(kept_lines))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept_share double, kept boolean, clean_text string")


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text, ``kept``, and ``clean_text`` without the failed lines.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no words and aren't kept.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measure(texts: list[str]) -> dict[str, list]:
        return dict(zip(names, map(list, zip(*map(judge, texts))))) if texts else {n: [] for n in names}

    small_batches(docs.sparkSession)
    return with_text_columns(docs, per_text(measure, MEASURES), names)
