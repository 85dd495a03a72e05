"""Moves the middle of a text to its end, so that a model learns to fill gaps.

A text is cut twice at word boundaries. Marks are put in front of its three
parts, and neighbouring parts are exchanged inside the same buffer by reversing
each of them and then both together. The same steps restore the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import quoted, small_batches, with_text_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FIELDS = "n_units long, form string, prefix_chars long, middle_chars long, rotated string"


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where each word ends, with the white space before it; white space at the end is a unit too."""
    space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def exchange(buffer: bytearray, start: int, between: int, end: int) -> None:
    """Swap the neighbouring parts ``start:between`` and ``between:end`` of ``buffer`` in place."""
    for a, b in ((start, between), (between, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rotate(text: str, first: int, second: int, form: str) -> tuple:
    """The fields of a text; ``first`` and ``second`` are numbers from which the two cuts are taken."""
    buffer = bytearray(text.encode())
    data = np.frombuffer(bytes(buffer), np.uint8)
    ends = np.append(0, unit_ends(data))
    n = len(ends) - 1
    if form == "plain" or not buffer or any(mark in buffer for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    low, high = sorted((int(ends[first % (n + 1)]), int(ends[second % (n + 1)])))
    starts = (data & 0xC0) != 0x80  # the first byte of each character
    for place, mark in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    suffix = high + len(PREFIX) + len(MIDDLE)
    exchange(buffer, low + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return n, form, int(starts[:low].sum()), int(starts[low:high].sum()), buffer.decode()


def restore(rotated: str, form: str) -> str:
    """The text that ``rotate`` was given."""
    if form == "plain":
        return rotated
    buffer = bytearray(rotated.encode())
    if form == "psm":
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):  # from the back, so that earlier places stay
        place = buffer.index(mark)
        del buffer[place:place + len(mark)]
    return buffer.decode()


def draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 drawn from a document's id (null: an empty one)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_column)).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rotate_texts(docs: DataFrame, id_column: str = "doc_id", rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` with ``rotated``, the text with its middle moved to the end, and how it was cut.

    ``rate`` percent of the texts are rotated: ``suffix_first`` percent of them to
    suffix, prefix, middle (``form`` is ``spm``), the others to prefix, suffix,
    middle (``psm``). All others, empty texts and texts that hold one of the marks
    stay ``plain``; their ``prefix_chars`` and ``middle_chars`` are null. A null text
    is an empty one. Rows with the same id are cut alike.
    """
    first, second, chosen, order = draws(id_column, seed)
    form = F.when(chosen % 100 >= rate, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    names = [field.split()[0] for field in FIELDS.split(", ")]

    def apply(texts: pd.Series, firsts: pd.Series, seconds: pd.Series, forms: pd.Series) -> pd.DataFrame:
        rows = list(map(rotate, texts.fillna(""), firsts, seconds, forms))
        frame = pd.DataFrame(rows, columns=names)
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    small_batches(docs.sparkSession)
    fields = F.pandas_udf(apply, FIELDS).asNondeterministic()("text", first, second, form)
    return with_text_columns(docs, fields, names)


def restored(rotated: Column | str = "rotated", form: Column | str = "form") -> Column:
    """The original text, from what ``rotate_texts`` returned alone."""
    def apply(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series(list(map(restore, texts, forms)), dtype=object)

    return F.pandas_udf(apply, "string")(rotated, form)
