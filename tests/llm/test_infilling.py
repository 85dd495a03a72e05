"""Texts with their middle moved to the end, against a plain construction and back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerwatch.llm import infilling, jobs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_construction(doc_id, text: str) -> tuple:
    """Units, form, characters before and in the middle, and the rotated text, joined from slices."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rotation_and_its_inverse():
    draw = random.Random(7)
    for _ in range(2000):
        text = "".join(draw.choice("a <é日\n\x1c 😀>") for _ in range(draw.randint(0, 20)))
        form = draw.choice(["psm", "spm", "plain"])
        rotated = infilling.rotate(text, draw.getrandbits(32), draw.getrandbits(32), form)
        assert rotated[0] == len(UNIT.findall(text)) and infilling.restore(rotated[4], rotated[1]) == text


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: null, empty, repeated and very long texts, marks inside a text, and a column named like a result.
    rows = [(i, f" word{i} 日本 and more\n", "x") for i in range(100)] + [
        (None, "a b c", "y"), (7, None, "z"), (8, "", "z"), (3, "a<S>b", "z"), (9, "w " * 200_000, "z"), (9, "w " * 200_000, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, Form string")


def test_columns_of_odd_rows(odd):
    found = infilling.rotate_texts(odd)
    assert found.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "rotated"]
    for r in found.withColumn("back", infilling.restored()).collect():
        assert tuple(r)[2:7] == plain_construction(r.doc_id, r.text or "") and r.back == (r.text or "")
    assert infilling.rotate_texts(odd.limit(0)).count() == 0


def test_report_of_documents(spark, medium_tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium_tables}/documents.parquet").collect()}
    report = jobs.infilling_texts(spark, medium_tables).collect()
    assert len(report) == len(texts)
    for r in report:
        n, form, prefix, middle, rotated = plain_construction(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(rotated.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
