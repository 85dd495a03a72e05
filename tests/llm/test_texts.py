"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerwatch.functions.links import components
from ledgerwatch.llm import common, languages, line_quality, merkle, pieces, repeated_text, run_index, simhash, token_counts, toxicity

# Made-up rows: ids and texts that are null, empty, repeated or very long, and a
# column named like a result.
ODD = [(5, "a b c d", 1), (5, "a b c d", 1), (5, "other text", 2), (None, "a b c d", 3), (7, None, None), (8, "", 4),
       (9, "x" * 200_000, 5), (10, "Word. " * 3000, 6), (11, "日本語 😀 \x00 ▁ é\r\n\t", 7)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score int")


@pytest.fixture(scope="module")
def docs(spark, medium_tables):
    return spark.read.parquet(f"{medium_tables}/documents.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer

    path = vocabulary_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        count = token_counts.text_counter(json.load(file))
    library, draw = Tokenizer.from_file(path), random.Random(1)
    # Made-up strings of characters that normalisation and splitting treat specially.
    characters = "abcdeAZ 's't\n\t\x1c\x85 ΣσςİIéé​́019٣!?.,日本😀ǅ　\u0000ßẞ_"
    for _ in range(3000):
        text = "".join(draw.choice(characters) for _ in range(draw.randint(0, 12))) + draw.choice(["", "<|endoftext|>", "<|ENDOFTEXT|>x"])
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_long_strings_are_not_remembered(monkeypatch):
    class Lengths(common.Remembered):
        compute = staticmethod(len)

    monkeypatch.setattr(common, "MOST_REMEMBERED", 3)
    lengths = Lengths()
    for text in ["a", "bb", "x" * 1000, "ccc", "dddd", "a"]:
        assert lengths[text] == len(text)
        assert len(lengths) <= 3 and max(map(len, lengths)) <= common.LONGEST_REMEMBERED


def test_token_columns(odd):
    rows = token_counts.count_tokens(odd, vocabulary_file("word_bpe_49k.json")).collect()
    assert len(rows) == len(ODD)
    assert {(r.n_bytes, r.n_tokens, r.over_limit) for r in rows if not r.text} == {(0, 0, False)}
    assert next(r for r in rows if r.doc_id == 10).over_limit
    assert token_counts.count_tokens(odd.limit(0), vocabulary_file("word_bpe_49k.json")).count() == 0


def test_pieces_have_the_best_score():
    vocabulary = pieces.Vocabulary([None, "a", "ab", "b", "ba", "▁a", "▁", "aba"], [0, -1.5, -2.0, -1.7, -2.2, -1.9, -1.0, -3.3], [0] * 256)
    codec = pieces.PieceCodec(vocabulary)

    def best(text: str) -> float:
        return max((vocabulary.scores[i] + best(text[len(p):]) for i, p in enumerate(vocabulary.pieces) if p and text.startswith(p)), default=-1e9) if text else 0.0

    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choice("ab ") for _ in range(draw.randint(1, 10)))
        assert sum(vocabulary.scores[i] for i in codec.encode(text)) == pytest.approx(best("▁" + text.replace(" ", "▁")))


def test_pieces_round_trip(docs, odd):
    vocabulary = pieces.read_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    for table in (docs, odd):
        encoded = pieces.encode_pieces(table, vocabulary)
        assert encoded.where("not restored").count() == 0
        decoded = pieces.decode_pieces(encoded.withColumnRenamed("text", "original"), vocabulary)
        assert decoded.where("text <> coalesce(original, '')").count() == 0


def slow_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def test_simhash_by_definition():
    draw = random.Random(3)
    for _ in range(1000):
        text = "".join(draw.choice("aB \n\x85É日c ") for _ in range(draw.randint(0, 30)))
        assert simhash.simhash(text) == slow_simhash(text)


def roots(keys, pairs) -> dict:
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {k: find(k) for k in keys}


def test_linked_fingerprints_lose_no_link(spark):
    draw = np.random.default_rng(4)
    # Made-up fingerprints: a third lie around one point, the others around many.
    centres = draw.integers(0, 2 ** 63, 300, dtype=np.uint64)
    points = [int(centres[0 if i % 3 == 0 else i % 300]) ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 4))) for i in range(3000)]
    points = np.unique(np.array(points, np.uint64))
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    found = {r.key: r.root for r in components(simhash.link_fingerprints(frame)).collect()}
    signed = points.view(np.int64).tolist()
    pairs = [(signed[i], signed[i + 1 + j]) for i in range(len(points)) for j in np.flatnonzero(np.bitwise_count(points[i + 1:] ^ points[i]) <= 2)]
    expected = roots(signed, pairs)
    assert {k: found.get(k, k) for k in signed} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 500).selectExpr("id as a", "id - 1 as b")
    assert components(chain).where("root <> 0").count() == 0


def test_near_duplicates_keep_one_of_each_group(odd):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd).collect()}
    assert {(5, 5), (None, 5), (7, 7), (8, 7)} <= groups
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id, r.text is None) for r in kept.collect()) == [(5, False), (5, False), (7, True), (9, False), (10, False), (11, False)]
    assert simhash.drop_near_duplicates(odd.limit(0)).count() == 0


def test_windows_that_start_earlier():
    draw = random.Random(5)
    for _ in range(300):
        texts = [bytes(draw.choice(b"ab\0") for _ in range(draw.randint(1, 25))) for _ in range(draw.randint(1, 12))]
        window, seen = draw.randint(1, 6), set()
        for text, found in zip(texts, run_index.repeated_windows(texts, window)):
            for start in range(len(text) - window + 1):
                assert found[start] == (text[start:start + window] in seen)
                seen.add(text[start:start + window])


def slow_removal(rows, window: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start:start + window] in seen:
                covered[start:start + window] = True
            seen.add(data[start:start + window])
        left = np.frombuffer(data, np.uint8)[~covered].tobytes()
        spans = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        result[doc_id] = (len(data), int(covered.sum()), spans, hashlib.sha256(left).hexdigest())
    return result


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeats_by_brute_force(spark, most):
    draw, rows = random.Random(6), []
    for i in range(200):  # made-up texts that copy parts of each other
        text = "".join(draw.choice("ab é") for _ in range(draw.randint(0, 60)))
        if rows and draw.random() < 0.6:
            other = draw.choice(rows)[1]
            start = draw.randrange(len(other) + 1)
            text = text[:20] + other[start:start + draw.randint(5, 60)] + text[20:]
        rows.append((i * 3, "abc " * draw.randint(1, 30) if draw.random() < 0.1 else text))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeated_text.remaining_digest(repeated_text.with_ranges(frame, window=12, anchor=5, most=most))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == slow_removal(rows, 12)


def test_repeats_in_documents(docs):
    found = {r[0]: tuple(r[1:]) for r in repeated_text.remaining_digest(repeated_text.with_ranges(docs)).collect()}
    assert found == slow_removal([(r[0], r[1]) for r in docs.select("doc_id", "text").collect()], 100)


def test_repeats_in_odd_rows(odd):
    cut = repeated_text.remove_repeats(odd)
    assert cut.columns == odd.columns and cut.count() == len(ODD)
    assert {r.doc_id: len(r.text or "") for r in cut.collect()}[9] == 1
    assert repeated_text.remove_repeats(odd.limit(0)).count() == 0


def test_fingerprints_locate_edits():
    text = "\n".join(f"Paragraph {i} has some words. And a second sentence." for i in range(60))
    changed = text.replace("Paragraph 30 has", "Paragraph 30 had")
    a, b = merkle.fingerprint(text), merkle.fingerprint(changed)
    assert a != b and merkle.fingerprint(text) == a and 0.9 < merkle.likeness(a, b) < 1
    (section, paragraph), = merkle.changed_paragraphs(a, b)
    assert sum(len(s) for s in merkle.tree(text)[:section]) + paragraph == 30
    assert merkle.changed_paragraphs(a, a) == []


def test_fingerprints_by_brute_force():
    draw = random.Random(5)
    # Made-up texts of few different lines, some of them blank.
    lines = ["", "  ", "One. Two! Three?", "no end", "日本語の文。", "x" * 500, *(f"Line {i} says so." for i in range(40))]
    texts = ["", *("\n".join(draw.choices(lines, k=draw.randint(1, 60))) for _ in range(60))]
    prints = [merkle.fingerprint(t) for t in texts]
    for a, b in zip(texts * 2, [*texts[1:], texts[0], *texts]):
        x, y = prints[texts.index(a)], prints[texts.index(b)]
        left, right = merkle.tree(a), merkle.tree(b)
        assert (x == y) == (a == b)
        known = [p for section in right for p in section]
        expected = [(i, j) for i, section in enumerate(left) for j, p in enumerate(section) if p not in known]
        assert merkle.changed_paragraphs(x, y) == expected
        p, q = (Counter(h for section in t for paragraph in section for h in paragraph) for t in (left, right))
        assert merkle.likeness(x, y) == (1 if a == b else 2 * (p & q).total() / (p.total() + q.total()))


def test_edited_texts_follow_the_next_document(docs, odd):
    rows = sorted((r[0], r[1]) for r in docs.select("doc_id", "text").collect())[::-1]
    expected = {i: hashlib.sha256((t[:len(t) - len(t) // 3] + n[:len(t) // 3]).encode()).hexdigest()
                for (i, t), (_, n) in zip(rows, rows[1:] + rows[:1])}
    found = merkle.fingerprint_edits(docs)
    assert {r.doc_id: r.edited_sha256 for r in found.collect()} == expected
    assert found.where("near_edited > near_next").count() > 0.95 * len(rows)
    assert found.agg(F.sum(F.length("fingerprint")) / F.sum("n_chars")).first()[0] < 0.25
    assert merkle.fingerprint_edits(odd).count() == len(ODD)
    assert merkle.fingerprint_edits(odd.limit(0)).count() == 0


def test_quality_measures_and_verdicts(docs, odd, spark, medium_tables):
    words = "one two three four one two three five".split()
    assert line_quality.repeated_words([w.encode() for w in words]) == 6
    assert line_quality.line_fails("Home | News | Contact") == "navigation"
    for notice in ("All rights reserved.", "Tous droits réservés.", "版权所有。", "© 2024 Example."):
        assert line_quality.line_fails(notice) == "boilerplate"
    assert line_quality.line_fails("吾輩は猫である名前はまだ無いどこで生れたか頓と見当がつかぬ") is None
    assert line_quality.line_fails("吾輩は猫である") == "punctuation"
    assert line_quality.line_fails("A short heading") == "punctuation"
    assert line_quality.line_fails("This is a sentence.") is None
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet")
    judged = line_quality.clean_lines(docs).join(labels, "doc_id").where("not base_failed")
    assert judged.where("kept <> (quality = 1)").count() == 0
    assert {(r.n_words, r.kept) for r in line_quality.clean_lines(odd).where("text is null or text = ''").collect()} == {(0, False)}


def test_languages_of_held_out_documents(docs, odd):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.where(~held_out))
    scored = languages.identify_languages(docs.where(held_out), model)
    assert scored.where("lang = lang_pred").count() > 0.98 * scored.count()
    english, german = (docs.where(f"lang = '{code}' and n_chars between 2000 and 4000").first().text for code in ("en", "de"))
    assert set(languages.identify(english[:1500] + german[:1500], model)[2]) == {"en", "de"}
    assert {r.lang_pred for r in languages.identify_languages(odd, model).where("text is null or text = ''").collect()} == {"und"}
    assert languages.learn_languages(docs.limit(0)).names == []


def test_toxicity_of_held_out_documents(docs, odd, spark, medium_tables):
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(*toxicity.training_sample(docs, labels.where(~held_out)))
    scored = docs.withColumn("score", toxicity.score_column(docs, model)).join(labels.where(held_out), "doc_id")
    rejected = F.col("score") >= toxicity.THRESHOLD
    found, wrong, toxic = scored.agg(F.count_if(rejected & (F.col("toxic") == 1)), F.count_if(rejected & (F.col("toxic") == 0)),
                                     F.count_if(F.col("toxic") == 1)).first()
    assert found >= 0.7 * toxic > 0 and wrong <= 0.1 * found
    kept = toxicity.drop_toxic(odd, model)
    assert kept.columns == odd.columns and 0 < kept.count() <= len(ODD)
    toxicity.train(*toxicity.training_sample(docs, labels.limit(0)))


def test_every_letter_has_a_language(spark):
    rows = [("en", "the house and the garden"), ("de", "das Haus und der Garten"), (None, "no language")]
    model = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.names == ["de", "en"]
    letters = [chr(i) for i in range(0x11000) if chr(i).isalpha()]
    assert {languages.identify(text, model)[0] for text in (*letters[::50], "ª", "µ", "1º", "\u00b5\n")} <= {"de", "en"}
    assert languages.identify("12 ×÷ ...", model)[0] == "und"


def test_columns_with_clashing_names_and_empty_tables(spark, odd):
    vocabulary = pieces.read_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    model = languages.learn_languages(odd.select("text", F.lit("en").alias("lang")))
    toxic = toxicity.train(*toxicity.training_sample(odd, odd.select("doc_id", F.lit(1).alias("toxic")).limit(0)))
    clashing = odd.select("*", *[F.lit("x").alias(name) for name in ("kept_id", "Kept_Hash", "Text_Hash", "Kept", "N_Tokens", "Lang_Pred", "Restored", "Toxicity")])
    for operator in (simhash.drop_near_duplicates, line_quality.clean_lines, lambda docs: pieces.encode_pieces(docs, vocabulary),
                     lambda docs: token_counts.count_tokens(docs, vocabulary_file("word_bpe_49k.json")),
                     lambda docs: languages.identify_languages(docs, model), lambda docs: toxicity.drop_toxic(docs, toxic)):
        found = operator(clashing)
        assert len({name.lower() for name in found.columns}) == len(found.columns) and found.count() > 0
        assert operator(clashing.limit(0)).count() == 0
