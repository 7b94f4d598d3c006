"""Repeated passages go from all documents but one, wherever they stand; other text stays byte for byte."""

import random

import pyarrow as pa

from fleetlens.llm.substring_dedup import chunk_starts, cut, remove_repeated_passages
from fleetlens.llm.texts import flat, word_spans


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuéß") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_shared_passages(spark):
    rng = random.Random(2)
    passages = [words(rng, 60) for _ in range(30)]
    texts = {}
    for i in range(90):
        texts[i] = f"{words(rng, rng.randint(30, 90))} {passages[i % 30]}\n{words(rng, rng.randint(30, 90))}"
    texts |= {100: texts[5], 101: None, 102: "", 103: " \n", 104: "one"}
    rows = spark.createDataFrame([(i, t, "x", i) for i, t in texts.items()], "doc_id long, text string, removed string, start int")
    got = {r.doc_id: r for r in remove_repeated_passages(rows).collect()}
    assert set(got) == set(texts)
    for i, r in got.items():
        raw = (texts[i] or "").encode()
        edges = [0, *(x for s in r.removed for x in (s.start, s.stop)), len(raw)]
        assert b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])) == (r.text or "").encode()
        if i < 30 or i > 100:
            assert r.text == texts[i] and not r.removed
        elif i < 90:
            gone = " ".join(raw[s.start:s.stop].decode() for s in r.removed)
            assert gone and gone in passages[i % 30] and len(gone.split()) >= 28
    assert got[100].text == ""


def test_cut():
    assert cut("aa bb  cc dd", [(7, 9), (3, 5)]) == ("aa  dd", [(3, 9)])
    assert cut("aa bb cc", [(0, 2), (6, 8)]) == (" bb ", [(0, 2), (6, 8)])


def test_each_word_cut_stands_in_a_passage_of_one_earlier_document(spark):
    rng = random.Random(10)
    source = words(rng, 1500).split(" ")
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 6)):
            at = rng.randrange(1400)
            parts += source[at:at + rng.choice([8, 16, 24, 33, 70])]
        texts.append(" ".join(parts))
    rows = spark.createDataFrame([(i, t, 0, "x", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, _id int, _row string, _new double")
    lost = 0
    for r in remove_repeated_passages(rows).collect():
        raw, earlier = texts[r.doc_id].encode(), [f" {t} " for t in texts[:r.doc_id]]
        tokens, at, held = texts[r.doc_id].split(" "), 0, set()
        for i in range(len(tokens) - 27):
            if any(f" {' '.join(tokens[i:i + 28])} " in t for t in earlier):
                held.update(range(i, i + 28))
        for i, token in enumerate(tokens):
            if any(s.start <= at < s.stop for s in r.removed):
                assert i in held
                lost += 1
            at += len(token.encode()) + 1
        assert at == len(raw) + 1 and (r._id, r._row, r._new) == (0, "x", 1.5)
    assert lost > 1000


def test_short_passages_stay_in_repeated_rows(spark):
    rng = random.Random(6)
    passage = words(rng, 24)
    text = f"{words(rng, 30)} {passage} {words(rng, 30)}"
    rows = spark.createDataFrame([(1, f"{words(rng, 40)} {passage} {words(rng, 40)}"), *[(2, text)] * 30], "doc_id long, text string")
    assert {r.text for r in remove_repeated_passages(rows).where("doc_id = 2").collect()} == {text}


def test_phrases_of_different_documents_are_no_passage(spark):
    rng = random.Random(7)
    text = words(rng, 150)
    raw, offsets = flat(pa.array([text]))
    starts, _, rows = word_spans(raw, offsets)
    first = chunk_starts(raw, offsets, starts, rows, 3).tolist()
    # Each earlier text holds one chunk of the last text and a few words around it.
    parts = [text.split(" ")[max(0, i - 6):j + 4] for i, j in zip(first, first[1:])]
    texts = [*(f"{words(rng, 20)} {' '.join(x)} {words(rng, 20)}" for x in parts), text]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[len(parts)] == text


def test_repeated_ids_nulls_and_empty_table(spark):
    text = words(random.Random(4), 80)
    rows = spark.createDataFrame([(7, text), (7, text), (7, "other words"), (None, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeated_passages(rows).collect())
    assert got == sorted([(0, text), (7, ""), (7, ""), (7, "other words"), (9, "")])
    assert remove_repeated_passages(rows.limit(0)).collect() == []
