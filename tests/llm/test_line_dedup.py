"""Repeated blocks of lines go from all documents but one; single repeated lines stay."""

import random

from fleetlens.llm.line_dedup import line_chunks, remove_repeated_blocks


def test_shared_blocks(spark):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choice("abcdef") for _ in range(6)) for _ in range(5)) + "."
    block, common = [line() for _ in range(40)], line()
    texts = {i: [*[line() for _ in range(rng.randint(0, 9))], *block, common, *[line() for _ in range(9)]] for i in range(12)}
    texts[20] = texts[3]
    rows = spark.createDataFrame([(i, "\n".join(t), 1) for i, t in texts.items()], "doc_id long, text string, removed_lines int")
    for r in remove_repeated_blocks(rows).collect():
        gone = set(r.removed_lines)
        assert (r.text.split("\n") if r.text else []) == [x for i, x in enumerate(texts[r.doc_id]) if i not in gone]
        if r.doc_id == 0:
            assert not gone
        elif r.doc_id < 20:
            assert {texts[r.doc_id][i] for i in gone} == {*block, common}
        else:
            # Of a copy of a whole document nothing stays.
            chunks = line_chunks(rows).where("_id = 20").collect()
            assert gone == {c.first + k for c in chunks for k in range(c.lines)} and len(gone) == len(texts[3])


def test_short_blocks_in_other_surroundings(spark):
    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choice("abcdef") for _ in range(6)) for _ in range(5)) + "."
    texts, want = {}, {}
    for i in range(60):
        block, lone = [line(), *["" for _ in range(i % 2)], *[line() for _ in range(1 + i % 7)]], line()
        for k in (i, i + 100):
            before = [line() for _ in range(rng.randint(0, 5))]
            texts[k] = [*before, *block, line(), lone, "", line()]
            want[k] = [*range(len(before), len(before) + len(block))] if k >= 100 else []
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in remove_repeated_blocks(rows).collect()} == want


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n\n"), (4, "\n\n\n"), (None, "a\nb"), (5, "a\nb"), (5, "a\nb"), (5, "c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text or "") for r in remove_repeated_blocks(rows).collect())
    assert got == [(0, "a\nb"), (1, ""), (2, ""), (3, "\n\n\n"), (4, "\n\n\n"), (5, ""), (5, ""), (5, "c")]
    assert remove_repeated_blocks(rows.limit(0)).collect() == []


def test_long_texts_and_clashing_columns(spark):
    text = "\n".join(f"Line {i} of a long list." for i in range(60_000))
    rows = spark.createDataFrame([(1, text, "x", 5), (2, f"Before.\n{text}\nAfter.", "y", 6)], "doc_id long, text string, _id string, _gone int")
    got = {r.doc_id: r for r in remove_repeated_blocks(rows).collect()}
    assert got[1].text == text and got[2].text == "Before.\nAfter." and len(got[2].removed_lines) == 60_000
    assert [(r._id, r._gone) for _, r in sorted(got.items())] == [("x", 5), ("y", 6)]
