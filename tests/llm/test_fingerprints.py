"""Peeled differences against plain set differences, and the edited versions against plain slicing."""

import hashlib
import random

from fleetlens.llm.fingerprints import differences, differing_sentences, fingerprint, fingerprinted_edits, likeness, sentence_digests, sketch, with_next


def test_likeness(spark, tmp_path):
    rng = random.Random(6)
    sets = [(i, [rng.getrandbits(60) for _ in range(rng.choice([0, 1, 3, 40, 300]))]) for i in range(120)]
    pairs = [(i, a, a[:len(a) // 2] + [rng.getrandbits(60) for _ in range(rng.choice([0, 2, 50]))]) for i, a in sets]
    spark.createDataFrame(pairs, "k long, a array<long>, b array<long>").write.parquet(str(tmp_path / "pairs"))
    got = {r.k: r for r in likeness(spark, spark.read.parquet(str(tmp_path / "pairs")), ["k"]).collect()}
    for i, a, b in pairs:
        assert got[i].differing == len(set(a) ^ set(b))
        assert abs(got[i].near - (len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1)) < 1e-9
    sides = {r.k: (sorted(r.only_a), sorted(r.only_b)) for r in differing_sentences(spark, spark.read.parquet(str(tmp_path / "pairs")), ["k"]).collect()}
    assert sides == {i: (sorted(set(a) - set(b)), sorted(set(b) - set(a))) for i, a, b in pairs}


def test_stored_fingerprints_give_away_what_differs(spark):
    rng = random.Random(3)
    pairs = []
    for k in range(200):
        shared, extra = [[rng.getrandbits(64) - (1 << 63) for _ in range(n)] for n in (rng.choice([0, 5, 2000 if k % 40 == 0 else 50]), k % 25)]
        cut = rng.randint(0, len(extra))
        pairs.append((k, shared + extra[:cut], extra[cut:] + shared))
    rows = spark.createDataFrame(pairs, "k long, a array<long>, b array<long>")
    prints = rows.select("k", *[fingerprint(sketch(rows[c])).alias(c) for c in "ab"])
    got = {r.k: r for r in differences(prints, ["k"]).collect()}
    assert set(got) == {k for k, a, b in pairs if set(a) != set(b)}
    solved = [k for k in got if got[k].stuck == 0]
    assert len(solved) >= 0.95 * len(got)
    for k in solved:
        _, a, b = pairs[k]
        assert (sorted(got[k].only_a), sorted(got[k].only_b)) == (sorted(set(a) - set(b)), sorted(set(b) - set(a)))


def test_next_texts_with_far_apart_ids(spark):
    ids = [-(1 << 61), *range(0, 9000, 3), *range(1 << 40, (1 << 40) + 500), (1 << 63) - 1]
    rows = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")).collect()
    assert {r.doc_id: r._next for r in rows} == dict(zip(ids, map(str, ids[1:] + ids[:1])))


def test_edited_versions(spark):
    rng = random.Random(9)
    line = lambda: " ".join(rng.choice(["ab", "cé", "d", "efg", "h"]) + str(rng.randint(0, 999)) for _ in range(8)) + "."
    texts = {i * 7919: "\n".join(line() for _ in range(rng.randint(0, 12))) for i in range(2500)}
    texts |= {7919: None, 15838: "", 23757: "x", 31676: texts[39595]}
    rows = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in fingerprinted_edits(spark, rows).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after, r = texts[i] or "", texts[following] or "", got[i]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint == r.edited_fingerprint) if text == edited else True
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert got[31676].fingerprint == got[39595].fingerprint and got[31676].near_next == 1
    long = [r for r in got.values() if r.n_chars > 400]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_short_texts_and_an_inserted_sentence(spark):
    sentences = [f"The boat {i} left at noon." for i in range(7)]
    changed = [*sentences[:1], "A new one came!", *sentences[1:]]
    rows = spark.createDataFrame([(1, " ".join(sentences)), (2, " ".join(changed)), (3, "It rained. We stayed. No one came.")], "doc_id long, text string")
    digests = {r.doc_id: set(r.d) for r in rows.select("doc_id", sentence_digests(rows.text).alias("d")).collect()}
    assert len(digests[1]) == 7 and digests[1] < digests[2] and len(digests[2]) == 8
    assert all(r.near_edited > 0 for r in fingerprinted_edits(spark, rows).collect())


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a b."), (1, "a b."), (None, "c d."), (2, None)], "doc_id long, text string")
    got = fingerprinted_edits(spark, rows).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1, 2] and len({r.fingerprint for r in got if r.doc_id == 1}) == 1
    assert fingerprinted_edits(spark, rows.limit(0)).collect() == []
