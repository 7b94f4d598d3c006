"""Fingerprints and their groups against plain versions that compare all pairs."""

import random
import re

import pytest
import xxhash

from fleetlens.llm.simhash import near_copies, near_fingerprints


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_copies(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abCdé") for _ in range(4)) for _ in range(200)]
    texts, at = {}, 3
    for size in (1, 1, 1, 40, 12, 3, 2):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 80, 400]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[at] = rng.choice(" \n").join(copy)
            at += rng.randint(1, 5)
    texts |= {900: None, 901: "", 902: " \t ", 903: "One", 904: "one TWO", 905: "one two  three", 906: "word " * 60_000}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, simhash string")
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(spark, rows).collect()} == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


@pytest.mark.parametrize("long_list", [1, 8, 10_000])
def test_links_of_short_and_long_lists(spark, long_list):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in (0, 1 << 63, rng.getrandbits(64)):
        for _ in range(70):
            prints.add(centre)
            for _ in range(rng.randint(0, 3)):
                centre ^= 1 << rng.randrange(64)
    signed = lambda v: v - ((v >> 63) << 64)
    rows = spark.createDataFrame([(signed(v),) for v in prints], "simhash long")
    found = {(r.a, r.b) for r in near_fingerprints(spark, rows, long_list).collect()}
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and a < b for a, b in found)
    near = {i: v for i, v in enumerate(sorted(map(signed, prints)))}
    want = plain_groups({i: v & (1 << 64) - 1 for i, v in near.items()})
    number = {v: i for i, v in near.items()}
    group = {i: i for i in near}
    for _ in near:
        for a, b in found:
            group[number[a]] = group[number[b]] = min(group[number[a]], group[number[b]])
    assert group == want


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(4, "a b c"), (4, "d e f"), (9, "D e f"), (7, "a b c"), (None, "a b c"), (2, "q")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies(spark, rows).collect())
    assert got == [(0, 0), (2, 2), (4, 4), (4, 4), (7, 4), (9, 4)]
    assert near_copies(spark, rows.limit(0)).collect() == []
