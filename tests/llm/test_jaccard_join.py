"""Groups of similar documents against all pairs of plain Python sets."""

import random
import re

from fleetlens.llm.components import connected_components
from fleetlens.llm.jaccard_join import document_links, linked_documents, similar_documents


def shingles(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_groups(texts, percent=90):
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (i, len(sets[i]), top(i)) for i in ids}


def test_near_copies(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(300)]
    texts, at = {}, 0
    for size in (1, 1, 1, 60, 25, 8, 8, 3, 3, 2, 2, 2):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 60, 200]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[at] = " ".join(copy)
            at += rng.randint(1, 9)
    texts |= {5000: None, 5001: "", 5002: "A b", 5003: "a\tB", 5004: "a b c", 5005: "x", 5006: " \n"}
    rows = spark.createDataFrame([(i, t, 1, "z") for i, t in texts.items()], "doc_id long, text string, n int, component_id string")
    got = {r.doc_id: tuple(r) for r in similar_documents(spark, rows).collect()}
    assert got == plain_groups(texts)


def test_every_link_inside_a_group(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(300):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(5)}"
        texts[i] = " ".join(copy)
    texts |= {400: texts[7], 401: texts[7], 500: "a b c d", 501: "a b c d", 502: "q", 503: None}
    sets = {i: shingles(t) for i, t in texts.items()}
    links = {(i, j) for i in texts for j in texts if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in linked_documents(spark, rows).collect()}
    assert got == {i: sum(i in x for x in links) for i in texts}
    first = {i: min(j for j in texts if sets[j] == sets[i]) for i in texts}
    want = {(first[i], first[j]) for i, j in links if first[i] != first[j]}
    assert sorted(tuple(r) for r in document_links(spark, rows).collect()) == sorted({tuple(sorted(x)) for x in want})


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(4, "a b c"), (4, "d e f"), (9, "d e f"), (7, "a b c"), (None, "a b c"), (5, "q")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in similar_documents(spark, rows).collect())
    assert got == [(0, 0), (4, 4), (4, 4), (5, 5), (7, 4), (9, 4)]
    assert similar_documents(spark, rows.limit(0)).collect() == []


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (502, 501), (7, 7), (9000, None)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500, 502: 500}


def test_rare_shingles_are_read_out_once(spark):
    docs = spark.createDataFrame([(i, f"one two three four five {i % 3}") for i in range(12)], "doc_id long, text string")
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    similar_documents(spark, docs.mapInArrow(counted, docs.schema)).collect()
    # Sets, shingle counts, rarest shingles, and twice the sets of candidate pairs.
    assert reads.value <= 5 * 12
