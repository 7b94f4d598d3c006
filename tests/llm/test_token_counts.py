"""Piece counts against a plain longest-match search."""

import os
import random

from fleetlens.llm.token_counts import PieceCounter, count_pieces, counter


def longest_match(word, first, later):
    at, n, pieces = 0, 0, first
    while at < len(word):
        size = next((k for k in range(len(word) - at, 0, -1) if word[at:at + k] in pieces), 0)
        if not size:
            return -1
        at, n, pieces = at + size, n + 1, later
    return n


def test_random_vocabularies():
    rng = random.Random(7)
    make = lambda most: bytes(rng.choice(b"abc") for _ in range(rng.randint(1, most)))
    for _ in range(200):
        first, later = ({make(5) for _ in range(rng.randint(1, 12))} for _ in range(2))
        pieces = PieceCounter(first, later)
        for word in [b"", *(make(12) for _ in range(40))]:
            assert pieces.count(word) == longest_match(word, first, later), (word, first, later)


def test_vocabulary_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    ids = Tokenizer.from_file(path)
    decoded = {ids.decode([i]).encode() for i in range(50_256) if "�" not in ids.decode([i])}
    first, later = {p for p in decoded if p[:1] == b" "}, {p for p in decoded if p[:1] != b" "}
    for word in ["unbelievable", "a", "thstinnt", "Straße"[:4], "x" * 5000]:
        assert counter(path).count(word.encode()) == longest_match(b" " + word.encode(), first, later)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, " the  cat\n", 5), (2, "the", 5)], "doc_id long, text string, n_words int")
    got = sorted(tuple(r) for r in count_pieces(rows).na.fill(0).collect())
    assert got == [(0, 2, 2, 0), (1, 0, 0, 0), (2, 0, 0, 0), (2, 1, 1, 0)]
    assert count_pieces(rows.limit(0)).collect() == []
