"""Packed sequences: no overlap or gap, nothing lost, and the same choices as a plain best-fit search."""

import random
import zlib

import numpy as np

from fleetlens.llm.packing import best_fit, cut_pieces, pack_pieces


def test_same_as_plain_best_fit():
    rng = random.Random(3)
    for _ in range(60):
        capacity = rng.choice([1, 7, 8, 50])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(0, 80))], np.int64)
        rooms = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [(r, i) for i, r in enumerate(rooms) if r >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(capacity - length)
        sequences, offsets, left = best_fit(lengths, capacity)
        assert sorted(left.tolist()) == sorted(rooms)
        for s in range(len(left)):
            own = sorted(zip(offsets[sequences == s].tolist(), lengths[sequences == s].tolist()))
            assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)]).tolist()[:-1]


def check(pieces, docs, capacity):
    by_sequence, by_doc = {}, {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for own in by_sequence.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))]).tolist()[:-1]
        assert sum(n for _, n in own) <= capacity
    assert set(by_doc) == set(docs)
    for doc, ids in docs.items():
        whole = np.array([*ids, 1], "<u4")
        own = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(whole), capacity))
        assert all(zlib.crc32(whole[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
        assert sum(r.length for r in own) == len(whole)
    return len(by_sequence)


def test_documents(spark):
    rng = random.Random(5)
    docs = {i: [rng.randint(2, 99) for _ in range(rng.choice([0, 1, 15, 16, 17, 5, 7, 40]))] for i in range(600)}
    rows = spark.createDataFrame([(i, bytearray(np.array(x, "<u4").tobytes()) if x else None, 1) for i, x in docs.items()],
                                 "doc_id long, ids binary, piece int")
    for group_tokens in (1 << 30, 700):
        pieces = pack_pieces(spark, cut_pieces(rows, 16), 16, group_tokens).collect()
        used = check(pieces, docs, 16)
        assert used <= 1.06 * sum(len(x) + 1 for x in docs.values()) / 16 + 1
    assert pack_pieces(spark, cut_pieces(rows.limit(0), 16), 16).collect() == []


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, bytearray(8)), (1, bytearray(8)), (None, bytearray(4))], "doc_id long, ids binary")
    got = pack_pieces(spark, cut_pieces(rows)).collect()
    assert sorted(r.length for r in got) == [2, 3, 3] and sorted(r.offset for r in got) == [0, 3, 6]
