"""Weights, scores and the draw against a plain version with dictionaries."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from fleetlens.llm.resampling import feature_buckets, joined_crc, resampled


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(plain_features(text)[1])
    for text in target:
        t.update(plain_features(text)[1])
    out = []
    for doc_id, text in docs:
        n, found = plain_features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


def test_draw(spark):
    rng = random.Random(4)
    words = ["Ärger", "naïve", "x1", "don't", "the", "of-course", "a_b", "数据", "Z", "long" * 40, "\x7f", "1,5"]
    texts = [rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.choice([1, 2, 15, 30, 80]))) for _ in range(400)]
    docs = [*enumerate(texts, 10), (1, None), (2, ""), (3, "..."), (4, "the end " * 100_000), (5, texts[7]), (6, texts[7])]
    target = [rng.choice(texts) for _ in range(30)] + [None, "something else"]
    got = resampled(spark, spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int"),
                    spark.createDataFrame([(t,) for t in target], "text string"), percent=25)
    assert sorted(tuple(r) for r in got.collect()) == plain_draw(docs, target, 25)


def test_part_of_a_column():
    texts = [f"Ärger No. {i} OF " * (i % 7) for i in range(900)] + [None]
    for column in (pa.array(texts).slice(400), pa.array(texts[:-1]).slice(400, 300), pa.array(texts).slice(5, 0)):
        words, found = feature_buckets(column)
        got = [[] for _ in range(len(column))]
        for hashed, rows in found:
            for row, bucket in zip(rows.tolist(), hashed.tolist()):
                got[row].append(bucket)
        assert [(n, sorted(g)) for n, g in zip(words.tolist(), got)] == [(n, sorted(f)) for n, f in map(plain_features, column.to_pylist())]


def test_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30), (2, "word " * 30), (2, "word " * 30)], "doc_id long, text string")
    got = resampled(spark, rows, rows.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4] and len({r.weight for r in got}) == 1
    assert resampled(spark, rows.limit(0), rows).collect() == []


def test_checksum_of_joined_bytes():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(rng.choice([0, 1, 7, 300, 70_000]))) for _ in range(50)]
    crc = lambda side: np.array([zlib.crc32(p[side]) for p in pairs], np.uint32)
    assert joined_crc(crc(0), crc(1), np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b) for a, b in pairs]
