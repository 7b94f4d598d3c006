"""Text columns as flat byte arrays, and hashes of their words, for the Arrow-batched operators."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
FILTER_BITS = 24
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_array(column: pa.Array) -> pa.Array:
    """The column as large strings with nulls read as empty texts."""
    return column.cast(pa.large_string()).fill_null("")


def sliced(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that ``column`` holds at most ``most_bytes`` per piece, or a single longer row."""
    for batch in batches:
        values = batch.column(column)
        kind = pa.large_binary() if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type) else pa.large_string()
        sizes = values.cast(kind)
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows of a text column, and the byte offset of each row (one more than rows)."""
    texts = text_array(column)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return np.where((raw >= 65) & (raw <= 90), raw | 32, raw)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than blank and ``\\t\\n\\v\\f\\r``; runs end with their row."""
    n = len(raw)
    if not n:
        return (np.zeros(0, np.int64),) * 3
    solid = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    after = np.concatenate((solid[1:], [False]))
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@functools.cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


_powers: list[np.ndarray] = []


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every input bit over the result."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one prefix sum over all bytes."""
    power, inverse = _power_table(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values()[raw] * power[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_marks(rows: DataFrame, hashes: Column) -> np.ndarray:
    """A bitmap of fixed size with the lowest ``FILTER_BITS`` bits of every hash marked, for :func:`is_marked`."""
    place = hashes.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    found = rows.select(place.alias("h")).groupBy(F.expr("h div 64").alias("w")).agg(F.expr("bit_or(shiftleft(1L, cast(h % 64 as int)))").alias("bits")).toArrow()
    marks = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    marks[found.column("w").to_numpy()] = found.column("bits").to_numpy()
    return marks


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every marked hash, and perhaps for some others."""
    place = hashes.astype(np.int64) & ((1 << FILTER_BITS) - 1)
    return (marks[place >> 6] >> (place & 63)) & 1 == 1
