"""Packs tokenised documents into training sequences of a fixed length by best-fit decreasing.

Documents longer than a sequence are cut; every other document stays whole.  Pieces are dealt out at
random into groups of some thousand sequences, which tasks pack side by side.  Each piece, longest first,
goes to the fullest open sequence that still takes it, found in a segment tree over remaining capacities.
The sequences that a group could not fill are opened again and packed together with those of other groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_table
from fleetlens.llm.word_bpe import encode_documents
from fleetlens.session import scratch_path

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_TOKENS = 4_000_000


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether any sequence below a node has the node's capacities
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        """Opens a sequence with ``room`` tokens left."""
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the sequence with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, and the room left in each sequence.

    Lengths are placed in decreasing order, equal ones in the order given; each is at most ``capacity``.
    """
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []
    bins = OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = bins.take(length)
        sequence, room = found or (len(rooms), capacity)
        if not found:
            rooms.append(capacity)
        sequences[i], offsets[i] = sequence, capacity - room
        rooms[sequence] = room - length
        if room > length:
            bins.put(sequence, room - length)
    return sequences, offsets, np.array(rooms, np.int64)


def _pack_groups(pieces: DataFrame, group: str, capacity: int, offset: int) -> DataFrame:
    """Packs each group of pieces on its own; sequence ids are the group's number and one within it."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequences, offsets, rooms = best_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = (rows[group].to_numpy() + offset) * (1 << 32) + sequences
        rows["offset"], rows["room"] = offsets, rooms[sequences]
        return rows.drop(columns=group)

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy(group).applyInPandas(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, room long")


def cut_pieces(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Pieces of each document's ids followed by ``end_token``: number, start, length and checksum of their ids.

    ``encoded`` has ``doc_id`` and ``ids`` packed as little-endian unsigned 32-bit integers; null ids count as none.
    """
    end = F.lit(bytearray(int(end_token).to_bytes(4, "little")))
    whole = encoded.select("doc_id", F.concat(F.coalesce("ids", F.lit(bytearray())), end).alias("_ids"))
    last = (F.octet_length("_ids") / 4 - 1).cast("int")

    def piece(i: Column) -> Column:
        part = F.substring(F.col("_ids"), i * (4 * capacity) + 1, F.lit(4 * capacity))
        return F.struct(i.alias("piece"), (i.cast("long") * capacity).alias("start"),
                        (F.octet_length(part) / 4).cast("long").alias("length"), F.crc32(part).alias("ids_crc32"))

    # Only the short descriptions are exploded; the ids of a long document are not repeated for each piece.
    pieces = F.transform(F.sequence(F.lit(0), F.floor(last / capacity).cast("int")), piece)
    return whole.select("doc_id", F.inline(pieces))


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Sequences have no gaps and no fixed order.  ``group_tokens`` bounds what one task packs at a time; more
    tokens mean fewer groups with a sequence left part-filled.  Null and repeated document ids are packed
    like others.  An empty table gives an empty result.
    """
    stored = scratch_path(spark, "pieces")
    pieces.write.parquet(stored)
    pieces = spark.read.parquet(stored)
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / group_tokens))
    # The row's place keeps rows that repeat an id and its text from meeting in one group.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))
    if groups == 1:
        return _pack_groups(dealt, "_group", capacity, 0).drop("room")
    packed_path = scratch_path(spark, "packed")
    _pack_groups(dealt, "_group", capacity, 0).write.parquet(packed_path)
    packed = spark.read.parquet(packed_path)
    loose = F.col("room") > capacity // 50
    tokens = packed.where(loose).agg(F.sum("length")).first()[0] or 0
    again = max(1, round(tokens / group_tokens))
    reopened = (packed.where(loose).drop("sequence_id", "offset", "room")
                .withColumn("_group", F.pmod(F.xxhash64("piece", "start", "doc_id", "ids_crc32", F.monotonically_increasing_id()), F.lit(again))))
    return packed.where(~loose).unionByName(_pack_groups(reopened, "_group", capacity, groups)).drop("room")


def packed_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with the training sequence and the place in it that each one gets."""
    return pack_pieces(spark, cut_pieces(encode_documents(docs, vocabulary)))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the whole corpus into training sequences of 4,096 tokens."""
    return packed_documents(spark, read_table(spark, folder, "documents"))
