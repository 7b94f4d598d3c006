"""Repairs the structure of chat conversations with the cheapest edits.

A sound conversation has an optional system message and then one or more pairs of a user's message and an
assistant's.  Blank and repeated messages have to go; others may stay, get another role or go, and empty
messages may be put in.  Every edit has a cost, and so has a message that stays although it breaks off.

The costs from each message to the end, one for each role that may stand before it, are computed backwards.
Only about the square root of them is stored, at checkpoints.  On the way forwards the costs of one block after the
other are computed again, and of all edits that keep to the least cost the first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
import marshal
import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The initial of the last message so far, "" before the first, and the initials that may follow it.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
HELD_BYTES = 32 << 20
_BLANKS = " \t\n\v\f\r"
_NEVER = math.inf


class Costs(NamedTuple):
    """What each edit costs; ``truncated`` is added for a message that breaks off and is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """One step of a repair: the message before it (null for an insertion) and after it (null for a deletion)."""

    turn: int | None
    old_role: str | None
    fault: str | None
    edit: str
    cost: int
    role: str | None
    text: str | None


def fault_of(role: str, text: str, seen: set[bytes]) -> str:
    """The first fault of a message: blank, duplicate (of one in ``seen``, to which it is added), truncated or none."""
    solid = text.rstrip(_BLANKS)
    if not solid:
        return "blank"
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    if digest in seen:
        return "duplicate"
    seen.add(digest)
    return "" if solid[-1] in ".!?" else "truncated"


class Repair:
    """The edit costs as transitions between the initials in :data:`FOLLOWING`."""

    def __init__(self, costs: Costs = Costs()):
        self.costs = costs
        #: The role that another or a new message gets after each initial.
        self.fitting = {last: "a" if last == "u" else "u" for last in FOLLOWING}
        self.end = self._with_insertions({last: 0 if last in COMPLETE else _NEVER for last in FOLLOWING})
        self.moves: dict[tuple[str, str], dict[str, list[tuple[str, str, int]]]] = {}

    def _with_insertions(self, after: dict[str, float]) -> dict[str, float]:
        for _ in FOLLOWING:
            after = {last: min(cost, self.costs.insert + after[self.fitting[last]]) for last, cost in after.items()}
        return after

    def choices(self, initial: str, fault: str) -> dict[str, list[tuple[str, str, int]]]:
        """For each last initial the edits of a message in ASCII order: letter, new last initial and cost."""
        if (initial, fault) not in self.moves:
            table = {}
            for last, allowed in FOLLOWING.items():
                moves = [("D", last, self.costs.delete)]
                if fault not in ("blank", "duplicate"):
                    more = self.costs.truncated if fault else 0
                    if initial and initial in allowed:
                        moves.append(("K", initial, more))
                    moves.append(("R", self.fitting[last], self.costs.rerole + more))
                table[last] = moves
            self.moves[initial, fault] = table
        return self.moves[initial, fault]

    def before(self, message: tuple[str, str], after: dict[str, float]) -> dict[str, float]:
        """The costs to the end from before a message, given those from after it."""
        return self._with_insertions({last: min(cost + after[new] for _, new, cost in moves) for last, moves in self.choices(*message).items()})

    def edits(self, messages: bytes, kinds: list[tuple[str, str]]) -> Iterator[tuple[str, str, int]]:
        """Letter, new last initial and cost of the cheapest edits, the least in ASCII order; ``messages`` are indices of ``kinds``."""
        size = math.isqrt(len(messages)) + 1
        checkpoints, after = [self.end], self.end
        for i in range(len(messages) - 1, -1, -1):
            after = self.before(kinds[messages[i]], after)
            if i % size == 0:
                checkpoints.append(after)
        checkpoints.pop()
        last = ""
        for start in range(0, len(messages), size):
            block = messages[start:start + size]
            vectors = [checkpoints.pop()]
            for code in reversed(block):
                vectors.append(self.before(kinds[code], vectors[-1]))
            for code in block:
                here, after = vectors.pop(), vectors[-1]
                while True:
                    tight = [m for m in self.choices(*kinds[code])[last] if m[2] + after[m[1]] == here[last]]
                    new = self.fitting[last]
                    # "I" stands between "D" and the other letters.
                    if (not tight or tight[0][0] != "D") and self.costs.insert + here[new] == here[last]:
                        yield "I", new, self.costs.insert
                        last = new
                        continue
                    yield tight[0]
                    last = tight[0][1]
                    break
        while self.end[last]:
            last = self.fitting[last]
            yield "I", last, self.costs.insert


class _Held:
    """Messages of one conversation in order; those beyond ``HELD_BYTES`` wait in a temporary file of the task."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.size, self.file = 0, None

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        self.size += len(row[2]) + 100
        if self.size > HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            marshal.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def __iter__(self) -> Iterator[tuple]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from marshal.load(self.file)
            self.file.close()
        yield from self.rows


def repair(messages: Iterable[tuple[int | None, str | None, str | None]], costs: Costs = Costs()) -> Iterator[Edit]:
    """The edits of one conversation, given turn, role and text of its messages in order.

    A null text is blank, and a null or empty role fits nowhere.
    """
    rules, held, seen = Repair(costs), _Held(), set()
    codes, kinds = bytearray(), {}
    for turn, role, text in messages:
        fault = fault_of(role or "", text or "", seen)
        # Only the letters in FOLLOWING differ from one another.
        initial = (role or "")[:1]
        kind = (initial if initial in FOLLOWING else "", fault)
        codes.append(kinds.setdefault(kind, len(kinds)))
        held.add((turn, role, text or "", fault))
    rows = iter(held)
    for letter, last, cost in rules.edits(bytes(codes), list(kinds)):
        if letter == "I":
            yield Edit(None, None, None, letter, cost, ROLES[last], "")
            continue
        turn, role, text, fault = next(rows)
        gone = letter == "D"
        yield Edit(turn, role, fault, letter, cost, None if gone else ROLES[last] if letter == "R" else role, None if gone else text)


def _each_conversation(conversations: DataFrame, run: Callable[[object, Iterator[Edit]], Iterator[tuple]], schema: str, costs: Costs) -> DataFrame:
    """The rows that ``run`` makes of each conversation's id and edits.

    Rows of a conversation are ordered by turn, nulls first; equal turns by role and text.  They pass through one
    task, which keeps a byte and a digest for each and the texts up to a fixed size in memory.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {schema}"

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, group in groupby(messages(batches), lambda row: row[0]):
            for row in run(conv_id, repair((m[1:] for m in group), costs)):
                rows.append((conv_id, *row))
                size += 100 + sum(len(v) for v in row if isinstance(v, str))
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ordered = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    fields = [re.split(" ", f.strip(), maxsplit=1) for f in schema.split(",")]
    arrow = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, types = [f[0] for f in fields], [arrow[f[1]] for f in fields]
    return ordered.mapInArrow(apply, schema)


def repaired_messages(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Every edit of every conversation: ``position`` from 0, ``turn``, ``old_role``, ``fault``, ``edit``, ``cost``, ``role`` and ``text``.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert); deleted messages have a null role and text.  The
    rest in order of position is the repaired conversation.  Takes ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are left out.  Rows with a null id form one conversation.
    """
    def run(conv_id: object, edits: Iterator[Edit]) -> Iterator[tuple]:
        for position, edit in enumerate(edits):
            yield position, *edit

    return _each_conversation(conversations, run, "position long, turn long, old_role string, fault string, edit string, cost long, role string, text string", costs)


def repair_reports(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation with what was wrong and a digest of the repaired messages.

    ``gaps`` counts turns missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` messages by
    their first fault, ``illegal`` neighbours whose roles may not follow each other.  ``cost`` and ``audit`` are the sum and the letters of
    the edits of :func:`repaired_messages`, ``repaired_sha256`` is the digest of ``role:text`` lines.
    """
    def run(conv_id: object, edits: Iterator[Edit]) -> Iterator[tuple]:
        faults, letters, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, [], hashlib.sha256()
        low = high = before = at = None
        turns = illegal = cost = lines = 0
        for e in edits:
            letters.append(e.edit)
            cost += e.cost
            if e.edit != "I":
                if e.fault:
                    faults[e.fault] += 1
                if e.turn is not None and e.turn != at:
                    low, high, at, turns = e.turn if low is None else low, e.turn, e.turn, turns + 1
                initial = (e.old_role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
            if e.role is not None or e.edit == "K":
                digest.update(f"{chr(10) if lines else ''}{e.role}:{e.text}".encode())
                lines += 1
        gaps = high - low + 1 - turns if turns else 0
        yield gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()

    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _each_conversation(conversations, run, ", ".join(f"{c} long" for c in columns) + ", audit string, repaired_sha256 string", costs)
