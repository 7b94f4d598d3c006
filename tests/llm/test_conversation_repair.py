"""The cheapest repair against a search over all edit sequences.  All messages are made up for the test."""

import hashlib
import random
import re

import pytest

from fleetlens.llm import conversation_repair
from fleetlens.llm.conversation_repair import Costs, repair, repair_reports, repaired_messages


def plain_repair(rows, costs):
    """Cost and letters of the best of all edit sequences with at most two insertions before each message."""
    faults, seen = [], set()
    for role, text in rows:
        solid = text.strip(" \t\n\v\f\r")
        faults.append("gone" if not solid or (role, text) in seen else "" if solid[-1] in ".!?" else "cut")
        seen.add((role, text))
    best = (costs.delete * len(rows), "D" * len(rows))

    def search(i, roles, cost, letters, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if inserted < 2:
            for role in "ua":
                search(i, roles + role, cost + costs.insert, letters + "I", inserted + 1)
        if i < len(rows):
            search(i + 1, roles, cost + costs.delete, letters + "D", 0)
            if faults[i] != "gone":
                more = costs.truncated if faults[i] else 0
                search(i + 1, roles + (rows[i][0][:1] or "?"), cost + more, letters + "K", 0)
                for role in "ua":
                    search(i + 1, roles + role, cost + costs.rerole + more, letters + "R", 0)

    search(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(3, 4, 1, 1), Costs(2, 9, 2, 0), Costs(1, 1, 1, 1)])
def test_cheapest_edits(costs):
    rng = random.Random(5)
    for _ in range(100):
        rows = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No", "Well!", "Why?", " ", "So. "]))
                for _ in range(rng.randint(0, 4))]
        edits = list(repair([(i, *row) for i, row in enumerate(rows)], costs))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == plain_repair(rows, costs)
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[:1] for e in edits if e.role))


def test_long_conversation_waits_on_disk(monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", 1000)
    rows = [(i, "user" if i % 2 == 0 else "assistant", f"Message {i}.") for i in range(5001)]
    edits = list(repair(rows))
    assert "".join(e.edit for e in edits) == "K" * 5000 + "D"
    assert [e.text for e in edits] == [t for _, _, t in rows[:-1]] + [None]


def test_reports(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
            (2, None, None, None), (3, 7, "assistant", "Alone."), (3, None, "user", "First!"), (None, 1, "user", "x"), (4, 5, "user", "A?"), (4, 6, "user", "B.")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(table).collect()}
    assert got == {1: (2, 0, 1, 0, 1, 2, "KKKD", sha("system:Be brief.\nuser:Hello?\nassistant:Hi.")),
                   2: (0, 1, 0, 0, 0, 2, "D", sha("")),
                   3: (0, 0, 0, 0, 0, 0, "KK", sha("user:First!\nassistant:Alone.")),
                   4: (0, 0, 0, 0, 1, 1, "KR", sha("user:A?\nassistant:B.")),
                   None: (0, 0, 0, 1, 0, 2, "D", sha(""))}
    kept = repaired_messages(table).where("conv_id = 4").orderBy("position").collect()
    assert [(r.role, r.text, r.edit, r.old_role) for r in kept] == [("user", "A?", "K", "user"), ("assistant", "B.", "R", "user")]
    assert repair_reports(table.limit(0)).collect() == []
