"""Proposed roles against a plain greedy choice."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlens.plans.roles import role_mining, role_mining_job
from fleetlens.sources.tables import SERVER_PRINCIPALS, TABLE_GRANTS


def plain_roles(grants: list[dict], principals: list[dict]) -> set[tuple]:
    logins = {(p["server_name"], p["name"]) for p in principals}
    databases = defaultdict(lambda: defaultdict(set))
    for g in grants:
        if g["state"] != "DENY" and (g["server_name"], g["grantee"]) in logins:
            databases[g["server_name"], g["database_name"]][g["grantee"]].add((g["schema_name"], g["table_name"], g["privilege"]))
    out = set()
    for database, rights in databases.items():
        sets = {frozenset(r) for r in rights.values()}
        possible = {a & b for a in sets for b in sets} - {frozenset()}
        members = {role: sorted(name for name, r in rights.items() if role <= r) for role in possible}
        missing = {name: set(r) for name, r in rights.items()}
        number = 0
        while any(missing.values()):
            worth = {role: sum(len(role & missing[name]) for name in members[role]) for role in possible}
            role = min(possible, key=lambda role: (-worth[role], -len(role), members[role]))
            number += 1
            out.add((*database, number, tuple(members[role]), tuple(sorted(role)), worth[role]))
            for name in members[role]:
                missing[name] -= role
    return out


def found_roles(df) -> list[tuple]:
    return [(r.server_name, r.database_name, r.role_no, tuple(r.members), tuple(tuple(x) for x in r.rights), r.covered) for r in df.collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_roles_equal_a_plain_greedy_choice(spark, seed):
    # Made-up logins and grants for the test, with repeats, denials and grantees that are no login.
    rng = random.Random(seed)
    principals = [("s1", f"login{i}", str(i), "S", False) for i in range(14)] * 2
    grants = [("s1", rng.choice(["a", "b"]), "dbo", f"t{rng.randrange(5)}", f"login{rng.randrange(16)}", "sa",
               rng.choice(["SELECT", "UPDATE"]), rng.choice(["GRANT", "GRANT", "GRANT_WITH_GRANT_OPTION", "DENY"])) for _ in range(150)]
    got = found_roles(role_mining(spark.createDataFrame(grants, TABLE_GRANTS), spark.createDataFrame(principals, SERVER_PRINCIPALS)))
    want = plain_roles([dict(zip(TABLE_GRANTS.names, g)) for g in grants], [dict(zip(SERVER_PRINCIPALS.names, p)) for p in principals])
    assert len(got) == len(want) and set(got) == want


def test_roles_of_stored_tables(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = found_roles(role_mining_job(spark, root))
    want = plain_roles(*(pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in ("table_grants", "server_principals")))
    assert len(got) == len(want) and set(got) == want


def test_no_grants_need_no_roles(spark):
    assert role_mining(spark.createDataFrame([], TABLE_GRANTS), spark.createDataFrame([], SERVER_PRINCIPALS)).count() == 0
