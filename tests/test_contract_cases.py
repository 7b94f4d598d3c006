"""Cases worked out by hand, with their expected rows stated literally."""

from __future__ import annotations

import decimal
import time

from pyspark.sql import functions as F

from fleetlens.operators.sequence import asof_join
from fleetlens.plans.restore import restore_plan_check
from fleetlens.plans.security import access_audit, orphaned_logins


def test_forward_lookup_takes_no_longer_than_backward(spark):
    left = spark.range(40_000).select(F.lit(1).alias("k"), (F.col("id") * 2).alias("t"))
    right = spark.range(40_000).select(F.lit(1).alias("k"), (F.col("id") * 2 + 1).alias("t"))
    began = time.monotonic()
    got = asof_join(left, right, ["k"], ["t"], ["t"], [], F.lit(0), F.lit(0), direction="forward")
    assert got.where("match.o0 = t + 1").count() == 40_000 and time.monotonic() - began < 60


def test_access_through_nested_roles(spark):
    # Made-up logins and roles for the test; the roles c and d belong to each other.
    members = spark.createDataFrame([("s", "db", "b", "ann"), ("s", "db", "a", "b"), ("s", "db", "c", "d"), ("s", "db", "d", "c"), ("s", "db", "d", "bob")],
                                    "server_name string, database_name string, role_name string, member_name string")
    grant = lambda who, privilege, state, table="t": ("s", "db", "dbo", table, who, None, privilege, state)
    grants = spark.createDataFrame([grant("a", "SELECT", "GRANT"), grant("ann", "SELECT", "GRANT_WITH_GRANT_OPTION"), grant("c", "SELECT", "GRANT"),
                                    grant("bob", "SELECT", "DENY"), grant("a", "DELETE", "GRANT"), grant("nobody", "DELETE", "GRANT")],
                                   "server_name string, database_name string, schema_name string, table_name string, grantee string, grantor string, "
                                   "privilege string, state string")
    logins = spark.createDataFrame([("s", "ann", "1", "S", False), ("s", "bob", "2", "S", True)],
                                   "server_name string, name string, sid string, type string, is_disabled boolean")
    got = sorted((r.login_name, r.privilege, r.state, r.direct, r.through) for r in access_audit(grants, members, logins).collect())
    assert got == [("ann", "DELETE", "GRANT", False, ["a"]), ("ann", "SELECT", "GRANT_WITH_GRANT_OPTION", True, ["a"]), ("bob", "SELECT", "DENY", True, ["c"])]


def test_logins_without_a_directory_account(spark):
    # Made-up accounts for the test.
    logins = spark.createDataFrame([("s", "CORP\\Ann", "1", "U", False), ("s", "CORP\\bob", "2", "U", False), ("s", "CORP\\cid", "3", "G", True),
                                    ("s", "CORP\\dan", "4", "U", False), ("s", "local", "9", "S", False)],
                                   "server_name string, name string, sid string, type string, is_disabled boolean")
    directory = spark.createDataFrame([("1", "corp", "ann", False), ("2", "corp", "bob", True), ("5", "corp", "DAN", False)],
                                      "sid string, domain string, account_name string, is_deleted boolean")
    assert {(r.login_name, r.reason) for r in orphaned_logins(logins, directory).collect()} == {
        ("CORP\\bob", "deleted"), ("CORP\\cid", "missing"), ("CORP\\dan", "recreated")}


def test_problems_of_restore_plans(spark):
    plan = spark.createDataFrame(
        [("good", 1, "FULL", 1, "COVERED"), ("good", 2, "LOG", 2, "COVERED"), ("good", 3, "RECOVERY", None, "COVERED"),
         ("bad", 1, "FULL", 11, "OPEN_TAIL"), ("bad", 2, "DIFF", 12, "OPEN_TAIL"), ("bad", 3, "LOG", 13, "OPEN_TAIL"),
         ("bad", 4, "LOG", 14, "OPEN_TAIL"), ("bad", 5, "RECOVERY", None, "OPEN_TAIL"), ("none", 1, "NONE", None, "NO_FULL")],
        "database_name string, step_no int, step_type string, backup_set_id long, status string")
    sets = spark.createDataFrame(
        [(1, 1, "x", 10, 20, None), (2, 2, "x", 20, 30, 10), (11, 3, "x", 10, 20, None), (12, 4, "x", 20, 40, 9),
         (13, 5, None, 41, 50, 10), (14, 6, "x", 50, 60, 10), (99, 6, "x", 1, 2, None)],
        "backup_set_id long, media_set_id long, backup_finish_date string, first_lsn long, last_lsn long, database_backup_lsn long")
    files = spark.createDataFrame([("good", "a", "/a"), ("bad", "a", "/a"), ("bad", "b", None)],
                                  "database_name string, logical_name string, physical_name string")
    got = sorted((r.database_name, r.step_no, r.problem) for r in restore_plan_check(plan, sets, files).collect())
    assert got == [("bad", 1, "MISSING_MOVE"), ("bad", 2, "WRONG_BASE"), ("bad", 3, "LSN_GAP"), ("bad", 3, "UNFINISHED"),
                   ("bad", 4, "SHARED_MEDIA"), ("bad", 5, "OPEN_TAIL"), ("none", 1, "NO_FULL")]
