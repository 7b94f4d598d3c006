"""Logins of the fleet checked against the directory that backs them.

A login named ``DOMAIN\\account`` is backed by a directory account; when the
account is deleted from the directory the login stays on the servers and can
no longer be used, or is used by whoever gets the name next.  The logins in
use come from the operational tables (sessions seen and job ownership); the
directory arrives as an export table ``(domain, account_name, deleted)``.
Both sides are grouped per key before the join, so a login seen in a third of
all sessions is one row by the time it reaches the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import bracket, sql_text
from fleetlens.operators.sequence import numbered
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import Tables



def directory_domain(login: str | Column) -> Column:
    """The domain part of ``DOMAIN\\account`` in upper case; NULL for a login without one."""
    c = F.col(login) if isinstance(login, str) else login
    return F.when(c.contains("\\"), F.upper(F.substring_index(c, "\\", 1)))


def directory_account(login: str | Column) -> Column:
    """The account part of ``DOMAIN\\account`` in lower case; NULL for a login without a domain."""
    c = F.col(login) if isinstance(login, str) else login
    return F.when(c.contains("\\"), F.lower(F.substring_index(c, "\\", -1)))


def orphaned_logins(principals: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory logins and groups of each server whose directory account is gone.

    ``reason`` is ``deleted`` if the export marks the account so, ``recreated`` if it has a live account of
    that name with another ``sid``, which the login does not let in, and else ``missing``.
    """
    accounts = directory.groupBy("sid").agg(F.bool_and("is_deleted").alias("_deleted"))
    names = (directory.where(~F.col("is_deleted"))
             .select(F.upper("domain").alias("_domain"), F.lower("account_name").alias("_account")).distinct().withColumn("_again", F.lit(True)))
    backed = principals.where(F.col("type").isin("U", "G")).dropDuplicates(["server_name", "name"]).withColumns(
        {"_domain": directory_domain("name"), "_account": directory_account("name")})
    gone = backed.join(accounts, "sid", "left").where(F.coalesce("_deleted", F.lit(True))).join(names, ["_domain", "_account"], "left")
    return gone.select("server_name", F.col("name").alias("login_name"), "sid", "type", "is_disabled",
                       F.when(F.col("_again"), "recreated").when(F.col("_deleted"), "deleted").otherwise("missing").alias("reason"))


def role_paths(members: DataFrame) -> DataFrame:
    """Every role that a member belongs to, directly or through other roles, in each database.

    Each round joins the paths found so far with themselves, so their length doubles; roles in a ring
    belong to each other and end the search like any others.
    """
    keys = ["server_name", "database_name"]
    checkpoint_root(members.sparkSession)
    paths = members.select(*keys, "member_name", "role_name").distinct().checkpoint()
    known = -1
    while (count := paths.count()) != known:
        known = count
        onward = paths.select(*keys, F.col("member_name").alias("role_name"), F.col("role_name").alias("_next"))
        longer = paths.join(onward, [*keys, "role_name"]).select(*keys, "member_name", F.col("_next").alias("role_name"))
        paths = paths.unionByName(longer).distinct().checkpoint()
    return paths


def access_audit(grants: DataFrame, members: DataFrame, principals: DataFrame) -> DataFrame:
    """Who holds which privilege on which table: one row per login, table and privilege.

    ``direct`` tells whether a grant names the login, ``through`` lists the roles that pass one on.
    ``state`` is ``DENY`` if any of them denies the privilege, else the strongest grant.
    """
    keys = ["server_name", "database_name"]
    logins = principals.select("server_name", F.col("name").alias("login_name"), "is_disabled").dropDuplicates(["server_name", "login_name"])
    given = grants.select(*keys, "schema_name", "table_name", "privilege", "grantee", "state").distinct()
    by_role = given.join(role_paths(members).withColumnRenamed("role_name", "grantee"), [*keys, "grantee"]).select(
        *given.columns, F.col("member_name").alias("login_name"), F.col("grantee").alias("_role"))
    direct = given.select("*", F.col("grantee").alias("login_name"), F.lit(None).cast("string").alias("_role"))
    held = direct.unionByName(by_role).join(logins, ["server_name", "login_name"])
    return held.groupBy(*keys, "schema_name", "table_name", "login_name", "privilege").agg(
        F.when(F.bool_or(F.col("state") == "DENY"), "DENY").otherwise(F.max("state")).alias("state"),
        F.bool_or(F.col("_role").isNull()).alias("direct"), F.sort_array(F.collect_set("_role")).alias("through"),
        F.bool_or("is_disabled").alias("is_disabled"))


def login_offboarding(principals: DataFrame, directory: DataFrame, jobs: DataFrame, members: DataFrame, grants: DataFrame,
                      new_owner: str = "sa") -> DataFrame:
    """The statements that retire each login that is disabled or gone from the directory, in the order to run them.

    Its jobs go to ``new_owner``, who is never retired; then it leaves its roles, loses its privileges, and
    its database users and the login are dropped.  Statements are data; nothing runs them.
    """
    key = ["server_name", "login_name"]
    live = directory.where(~F.col("is_deleted")).select("sid", F.lit(True).alias("_live")).distinct()
    gone = F.col("type").isin("U", "G") & F.col("_live").isNull()
    retired = (principals.where(F.col("name") != new_owner).join(live, "sid", "left").where(F.col("is_disabled") | gone)
               .select("server_name", F.col("name").alias("login_name")).distinct())
    owners = jobs.select("server_name", F.col("owner_login").alias("login_name")).distinct()
    roles = members.select("server_name", F.col("member_name").alias("login_name"), "database_name", "role_name").distinct().join(retired, key)
    held = (grants.select("server_name", F.col("grantee").alias("login_name"), "database_name", "schema_name", "table_name", "privilege").distinct()
            .join(retired, key))
    users = roles.select(*key, "database_name").unionByName(held.select(*key, "database_name")).distinct()
    login, none = bracket("login_name"), F.lit(None).cast("string")

    def steps(rows: DataFrame, order: int, kind: str, database: Column, names: list[str], *statement: Column | str) -> DataFrame:
        parts = [F.lit(p) if isinstance(p, str) else p for p in statement]
        return rows.select(*key, F.lit(order).alias("_order"), F.lit(kind).alias("step_type"), database.alias("database_name"),
                           F.array(*[F.col(n) for n in names]).cast("array<string>").alias("_names"), F.concat(*parts).alias("statement"))

    database = F.col("database_name")
    script = (steps(owners.join(retired, key), 1, "JOBS", none, [], "EXEC msdb.dbo.sp_manage_jobs_by_login @action = N'REASSIGN', @current_owner_login_name = N'",
                    sql_text("login_name"), "', @new_owner_login_name = N'", sql_text(F.lit(new_owner)), "';")
              .unionByName(steps(roles, 2, "MEMBER", database, ["role_name"], "ALTER ROLE ", bracket("role_name"), " DROP MEMBER ", login, ";"))
              .unionByName(steps(held, 3, "REVOKE", database, ["schema_name", "table_name", "privilege"], "REVOKE ", F.col("privilege"), " ON ",
                                 bracket("schema_name"), ".", bracket("table_name"), " FROM ", login, " CASCADE;"))
              .unionByName(steps(users, 4, "USER", database, [], "DROP USER ", login, ";"))
              .unionByName(steps(retired, 5, "LOGIN", none, [], "DROP LOGIN ", login, ";")))
    # The first letters of the database keep the order and split a login with very many grants.
    letters = F.coalesce(F.ascii("database_name").cast("long") * (1 << 21) + F.ascii(F.substring("database_name", 2, 1)), F.lit(0))
    bucket = F.col("_order").cast("long") * (1 << 42) + letters
    return numbered(script, key, ["_order", "database_name", "_names"], bucket, "step_no").select(*key, "step_no", "step_type", "database_name", "statement")


def orphaned_principals_job(spark, root: str) -> DataFrame:
    """Orphaned directory logins of all servers."""
    t = Tables(spark, root)
    return orphaned_logins(t.server_principals, t.directory_export)


def access_audit_job(spark, root: str) -> DataFrame:
    """The privileges of every login on every table of the fleet."""
    t = Tables(spark, root)
    return access_audit(t.table_grants, t.role_members, t.server_principals)


def login_offboarding_job(spark, root: str) -> DataFrame:
    """The offboarding script of every login to retire on any server."""
    t = Tables(spark, root)
    return login_offboarding(t.server_principals, t.directory_export, t.jobs, t.role_members, t.table_grants)
