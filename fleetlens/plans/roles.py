"""Roles that could replace the privileges granted directly to logins.

A role is a set of rights that one login has or two logins share.  Roles are chosen greedily: always the one that gives
most logins' rights not yet given by an earlier role.  A choice only changes the worth of roles that give some of the same
rights to the same logins, so one pass chooses every role that is the best for all it would give, in all databases at
once, and a database with very many grants is spread over many tasks.  Sorting by worth gives the greedy order back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import Tables

DATABASE = ["server_name", "database_name"]
RIGHT = ["schema_name", "table_name", "privilege"]


def _right_sets(grants: DataFrame, principals: DataFrame) -> DataFrame:
    """The different sets of rights in each database with the logins that have them; the rarest right comes first."""
    logins = principals.select("server_name", F.col("name").alias("grantee")).distinct()
    held = (grants.where(F.coalesce("state", F.lit("")) != "DENY").select(*DATABASE, "grantee", F.struct(*RIGHT).alias("right")).distinct()
            .join(logins, ["server_name", "grantee"]))
    holders = held.groupBy(*DATABASE, "right").agg(F.count(F.lit(1)).alias("holders"))
    rights = held.join(holders, [*DATABASE, "right"]).groupBy(*DATABASE, "grantee").agg(F.sort_array(F.collect_list(F.struct("holders", "right"))).alias("held"))
    return rights.groupBy(*DATABASE, "held").agg(F.collect_list("grantee").alias("logins")).withColumn("set_id", F.monotonically_increasing_id())


def _possible_roles(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every possible role, numbered from the one that wins ties, and the sets of rights that hold all of it."""
    by_right = sets.select("*", F.explode("held").alias("one"))
    other = by_right.select(*DATABASE, "one", F.col("held").alias("other"), F.col("set_id").alias("other_id"))
    # Two sets meet at each right they share and count at the rarest.
    shared = (by_right.join(other, [*DATABASE, "one"]).where("set_id < other_id").withColumn("given", F.array_intersect("held", "other"))
              .where("given[0] = one").select(*DATABASE, "given"))
    given = sets.select(*DATABASE, F.col("held").alias("given")).unionByName(shared).distinct().withColumn("one", F.col("given")[0])
    members = given.join(by_right, [*DATABASE, "one"]).where(F.size(F.array_except("given", "held")) == 0)
    roles = members.groupBy(*DATABASE, "given").agg(F.sort_array(F.flatten(F.collect_list("logins"))).alias("members"),
                                                    F.collect_list(F.struct("set_id", F.size("logins").alias("logins"))).alias("sets"))
    roles = roles.orderBy(F.size("given").desc(), "members").withColumn("role_id", F.monotonically_increasing_id()).checkpoint()
    return roles.drop("sets"), roles.select("role_id", F.inline("sets"), F.col("given").alias("missing"))


def role_mining(grants: DataFrame, principals: DataFrame) -> DataFrame:
    """A few roles per database that give every login exactly the rights granted to it directly.

    Denied rights and grantees that are no login of the server don't count.  ``covered`` is the number of pairs of a login and a
    right that no earlier role gives.  Of equally good roles the one with most rights is chosen, then the one whose members come first.
    """
    checkpoint_root(grants.sparkSession)
    roles, missing = _possible_roles(_right_sets(grants, principals).checkpoint())
    chosen = []
    while not missing.isEmpty():
        worth = missing.groupBy("role_id").agg(F.sum(F.col("logins") * F.size("missing")).alias("covered"), F.sum(F.size("missing")).alias("places"))
        offers = missing.join(worth, "role_id").select("set_id", F.explode("missing").alias("one"), F.struct((-F.col("covered")).alias("less"), "role_id", "places").alias("role"))
        best = offers.groupBy("set_id", "one").agg(F.min("role").alias("role")).groupBy("role").agg(F.count(F.lit(1)).alias("won"))
        found = best.where("won = role.places").select("role.role_id", (-F.col("role.less")).alias("covered")).checkpoint()
        chosen.append(found)
        taken = missing.join(found, "role_id").groupBy("set_id").agg(F.flatten(F.collect_list("missing")).alias("taken"))
        left = F.when(F.col("taken").isNull(), F.col("missing")).otherwise(F.array_except("missing", "taken"))
        missing = missing.join(taken, "set_id", "left").select("role_id", "set_id", "logins", left.alias("missing")).where(F.size("missing") > 0).checkpoint()
    none = roles.select("role_id", F.lit(0).cast("long").alias("covered")).limit(0)
    order = Window.partitionBy(*DATABASE).orderBy(F.desc("covered"), "role_id")
    return reduce(DataFrame.unionByName, chosen, none).join(roles, "role_id").select(
        *DATABASE, F.row_number().over(order).alias("role_no"), "members", F.sort_array("given.right").alias("rights"), "covered")


def role_mining_job(spark, root: str) -> DataFrame:
    """Roles to replace the direct table privileges of every database of the fleet."""
    t = Tables(spark, root)
    return role_mining(t.table_grants, t.server_principals)
