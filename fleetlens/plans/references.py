"""Finds undeclared foreign keys: columns whose every value occurs in another column.

Instead of comparing columns pair by pair, every value is looked at once, with the set of columns that hold it.  There
are few different sets, and how many values have each set tells for every pair of columns how many values they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from fleetlens.sources.tables import SCHEMAS, Tables

#: Texts with more bytes than this are compared by their SHA-256.
LONG_TEXT = 64


def _value(column: str, is_text: bool) -> Column:
    text = F.col(f"`{column}`").cast("string")
    return F.when(F.octet_length(text) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text) if is_text else text


def column_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns, both integers or both text, where the parent holds every value of the child.

    Null values are left out, and so are columns without others.  ``parent_unique`` tells whether no value of
    the parent stands in two different rows of its table.
    """
    names: list[tuple[str, str]] = []
    held = None
    for table, df in tables.items():
        cells = []
        for field in df.schema:
            is_text = isinstance(field.dataType, StringType)
            if is_text or isinstance(field.dataType, IntegralType):
                cells.append(F.struct(F.lit(len(names)).alias("column"), F.lit(is_text).alias("is_text"), _value(field.name, is_text).alias("value")))
                names.append((table, field.name))
        if cells:
            # Equal rows have equal hashes; as JSON, a null is not mistaken for a value of the next column.
            row = F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
            found = df.select(row.alias("row"), F.explode(F.array(*cells)).alias("cell")).select("cell.*", "row").where("value is not null")
            held = found if held is None else held.unionByName(found)
    if held is None:
        raise ValueError("no table has a column of integers or text")

    once = held.groupBy("is_text", "value", "column").agg((F.min("row") != F.max("row")).alias("again"))
    sets = once.groupBy("is_text", "value").agg(F.sort_array(F.collect_list(F.struct("column", "again"))).alias("columns"))
    groups = sets.groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    shared = (groups.select("n", "columns", F.explode("columns.column").alias("child")).select("n", "child", F.explode("columns").alias("parent"))
              .groupBy("child", F.col("parent.column").alias("parent")).agg(F.sum("n").alias("both"), F.max("parent.again").alias("again")))
    # A column shares all of its values with itself.
    per = lambda side: Window.partitionBy(side)
    sized = shared.select("child", "parent", "both", F.max("both").over(per("child")).alias("child_values"), F.max("both").over(per("parent")).alias("parent_values"),
                          (~F.max("again").over(per("parent"))).alias("parent_unique"))
    known = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in names])
    name = lambda side, part: F.get(known, F.col(side))[part].alias(f"{side}_{part}")
    return sized.where("both = child_values and child != parent").select(
        name("child", "table"), name("child", "column"), name("parent", "table"), name("parent", "column"), "child_values", "parent_values", "parent_unique")


def column_references_job(spark, root: str) -> DataFrame:
    """The columns of the fleet's tables that may refer to one another."""
    t = Tables(spark, root)
    return column_references({name: getattr(t, name) for name in SCHEMAS})
