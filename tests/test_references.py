"""Column references against plain comparisons of value sets."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlens.plans.references import column_references, column_references_job
from fleetlens.sources.tables import SCHEMAS


def plain_references(tables: dict[str, pa.Table]) -> set[tuple]:
    columns = {}
    for table, data in tables.items():
        rows = list({repr(r): r for r in data.to_pylist()}.values())
        for field in data.schema:
            is_text = pa.types.is_string(field.type) or pa.types.is_large_string(field.type)
            if is_text or pa.types.is_integer(field.type):
                values = [r[field.name] for r in rows if r[field.name] is not None]
                columns[table, field.name] = (is_text, set(values), len(set(values)) == len(values))
    return {(*child, *parent, len(a), len(b), unique) for child, (kind, a, _) in columns.items() for parent, (other, b, unique) in columns.items()
            if child != parent and kind == other and a and a <= b}


def test_fleet_tables(spark, data_root):
    for folder in ("odd", "sf0.001"):
        root = os.path.join(data_root, folder)
        got = [tuple(r) for r in column_references_job(spark, root).collect()]
        want = plain_references({name: pq.read_table(f"{root}/{name}.parquet") for name in SCHEMAS})
        assert len(got) == len(set(got)) and set(got) == want


def test_made_up_columns(spark):
    long = "x" * 100
    rows = {"one": ([(1, "a", None, 1.5), (2, long, None, 1.5), (2, long, None, 1.5)], "id int, t string, none string, d double"),
            "two": ([(1, "a ", 2), (2, long, 1), (3, "a", 1), (None, long, None)], "`a.b` long, u string, v smallint"),
            "empty": ([], "id int")}
    got = {tuple(r) for r in column_references({name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()}).collect()}
    assert got == {("one", "id", "two", "a.b", 2, 3, True), ("one", "id", "two", "v", 2, 2, False), ("two", "v", "one", "id", 2, 2, True),
                   ("two", "v", "two", "a.b", 2, 3, True), ("one", "t", "two", "u", 2, 3, False)}
