"""A Python function over each group's rows in order, for rules that carry a state from row to row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000


def each_group(df: DataFrame, order: Sequence[str | Column], run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``run`` makes of the rows of each group, given as tuples in order.

    The first column of ``df`` is the group's key.  Rows arrive one by one from a sort that can spill, so a group
    needs no more memory than ``run`` keeps; all rows of a group pass through one task.
    """
    key = df.columns[0]
    target = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made = (out for _, group in groupby(rows, key=lambda row: row[0]) for out in run(group))
        while part := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), target)], schema=target)

    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(apply, schema)
