"""Running a function over the Arrow batches of a DataFrame's partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Rows handed to a Python worker at once; whole texts make rows large.
BATCH_ROWS = 1000


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or one like it that no column of `df` has."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with a column added last, in place of any of that name."""
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], added: dict[str, T.DataType], keep: bool = True
) -> DataFrame:
    """Apply `function` to every batch; it returns the input's columns (if `keep`) and then `added`."""
    fields = [f for f in df.schema.fields if f.name not in added] if keep else []
    schema = T.StructType(fields + [T.StructField(n, t) for n, t in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                yield function(batch.slice(start, BATCH_ROWS))

    return df.mapInArrow(run, schema)
