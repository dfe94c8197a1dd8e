"""Results that are written as tables and used from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercator.session import scratch_dir


def computed_once(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """`df`, computed now and read back, so that what follows doesn't scan its input again.

    The rows have no order. A lost executor costs only its own tasks. A filter on the
    columns `by`, which should have few values, reads only the rows it keeps.
    """
    return written(df, scratch_dir(df.sparkSession, name), by)


def written(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """`df`, written as a table to `path`, which must not exist, and read back."""
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
