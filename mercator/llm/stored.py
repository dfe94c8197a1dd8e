"""Intermediate tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercator.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once to the shared folder and read back.

    Later steps start from the files, so a lost executor costs only its own
    tasks and nothing before them runs twice.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
