"""Ingest delivered lines once into a typed columnar table, then report from it.

Parsing the delivered text is the one step every job repeats. For repeated
reporting the parsed lines are stored once as Parquet: header flags, field
count, the ten fields, the typed value and year, and the file's arrival
time. A report over the stored table reads only the columns it uses (a
count per year reads `header_anywhere`, `n_fields` and `year`, not the line
text) and runs the same plans as over freshly parsed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.text import FIELD_NAMES

STORED_COLUMNS = [
    "line_id",
    "file_id",
    "line_no",
    "arrived_at",
    "line",
    "header_anywhere",
    "header_prefix",
    "n_fields",
    *FIELD_NAMES,
    "trade_value",
    "year_int",
]


def store_trades(trades: DataFrame, files: DataFrame, output: str) -> None:
    """Write typed parsed lines (from `parse_trade_lines`) with their file's arrival time.

    Fails if `output` exists.
    """
    stored = trades.join(files.select("file_id", "arrived_at"), "file_id", "left").select(*STORED_COLUMNS)
    stored.write.mode("errorifexists").parquet(output)


def stored_trades(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored typed table; it has every column the report plans use."""
    return spark.read.parquet(path).select(*[F.col(c) for c in STORED_COLUMNS])
