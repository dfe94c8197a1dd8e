"""Positional scan of semicolon-delimited trade records.

A record is split at every ';' (quotes do not protect a separator), trailing
empty fields are dropped, and the first ten fields are projected by position
as strings. Typing and admission are left to the jobs, because the reports
disagree about which lines are valid.

The split is computed once per line. The fields come out of an `inline`
generator over that one split, so the admission filters of a job stay above
the parse: Catalyst does not push them below a generator, where it would
repeat the split inside every predicate term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.text import (
    FIELD_NAMES,
    field_at,
    field_count,
    is_header,
    parse_number,
    parse_year,
    split_fields,
)


def parse_trade_lines(lines: DataFrame, line_col: str = "line", typed: bool = True) -> DataFrame:
    """Add header flags, `n_fields` and the ten positional text fields to a frame of lines.

    `header_anywhere` / `header_prefix` tell whether the header token occurs
    in the line or starts it; filters on them reach the file scan. With
    `typed`, also `trade_value` (field 5 as a double, NULL unless it is a
    number in JVM syntax) and `year_int` (field 1 as an int, NULL unless a
    sign plus ASCII digits in range), each parsed once per line. Other
    columns are kept. Absent fields are ''. Nothing is dropped.
    """
    parts = "__fields"
    fields = [field_count(parts).alias("n_fields")]
    fields += [field_at(parts, i).alias(name) for i, name in enumerate(FIELD_NAMES)]
    if typed:
        fields += [
            parse_number(field_at(parts, 5)).alias("trade_value"),
            parse_year(field_at(parts, 1)).alias("year_int"),
        ]
    split = lines.withColumn(parts, split_fields(line_col))
    return split.select(
        *lines.columns,
        is_header(line_col, "contains").alias("header_anywhere"),
        is_header(line_col, "starts").alias("header_prefix"),
        F.inline(F.array(F.struct(*fields))),
    )


def scan_trade_text(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read delivered text files of trade records into parsed rows.

    `spark.read.csv` would honour quotes and pad or cut rows, losing the field
    count, so the files are read as plain text. The source file of each line
    comes from the scan's file metadata.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    return parse_trade_lines(raw, typed=typed)
