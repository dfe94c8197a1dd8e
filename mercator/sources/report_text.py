"""Scans of stored tab-separated yearly maximum reports ('year<TAB>max')."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.text import parse_number


def parse_report_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type stored 'year<TAB>max' lines, dropping lines that cannot be read.

    The line is split at every tab and trailing empty fields are dropped. A
    line is kept when it has at least two fields and the second is a number;
    extra fields are ignored and the year keeps its padding.
    """
    stripped = F.rtrim(F.col(line_col), F.lit("\t"))
    parts = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, "\t", -1)
    )
    typed = lines.withColumn("__parts", parts).select(
        *[c for c in lines.columns if c != line_col],
        F.get(F.col("__parts"), F.lit(0)).alias("year"),
        parse_number(F.get(F.col("__parts"), F.lit(1))).alias("max_value"),
        F.size("__parts").alias("__n"),
    )
    return typed.filter((F.col("__n") >= 2) & F.col("max_value").isNotNull()).drop("__n")


def scan_report_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored yearly maximum report folder into (year, max_value)."""
    raw = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_report_lines(raw)
