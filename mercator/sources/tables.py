"""Readers for the stored tables of the trade pipeline.

Every table is one Parquet dataset under a tables folder given by the
caller; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADE_LINES = "trade_lines"
TRADE_FILES = "trade_files"
DELIVERY_NOTES = "delivery_notes"
REPORT_LINES = "report_lines"
REPORT_REQUESTS = "report_requests"

# Schema of one delivered text line, as stored in `trade_lines` and as
# landed by the delivery stream.
TRADE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def balance_partitions(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer splits than cores.

    A large file written as one row group is read by one task; parsing it
    would then run on one core. Round-robin repartitioning costs one shuffle
    of the raw rows and is skipped whenever the scan is already wide, as it
    is for inputs of many files or row groups.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def trade_lines(spark: SparkSession, tables_dir: str, balance: bool = True) -> DataFrame:
    """One row per physical line of a delivered trade file (spread when `balance`)."""
    lines = read_table(spark, tables_dir, TRADE_LINES)
    return balance_partitions(lines) if balance else lines


def trade_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of delivered files, one row per file.

    A manifest retry registers a file twice with identical rows, so whole-row
    copies are collapsed here.
    """
    return read_table(spark, tables_dir, TRADE_FILES).dropDuplicates(["file_id"])


def delivery_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes in which senders announced how many lines a delivery holds."""
    return read_table(spark, tables_dir, DELIVERY_NOTES)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of stored tab-separated yearly maximum reports."""
    return read_table(spark, tables_dir, REPORT_LINES)


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter sets submitted for the parameterised reports."""
    return read_table(spark, tables_dir, REPORT_REQUESTS)
