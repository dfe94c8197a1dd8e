"""Ordered prefix aggregates computed in parallel.

A running aggregate over a total order is the one shape that a plain
`Window.orderBy` would evaluate in a single task. Here the rows are range
partitioned instead: each partition computes its local running value, the
per-partition totals (one row per partition) give each partition what came
before it, and the two are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.session import work_dir


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add `out_col` = max of `value_col` over rows with a strictly smaller `order_col`.

    `order_col` must be unique (aggregate ties first). NULL when no earlier row.
    """
    work_dir(df.sparkSession)
    ordered = df.repartitionByRange(order_col).sortWithinPartitions(order_col).checkpoint(eager=True)
    tagged = ordered.withColumn("__pid", F.spark_partition_id())
    # One row per partition: the largest value of all earlier partitions.
    carry = (
        tagged.groupBy("__pid")
        .agg(F.max(value_col).alias("__pmax"))
        .select(
            "__pid",
            F.max("__pmax")
            .over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
            .alias("__carry"),
        )
    )
    local = Window.partitionBy("__pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("__local", F.max(value_col).over(local))
        .join(F.broadcast(carry), "__pid")
        .withColumn(out_col, F.greatest("__local", "__carry"))
        .drop("__pid", "__local", "__carry")
    )
