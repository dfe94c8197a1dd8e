"""Grouped aggregates of the trade reports.

All are single `groupBy(...).agg(...)` calls, so Spark plans a partial
aggregate before the shuffle: a hot key (one country can hold a large share
of all lines) is combined map-side and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.functions.text import non_nan


def count_for_country(admitted: DataFrame, country: str) -> DataFrame:
    """One row (country label as given, count) or no row when nothing is admitted.

    Grouping by the literal label keeps an empty input empty, where an
    ungrouped count would return a zero row.
    """
    return admitted.groupBy(F.lit(country).alias("country")).agg(
        F.count(F.lit(1)).alias("n_transactions")
    )


def count_by(admitted: DataFrame, *keys: str | Column) -> DataFrame:
    """Number of admitted lines per key; repeated lines each count."""
    return admitted.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_transactions"))


def mean_by(admitted: DataFrame, *keys: str | Column, value: str = "trade_value", with_count: bool = False) -> DataFrame:
    """Arithmetic mean per key (NaN when any value is NaN)."""
    aggs = [F.avg(value).alias("avg_value")]
    if with_count:
        aggs.insert(0, F.count(value).alias("n_values"))
    return admitted.groupBy(*keys).agg(*aggs)


def minmax_by(admitted: DataFrame, *keys: str | Column, value: str = "trade_value") -> DataFrame:
    """True minimum and maximum per key ignoring NaN; both NULL when all are NaN."""
    v = non_nan(value)
    return admitted.groupBy(*keys).agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def max_by_key(admitted: DataFrame, *keys: str | Column, value: str = "trade_value") -> DataFrame:
    """True maximum per key ignoring NaN; NULL when all are NaN."""
    return admitted.groupBy(*keys).agg(F.max(non_nan(value)).alias("max_value"))


def value_summary_by(admitted: DataFrame, *keys: str | Column, value: str = "trade_value") -> DataFrame:
    """Count, total, mean, and NaN-skipping min and max per key in one pass."""
    v = non_nan(value)
    return admitted.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        F.sum(value).alias("total_value"),
        F.avg(value).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
