"""Prices per kilogram: unusual ones, and weights estimated from the usual ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.functions.text import parse_number, trim_label
from mercator.operators import admission as A
from mercator.operators.stats import exact_median_by, finite_or_nan_free
from mercator.sinks.intermediate import computed_once

DEFAULT_FACTOR = 10.0
# A commodity's lines are joined in so many parts, so that a very common one is spread.
JOIN_PARTS = 32


def _positive(value: Column) -> Column:
    return finite_or_nan_free(value, True) & (value > 0)


def priced_lines(trades: DataFrame) -> DataFrame:
    """line_id, comm_code, trade_value, `missing` (no weight was given) and unit_value, null without a usable weight.

    Lines have a commodity code and a finite value above zero.
    """
    used = trades.filter(A.no_header_token() & A.long_enough() & A.not_empty("comm_code") & _positive(A.value()))
    weight = parse_number("weight_kg")
    lines = used.select("line_id", "comm_code", A.value().alias("trade_value"), (trim_label("weight_kg") == "").alias("missing"), weight.alias("weight"))
    unit_value = F.col("trade_value") / F.when(_positive(F.col("weight")), F.col("weight"))
    return lines.select("line_id", "comm_code", "trade_value", "missing", F.when(_positive(unit_value), unit_value).alias("unit_value"))


def _with_median(lines: DataFrame, medians: DataFrame, how: str) -> DataFrame:
    """`lines` with their commodity's median, very common commodities in parts."""
    part = F.pmod(F.xxhash64("line_id"), F.lit(JOIN_PARTS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1)))
    medians = medians.select("comm_code", F.col("median_value").alias("median_unit_value"), every.alias("part"))
    return lines.withColumn("part", part).join(medians, ["comm_code", "part"], how).drop("part")


def unit_value_outliers(trades: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Lines whose price per kilogram is more than `factor` times their commodity's median, or less than one part in `factor`."""
    lines = computed_once(priced_lines(trades).filter("unit_value is not null").select("line_id", "comm_code", "unit_value"), "priced-lines")
    found = _with_median(lines, exact_median_by(lines, ["comm_code"], "unit_value"), "inner")
    ratio = F.col("unit_value") / F.col("median_unit_value")
    return found.withColumn("ratio", ratio).filter((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)).select(
        "line_id", "comm_code", "unit_value", "median_unit_value", "ratio"
    )


def missing_weight_estimates(trades: DataFrame) -> DataFrame:
    """Lines delivered without a weight, and the weight that their commodity's median price per kilogram suggests."""
    lines = computed_once(priced_lines(trades).filter("missing or unit_value is not null"), "priced-lines")
    priced = lines.filter("unit_value is not null").select("comm_code", "unit_value")
    without = lines.filter("missing").select("line_id", "comm_code", "trade_value")
    found = _with_median(without, exact_median_by(priced, ["comm_code"], "unit_value"), "left")
    return found.select(
        "line_id", "comm_code", "trade_value", F.col("median_unit_value").alias("unit_value"),
        (F.col("trade_value") / F.col("median_unit_value")).alias("estimated_weight_kg"),
    )
