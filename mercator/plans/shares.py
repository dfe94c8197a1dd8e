"""What countries specialise in: values by category against the totals around them.

Lines are summed once, by country, year and category. The totals above that
come from those few sums, not from the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercator.operators import admission as A
from mercator.operators.stats import finite_or_nan_free


def _category_values(trades: DataFrame, name: str, *required: str) -> DataFrame:
    used = trades.filter(A.value_base("country", "year", "category", "trade_usd", *required)).filter(finite_or_nan_free(A.value(), True))
    return used.groupBy(A.trimmed_key("country").alias("country_key"), "year", "category").agg(F.sum(A.value()).alias(name))


def _total(value: str, *keys: str) -> Column:
    """The sum of `value` over all rows with these keys; null if it is zero, so that no share of it exists."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return F.when(total != 0, total)


def category_value_share(trades: DataFrame) -> DataFrame:
    """Each category's value and its share of the country's total in that year."""
    values = _category_values(trades, "category_value")
    return values.withColumn("share", F.col("category_value") / _total("category_value", "country_key", "year"))


def revealed_comparative_advantage(trades: DataFrame) -> DataFrame:
    """Export value by category, and how much larger its share is in the country's exports than in everyone's.

    Null where one of the totals is zero.
    """
    exports = _category_values(trades.filter(A.trimmed_key("flow") == "export"), "export_value", "flow")
    # The year's total is the sum of its categories' totals, so no year gathers in one place.
    by_category = exports.groupBy("year", "category").agg(F.sum("export_value").alias("of_category"))
    by_category = by_category.withColumn("of_year", F.sum("of_category").over(Window.partitionBy("year")))
    shares = exports.withColumn("of_country", _total("export_value", "country_key", "year")).join(by_category, ["year", "category"])
    ratio = (F.col("export_value") / F.col("of_country")) / (F.col("of_category") / F.col("of_year"))
    known = (F.col("of_category") != 0) & (F.col("of_year") != 0)
    return shares.select("country_key", "year", "category", "export_value", F.when(known, ratio).alias("rca"))
