"""Yearly change of trade, split into a price and a volume part (Fisher indices over commodity codes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.functions.text import parse_number
from mercator.operators import admission as A
from mercator.operators.stats import finite_or_nan_free


def trade_price_index(trades: DataFrame) -> DataFrame:
    """Price and volume index against the year before, per country, flow and integer year.

    Only codes traded in both years take part. Lines need a finite value and
    weight above zero. They are summed by code once; the year before is then
    found among a code's few yearly sums.
    """
    labels = A.not_empty("country", "comm_code", "flow") & A.year_int().isNotNull()
    used = trades.filter(A.no_header_token() & A.long_enough() & labels).select(
        A.trimmed_key("country").alias("country_key"), A.trimmed_key("flow").alias("flow_key"), A.year_int().alias("year"),
        "comm_code", A.value().alias("value"), parse_number("weight_kg").alias("weight"),
    )
    for measure in ("value", "weight"):
        used = used.filter(finite_or_nan_free(F.col(measure), True) & (F.col(measure) > 0))
    sums = used.groupBy("country_key", "flow_key", "comm_code", "year").agg(F.sum("value").alias("value"), F.sum("weight").alias("q"))
    sums = sums.withColumn("p", F.col("value") / F.col("q"))
    by_year = Window.partitionBy("country_key", "flow_key", "comm_code").orderBy("year")
    before = F.lag(F.struct("year", "p", "q")).over(by_year)
    matched = sums.withColumn("before", before).filter(F.col("before.year").cast("long") + 1 == F.col("year"))
    p0, q0 = F.col("before.p"), F.col("before.q")
    totals = matched.groupBy("country_key", "flow_key", "year").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.sum(F.col("p") * q0).alias("new_prices_old_volumes"), F.sum(p0 * q0).alias("old"),
        F.sum(F.col("p") * F.col("q")).alias("new"), F.sum(p0 * F.col("q")).alias("old_prices_new_volumes"),
    )
    # Sums of values too small for a double can be zero; there is no index then.
    price = F.sqrt(F.try_divide("new_prices_old_volumes", "old") * F.try_divide("new", "old_prices_new_volumes"))
    volume = F.try_divide(F.try_divide("new", "old"), "price_index")
    return totals.withColumn("price_index", price).select(
        "country_key", "flow_key", "year", "n_codes", "price_index", volume.alias("volume_index")
    )
