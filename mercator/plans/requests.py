"""Answering submitted report requests in bulk.

Rather than running one report per request, each request kind aggregates the
trade lines once per possible parameter value (a small table: countries by
years) and joins the requests to it. The work grows with the lines, not with
lines times requests, and the join sides are both aggregates, so adaptive
execution can broadcast whichever side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.functions.text import non_nan
from mercator.operators import admission as A
from mercator.operators.ordering import position_within
from mercator.plans.tables import max_order, country_counts_all, country_flow_year_means_all, country_year_max_all, country_year_means_all


def _requests(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("report") == kind).withColumn(
        "country", F.coalesce(F.col("country"), F.lit(A.DEFAULT_COUNTRY))
    )


def requested_country_counts(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Every country-count request with its count; zero when no line matches."""
    reqs = _requests(requests, "country_count").withColumn("country_key", F.lower("country"))
    counts = country_counts_all(trades, keep_empty=True)
    return reqs.join(counts, "country_key", "left").select(
        "request_id", "country", F.coalesce("n_transactions", F.lit(0)).cast("long").alias("n_transactions")
    )


def requested_year_means(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Every yearly-mean request with its country's mean per raw year."""
    reqs = _requests(requests, "year_mean").select("request_id", F.lower("country").alias("country_key"))
    means = country_year_means_all(trades)
    return reqs.join(means, "country_key").select("request_id", "year", "avg_value")


def requested_year_ranges(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Every country-and-year range request with min and max; no row when nothing matches."""
    reqs = (
        _requests(requests, "year_range")
        .withColumn("year", F.coalesce(F.col("year"), F.lit(A.DEFAULT_YEAR)))
        .select("request_id", "year", F.lower("country").alias("country_key"))
    )
    admitted = trades.filter(A.value_base("country", "year", "trade_usd")).select(
        F.lower("country").alias("country_key"), "year", non_nan(A.value()).alias("v")
    )
    ranges = admitted.groupBy("country_key", "year").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value")
    )
    return reqs.join(ranges, ["country_key", "year"]).select("request_id", "year", "min_value", "max_value")


def requested_flow_year_means(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Every country-and-flow mean request with the mean per raw year.

    Parameters are used as typed: a padded flow matches no trimmed flow key.
    """
    reqs = (
        _requests(requests, "flow_year_mean")
        .withColumn("flow", F.coalesce(F.col("flow"), F.lit(A.DEFAULT_FLOW)))
        .select("request_id", F.lower("country").alias("country_key"), F.lower("flow").alias("flow_key"))
    )
    means = country_flow_year_means_all(trades)
    return reqs.join(means, ["country_key", "flow_key"]).select("request_id", "year", "avg_value")


def requested_year_max_sorted(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Every yearly-maximum request with the country's yearly maxima, positioned highest first."""
    reqs = _requests(requests, "year_max_sorted").select(
        "request_id", F.lower("country").alias("country_key")
    )
    yearly = country_year_max_all(trades)
    answered = reqs.join(yearly, "country_key")
    return position_within(answered, ["request_id"], max_order()).select(
        "request_id", "position", "max_value", "year"
    )
