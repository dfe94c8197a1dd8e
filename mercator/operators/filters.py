"""Parameter filters of the one-country reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.functions.text import lower_eq, trim_label


def filter_country(df: DataFrame, country: str, col: str = "country") -> DataFrame:
    """Keep one country, ignoring case only (no trimming, no quote removal)."""
    return df.filter(lower_eq(F.col(col), country))


def filter_country_year(df: DataFrame, country: str, year: str) -> DataFrame:
    """One country ignoring case, and one year compared as exact text ('02016' != '2016')."""
    return filter_country(df, country).filter(F.col("year") == F.lit(str(year)))


def filter_country_flow(df: DataFrame, country: str, flow: str) -> DataFrame:
    """One country and one flow, both trimmed and compared ignoring case, as whole values."""
    return df.filter(
        lower_eq(trim_label(F.col("country")), country) & lower_eq(trim_label(F.col("flow")), flow)
    )
