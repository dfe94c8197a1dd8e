"""Totals from complete deliveries only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.plans.completeness import delivery_completeness
from mercator.plans.incremental import with_arrival
from mercator.plans.records import record_versions
from mercator.sources.trade_text import parse_trade_lines


def held_back_deliveries(lines: DataFrame, files: DataFrame, notes: DataFrame) -> DataFrame:
    """Deliveries with fewer lines than their latest note announces, and how many are missing."""
    return delivery_completeness(lines, files, notes).filter("n_lines > 0 and missing_lines > 0")


def verified_trade_totals(lines: DataFrame, files: DataFrame, held_back: DataFrame) -> DataFrame:
    """Records and their total value per country, year and flow, without the deliveries in `held_back`.

    Every record counts once, in the latest version among the accepted deliveries.
    """
    accepted = lines.join(held_back.select("file_id"), "file_id", "left_anti")
    current = record_versions(parse_trade_lines(with_arrival(accepted, files)))
    return current.groupBy("country_key", "year", "flow_key").agg(F.count(F.lit(1)).alias("n_records"), F.sum("trade_value").alias("total_value"))
