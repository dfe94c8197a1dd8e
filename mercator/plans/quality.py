"""Line quality: admission audit, quarantine, per-file summaries and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators import admission as A
from mercator.operators.prefix import exclusive_running_max
from mercator.sinks.intermediate import computed_once

# The nine default reports, in report order, with their admission rules.
AUDIT_COLUMNS = {
    "in_country_count": A.admits_country_count,
    "in_year_count": A.admits_year_count,
    "in_category_count": A.admits_category_count,
    "in_flow_count": A.admits_flow_count,
    "in_country_year_mean": A.admits_country_year_mean,
    "in_country_year_range": A.admits_country_year_range,
    "in_country_flow_year_mean": A.admits_country_flow_year_mean,
    "in_country_year_max": A.admits_country_year_max,
    "in_country_year_minmax": A.admits_country_year_minmax,
}


def line_admission_audit(trades: DataFrame) -> DataFrame:
    """For each line, whether each of the nine default reports admits it."""
    return trades.select(
        "line_id", *[F.coalesce(rule(), F.lit(False)).alias(name) for name, rule in AUDIT_COLUMNS.items()]
    )


def route_lines(trades: DataFrame) -> DataFrame:
    """Each line with its first failing all-country range rule (NULL when it passes)."""
    return trades.withColumn("reason", A.minmax_rejection_reason())


def for_both_tables(routed: DataFrame) -> DataFrame:
    """Routed lines with the columns that the two tables take; a line's text is only kept where it is rejected."""
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return routed.select("line_id", "file_id", "reason", line, "country", "year_int", "trade_value")


def quarantine_of(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("reason").isNotNull()).select("line_id", "file_id", "reason", "line")


def clean_of(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("reason").isNull()).select(
        "line_id", "country", A.year_int().alias("year"), A.value().alias("trade_value")
    )


def rejected_line_quarantine(
    trades: DataFrame, quarantine_output: str | None = None, clean_output: str | None = None
) -> DataFrame:
    """Rejected lines with the first failing rule; passing lines form the typed clean table."""
    routed = route_lines(trades)
    if quarantine_output or clean_output:
        routed = computed_once(for_both_tables(routed), "routed-lines")
    quarantine = quarantine_of(routed)
    if clean_output:
        clean_of(routed).write.mode("errorifexists").parquet(clean_output)
    if quarantine_output:
        quarantine.write.mode("errorifexists").parquet(quarantine_output)
        return trades.sparkSession.read.schema(quarantine.schema).parquet(quarantine_output)
    return quarantine


def file_quality_summary(trades: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: lines by outcome under the all-country range rules, and repeats.

    A line's outcome depends only on its text, so lines are first combined
    per (file, text); the repeat count is lines minus distinct texts.
    """
    outcome = F.coalesce(A.minmax_rejection_reason(), F.lit("used"))
    per_text = trades.groupBy("file_id", "line").agg(
        F.count(F.lit(1)).alias("c"), F.first(outcome).alias("outcome")
    )

    def n(kind: str):
        return F.sum(F.when(F.col("outcome") == kind, F.col("c")).otherwise(0)).cast("long").alias(f"n_{kind}")

    per_file = per_text.groupBy("file_id").agg(
        F.sum("c").cast("long").alias("n_lines"),
        n("header"),
        n("short"),
        n("bad_year"),
        n("bad_value"),
        n("used"),
        F.sum(F.col("c") - 1).cast("long").alias("n_repeated"),
    )
    return per_file.join(files.select("file_id", "path", "arrived_at"), "file_id", "left").select(
        "file_id", "path", "arrived_at", "n_lines", "n_header", "n_short", "n_bad_year", "n_bad_value",
        "n_used", "n_repeated",
    )


def late_line_counts(trades: DataFrame, files: DataFrame) -> DataFrame:
    """Per file with a known arrival: usable lines, and those older than years already delivered.

    seen_max of a file is the largest usable year among files that arrived
    strictly earlier; it is an exclusive running maximum over arrival
    instants, computed with a range-partitioned prefix scan.
    """
    known = files.filter(F.col("arrived_at").isNotNull()).select("file_id", "arrived_at")
    # One row for each file and usable year, and one for a file's other lines.
    usable = F.when(A.admits_country_year_minmax(), A.year_int()).alias("year")
    counted = computed_once(trades.groupBy("file_id", usable).agg(F.count(F.lit(1)).alias("c")), "file-years").join(known, "file_id")
    with_lines = counted.select("file_id", "arrived_at").distinct()
    per_year = counted.filter(F.col("year").isNotNull())
    per_instant = per_year.groupBy("arrived_at").agg(F.max("year").alias("instant_max"))
    seen = exclusive_running_max(per_instant, "arrived_at", "instant_max", "seen_max").select(
        "arrived_at", "seen_max"
    )
    late = (
        per_year.join(seen, "arrived_at")
        .groupBy("file_id")
        .agg(
            F.sum("c").alias("n_used"),
            F.sum(F.when(F.col("year") < F.col("seen_max"), F.col("c")).otherwise(0)).alias("n_late"),
        )
    )
    return with_lines.join(late, "file_id", "left").select(
        "file_id",
        "arrived_at",
        F.coalesce("n_used", F.lit(0)).cast("long").alias("n_used"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
    )
