"""The nine-report batch: one read of the delivered lines, nine report folders.

Instead of scanning the lines once per report, every line is mapped to one
entry per report that admits it (report, key, year, value), and a single
aggregate computes count, mean, minimum and maximum for all reports at once.
That is one scan and one shuffle of partial aggregates; the small result is
cached and each report is shaped from it and written to its own folder.

Each report folder is written under a staging name and then renamed into
place, and a marker in `_finished` follows. On an object store a rename copies
file by file and can stop halfway, so only the marker tells that a report is
complete. A rerun after a stop keeps the marked reports and computes the
others; a folder without a marker is set aside in `_unfinished`, not deleted.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.functions.text import non_nan
from mercator.operators import admission as A
from mercator.operators.ordering import yearly_max_sorted
from mercator.plans.reports import minmax_order
from mercator.sinks.fs import exists, publish, touch
from mercator.sinks.text_reports import write_minmax_report, write_report_tsv

REPORTS = (
    "country_count_report",
    "year_count_report",
    "category_count_report",
    "flow_count_report",
    "country_year_mean_report",
    "country_year_range_report",
    "country_flow_year_mean_report",
    "country_year_max_sorted_report",
    "country_year_minmax_report",
)


def _entry(report: str, rule: Column, key: Column, year: Column | None = None, value: Column | None = None) -> Column:
    # Reports are tagged by their position in REPORTS: a small int hashes
    # faster than the name in the shared aggregate.
    return F.when(
        rule,
        F.struct(
            F.lit(REPORTS.index(report)).alias("report_id"),
            key.alias("key"),
            (year if year is not None else F.lit(None).cast("int")).alias("year_int"),
            (value if value is not None else F.lit(None).cast("double")).alias("v"),
        ),
    )


def report_aggregates(
    trades: DataFrame,
    reports: tuple[str, ...] = REPORTS,
    country: str = A.DEFAULT_COUNTRY,
    year: str = A.DEFAULT_YEAR,
    flow: str = A.DEFAULT_FLOW,
) -> DataFrame:
    """(report, key, year_int, n, avg_value, min_value, max_value) for the chosen reports."""
    v = A.value()
    entries = {
        "country_count_report": _entry("country_count_report", A.admits_country_count(country), F.lit(country)),
        "year_count_report": _entry("year_count_report", A.admits_year_count(), F.col("year")),
        "category_count_report": _entry("category_count_report", A.admits_category_count(), F.col("category")),
        "flow_count_report": _entry("flow_count_report", A.admits_flow_count(), F.col("flow")),
        "country_year_mean_report": _entry(
            "country_year_mean_report", A.admits_country_year_mean(country), F.col("year"), value=v
        ),
        "country_year_range_report": _entry(
            "country_year_range_report", A.admits_country_year_range(country, year), F.lit(year), value=v
        ),
        "country_flow_year_mean_report": _entry(
            "country_flow_year_mean_report", A.admits_country_flow_year_mean(country, flow), F.col("year"), value=v
        ),
        "country_year_max_sorted_report": _entry(
            "country_year_max_sorted_report", A.admits_country_year_max(country), F.col("year"), value=v
        ),
        "country_year_minmax_report": _entry(
            "country_year_minmax_report", A.admits_country_year_minmax(), F.col("country"), A.year_int(), v
        ),
    }
    chosen = F.array(*[entries[r] for r in reports])
    # Explode every slot and drop the empty ones afterwards: a higher-order
    # filter inside the generator would take it out of code generation.
    exploded = trades.select(F.explode(chosen).alias("e")).filter(F.col("e").isNotNull()).select("e.*")
    aggregated = exploded.groupBy("report_id", "key", "year_int").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("avg_value"),
        F.min(non_nan("v")).alias("min_value"),
        F.max(non_nan("v")).alias("max_value"),
    )
    names = F.element_at(F.array(*[F.lit(r) for r in REPORTS]), F.col("report_id") + 1)
    return aggregated.select(names.alias("report"), "key", "year_int", "n", "avg_value", "min_value", "max_value")


def shape_report(aggregates: DataFrame, report: str) -> DataFrame:
    """The typed rows of one report, taken from the shared aggregate."""
    rows = aggregates.filter(F.col("report") == report)
    n = F.col("n").alias("n_transactions")
    if report == "country_count_report":
        return rows.select(F.col("key").alias("country"), n)
    if report in ("year_count_report", "category_count_report", "flow_count_report"):
        name = report.split("_")[0]
        return rows.select(F.col("key").alias(name), n).orderBy(name)
    if report in ("country_year_mean_report", "country_flow_year_mean_report"):
        return rows.select(F.col("key").alias("year"), "avg_value").orderBy("year")
    if report == "country_year_range_report":
        return rows.select(F.col("key").alias("year"), "min_value", "max_value")
    if report == "country_year_max_sorted_report":
        return yearly_max_sorted(rows.select(F.col("key").alias("year"), "max_value"))
    if report == "country_year_minmax_report":
        return rows.select(
            F.col("key").alias("country"), F.col("year_int").alias("year"), "min_value", "max_value"
        ).orderBy(*minmax_order())
    raise ValueError(f"unknown report {report!r}")


def write_report(aggregates: DataFrame, report: str, folder: str, rows: DataFrame | None = None) -> None:
    """Write one report in its text layout into `folder` (which must not exist).

    `rows` are the report's rows from `shape_report`, where they are at hand.
    """
    rows = shape_report(aggregates, report) if rows is None else rows
    if report == "country_year_range_report":
        write_minmax_report(rows, folder, ["year"], " | ")
    elif report == "country_year_minmax_report":
        write_minmax_report(rows, folder, ["country", "year"], "\t")
    elif report == "country_year_max_sorted_report":
        yearly = aggregates.filter(F.col("report") == report).select(F.col("key").alias("year"), "max_value")
        write_report_tsv(yearly, f"{folder}/yearly", ["year", "max_value"], order_by=["year"])
        write_report_tsv(rows, f"{folder}/sorted", ["max_value", "year"])
    else:
        write_report_tsv(rows, folder)


@dataclass
class BatchRun:
    written: list[str]
    kept: list[str]
    lines: DataFrame


def run_report_batch(
    trades: DataFrame,
    output_root: str,
    reports: tuple[str, ...] = REPORTS,
    country: str = A.DEFAULT_COUNTRY,
    year: str = A.DEFAULT_YEAR,
    flow: str = A.DEFAULT_FLOW,
) -> BatchRun:
    """Write the chosen reports under `output_root/<report>`, skipping those that are marked finished.

    Returns which reports were written and kept, and every written report
    line read back as (report, part, line).
    """
    spark = trades.sparkSession
    root = output_root.rstrip("/")
    missing = tuple(r for r in reports if not exists(spark, f"{root}/_finished/{r}"))
    kept = [r for r in reports if r not in missing]
    if missing:
        aggregates = report_aggregates(trades, missing, country, year, flow).cache()
        aggregates.count()
        run_id = uuid.uuid4().hex[:12]

        def finish(report: str) -> None:
            staged = f"{root}/_staging/{report}-{run_id}"
            write_report(aggregates, report, staged)
            if exists(spark, f"{root}/{report}"):
                publish(spark, f"{root}/{report}", f"{root}/_unfinished/{report}-{run_id}")
            publish(spark, staged, f"{root}/{report}")
            touch(spark, f"{root}/_finished/{report}")

        # The report writes are independent small jobs over the cached
        # aggregate; submitting them together keeps the executors busy.
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            list(pool.map(finish, missing))
        aggregates.unpersist()
    return BatchRun(list(missing), kept, read_reports(spark, root, reports))


def read_reports(spark, root: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Lines of written report folders as (report, part, line)."""
    frames = []
    for report in reports:
        parts = ["yearly", "sorted"] if report == "country_year_max_sorted_report" else [""]
        for part in parts:
            path = f"{root}/{report}/{part}" if part else f"{root}/{report}"
            frames.append(
                spark.read.text(path).select(
                    F.lit(report).alias("report"), F.lit(part).alias("part"), F.col("value").alias("line")
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
