"""The trade reports straight from delivered text files, and the sort of a stored yearly report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.operators import admission as A
from mercator.operators.ordering import yearly_max_sorted
from mercator.plans.batch import REPORTS, report_aggregates, shape_report, write_report
from mercator.sinks.fs import exists
from mercator.sinks.intermediate import computed_once
from mercator.sinks.text_reports import write_report_tsv
from mercator.sources.report_text import scan_report_tsv
from mercator.sources.trade_text import scan_trade_text

#: Columns of all reports together: keys are '' and measures null where a report has none.
KEYS = ["country", "year", "category", "flow"]
MEASURES = {"n_transactions": "long", "avg_value": "double", "min_value": "double", "max_value": "double"}


def _in_all_columns(rows: DataFrame, report: str) -> DataFrame:
    keys = [(F.col(k).cast("string") if k in rows.columns else F.lit("")).alias(k) for k in KEYS]
    measures = [(F.col(m) if m in rows.columns else F.lit(None)).cast(t).alias(m) for m, t in MEASURES.items()]
    return rows.select(F.lit(report).alias("report"), *keys, *measures)


def delivered_text_reports(
    spark: SparkSession,
    text_path: str,
    output_root: str,
    reports: tuple[str, ...] = REPORTS,
    country: str = A.DEFAULT_COUNTRY,
    year: str = A.DEFAULT_YEAR,
    flow: str = A.DEFAULT_FLOW,
) -> DataFrame:
    """Write reports over text files, each to its own folder, and return all their rows.

    The files are read once for all reports, and each report is sorted once for its folder
    and the result. Nothing is written if a report's folder exists.
    """
    folders = {report: f"{output_root.rstrip('/')}/{report}" for report in reports}
    for folder in folders.values():
        if exists(spark, folder):
            raise FileExistsError(f"{folder} exists")
    aggregates = report_aggregates(scan_trade_text(spark, text_path), tuple(reports), country, year, flow)
    # Dealt out anew, so that no task sorts rows for the reports' folders while it still holds the aggregate.
    found = computed_once(aggregates.repartition("report", "key"), "report-rows", by=("report",))
    # A checkpoint keeps the order of the rows, which a table read back would not.
    shaped = {report: shape_report(found, report).checkpoint() for report in folders}
    for report, folder in folders.items():
        write_report(found, report, folder, shaped[report])
    return reduce(DataFrame.unionByName, (_in_all_columns(shaped[report], report) for report in reports))


def sort_stored_maxima(spark: SparkSession, report_path: str, output: str | None = None) -> DataFrame:
    """The final sort of the yearly maximum report alone, over a stored folder of 'year<TAB>max' lines."""
    result = yearly_max_sorted(scan_report_tsv(spark, report_path))
    if output:
        write_report_tsv(result, output, ["max_value", "year"])
    return result
