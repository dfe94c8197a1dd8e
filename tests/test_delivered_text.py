"""Reports over text files as they are delivered."""

import re

import pytest

from mercator import jobs
from mercator.__main__ import main
from mercator.sinks.intermediate import computed_once
from tests.fixtures import DIRTY_LINES, EXPECTED


@pytest.fixture()
def deliveries(scratch):
    """The made-up lines in three files with different line ends, the first opened by a byte-order mark."""
    parts = zip((DIRTY_LINES[:7], DIRTY_LINES[7:15], DIRTY_LINES[15:]), ("\n", "\r", "\r\n"), ("﻿", "", ""))
    for i, (lines, end, mark) in enumerate(parts):
        with open(f"{scratch}/{i}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(mark + end.join(lines) + end)
    return f"{scratch}/*.csv"


def _rows_of(found, report):
    names = {"country_count_report": ["country", "n_transactions"], "country_year_minmax_report": ["country", "year", "min_value", "max_value"],
             "country_year_range_report": ["year", "min_value", "max_value"], "country_year_max_sorted_report": ["max_value", "year"]}
    key = report.split("_")[0]
    columns = names.get(report) or ([key, "n_transactions"] if report.endswith("_count_report") else ["year", "avg_value"])
    return sorted(tuple(str(r[c]) for c in columns) for r in found if r.report == report)


def test_all_reports_from_text(spark, deliveries, scratch):
    found = jobs.delivered_text_reports(spark, deliveries, f"{scratch}/out").collect()
    for report, expected in EXPECTED.items():
        assert _rows_of(found, report) == sorted(tuple(map(str, r)) for r in expected)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/category_count_report").collect()) == ["e\t1", "fish\t3", "grain\t3", "meat\t9"]
    with pytest.raises(FileExistsError):
        jobs.delivered_text_reports(spark, deliveries, f"{scratch}/out", reports=("year_count_report",))


def test_reports_are_sorted_once_and_returned_in_their_order(spark, deliveries, scratch):
    found = jobs.delivered_text_reports(spark, deliveries, f"{scratch}/out")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Exchange" not in plan
    rows = found.collect()
    for report in ("year_count_report", "country_year_mean_report"):
        assert [r.year for r in rows if r.report == report] == [row[0] for row in EXPECTED[report]]
    assert [(r.max_value, r.year) for r in rows if r.report == "country_year_max_sorted_report"] == EXPECTED["country_year_max_sorted_report"]


def test_a_filter_on_a_stored_result_reads_only_its_rows(spark):
    stored = computed_once(spark.range(9).selectExpr("id", "if(id < 2, 'a', 'b') as kind"), "kinds", by=("kind",))
    few = stored.where("kind = 'a'")
    assert sorted(map(tuple, few.collect())) == [(0, "a"), (1, "a")]
    assert re.search(r"PartitionFilters: \[[^\]]*kind", few._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("text", ["", "\n;;;\nBrazil;2016\n"])
def test_text_without_records_gives_empty_reports(spark, scratch, text):
    with open(f"{scratch}/none.csv", "w", encoding="utf-8") as file:
        file.write(text)
    reports = tuple(r for r in EXPECTED if r != "country_count_report")
    assert jobs.delivered_text_reports(spark, f"{scratch}/none.csv", f"{scratch}/out", reports=reports).collect() == []
    assert spark.read.text([f"{scratch}/out/{r}" for r in reports if r != "country_year_max_sorted_report"]).collect() == []


def test_command_line_reads_text_and_sorts_a_stored_report(spark, deliveries, scratch):
    report = "country_year_max_sorted_report"
    assert main(["delivered_text_reports", "--text", deliveries, f"output_root={scratch}/some", f"reports={report}", "country=chile"]) == 0
    assert main(["sort_stored_maxima", "--text", f"{scratch}/some/{report}/yearly", "--output", f"{scratch}/sorted"]) == 0
    lines = [r.value for r in spark.read.text(f"{scratch}/sorted").collect()]
    assert lines == [r.value for r in spark.read.text(f"{scratch}/some/{report}/sorted").collect()]
    assert lines[0] == "1.5E7\t2015"
