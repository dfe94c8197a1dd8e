"""Jobs that store their result write it where asked and refuse to overwrite."""

import pytest

from mercator import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_rendered_report_lines_are_written_in_position_order(spark, tables, scratch):
    lines = jobs.minmax_report_lines(spark, tables, output=f"{scratch}/minmax")
    assert text(spark, f"{scratch}/minmax") == [r.line for r in lines.orderBy("position").collect()]
    maxima = jobs.year_max_report_lines(spark, tables, output=f"{scratch}/max")
    assert text(spark, f"{scratch}/max") == [r.line for r in maxima.orderBy("position").collect()]
    with pytest.raises(Exception):
        jobs.year_max_report_lines(spark, tables, output=f"{scratch}/max")


def test_each_stored_report_is_written_to_its_own_folder(spark, tables, scratch):
    sorted_reports = jobs.stored_yearly_max_sorted(spark, tables, output=f"{scratch}/sorted")
    back = spark.read.text(f"{scratch}/sorted").collect()
    assert len(back) == sorted_reports.count()
    first = sorted_reports.orderBy("report_path", "position").first()
    folder_lines = [r.value for r in back if r.report_path == first.report_path]
    assert folder_lines[0].split("\t")[1] == first.year


def test_quarantine_and_clean_tables_split_every_line(spark, tables, scratch):
    quarantine = jobs.rejected_line_quarantine(
        spark, tables, quarantine_output=f"{scratch}/q", clean_output=f"{scratch}/c"
    )
    q = spark.read.parquet(f"{scratch}/q")
    c = spark.read.parquet(f"{scratch}/c")
    assert q.count() == quarantine.count()
    assert q.count() + c.count() == jobs.trade_lines(spark, tables).count()
    assert c.schema.simpleString() == "struct<line_id:bigint,country:string,year:int,trade_value:double>"


def test_ingest_stores_the_positional_table(spark, tables, scratch):
    parsed = jobs.trade_text_ingest(spark, tables, output=f"{scratch}/ingest")
    stored = spark.read.parquet(f"{scratch}/ingest")
    assert stored.columns == parsed.columns and stored.count() == jobs.trade_lines(spark, tables).count()


def test_command_line_runs_a_job_with_parameters(spark, tables, scratch):
    from mercator.__main__ import main

    assert main(["country_year_range_report", "--tables", tables, "--output", f"{scratch}/range", "country=BRAZIL"]) == 0
    expected = jobs.country_year_range_report(spark, tables, country="BRAZIL").collect()
    lines = text(spark, f"{scratch}/range")
    assert len(lines) == len(expected) and all(line.startswith("2016\tMin: ") for line in lines)


def test_command_line_reads_a_cutoff_time(spark, tables, scratch):
    from mercator.__main__ import main

    args = ["incremental_year_count_merge", "--tables", tables, f"store_dir={scratch}/store",
            "cutoff=2018-01-01T00:00", "--save", f"{scratch}/counts"]
    assert main(args) == 0
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/counts").collect()))
    assert got == sorted(map(tuple, jobs.year_count_report(spark, tables).collect()))
