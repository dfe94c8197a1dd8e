"""Every job runs on empty tables and returns no rows where it aggregates lines."""

import inspect

import pytest

from mercator import jobs

TABLES = ["trade_lines", "trade_files", "delivery_notes", "report_lines", "report_requests"]

# Jobs that need an output folder argument; they are run in their own test.
WRITES_OR_NEEDS_ARGS = {"resumable_report_batch", "store_typed_trades"}


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        schema = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def job_names():
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and name not in ("trades",)
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and name not in WRITES_OR_NEEDS_ARGS
    )


@pytest.mark.parametrize("name", job_names())
def test_job_on_empty_tables_returns_no_rows(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).collect() == []


def test_batch_jobs_on_empty_tables(spark, empty_tables, tmp_path):
    assert jobs.resumable_report_batch(spark, empty_tables, str(tmp_path / "reports")).collect() == []
    assert jobs.store_typed_trades(spark, empty_tables, str(tmp_path / "typed")).collect() == []
