"""Physical plans: JVM-side expressions, partial aggregation, positions without one task."""

import pytest

from mercator import jobs
from mercator.plans import incremental as INC
from mercator.plans import quality as Q
from mercator.plans import tables as TB
from mercator.sinks.versioned import VersionedTable
from mercator.sources import parse_trade_lines
from tests.fixtures import DIRTY_LINES, lines_frame


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.value_coercion(spark, f"{data_dir}/sf0.001")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,line:string>" in scan


def _merged_counts(trades, files, folder):
    store = VersionedTable(trades.sparkSession, f"{folder}/store", INC.COUNT_STATE_KEYS)
    INC.merge_year_counts(store, trades)
    return INC.stored_year_counts(store)


def _merged_ranges(trades, files, folder):
    store = VersionedTable(trades.sparkSession, f"{folder}/store", INC.MINMAX_KEYS)
    INC.merge_minmax(store, trades)
    return store.read(INC.MINMAX_SCHEMA)


@pytest.mark.parametrize(
    "job",
    [
        lambda trades, files, out: TB.ingest(trades, files, f"{out}/a"),
        lambda trades, files, out: Q.rejected_line_quarantine(trades, f"{out}/a", f"{out}/b"),
        lambda trades, files, out: Q.late_line_counts(trades, files),
        lambda trades, files, out: TB.country_spelling_variants(trades),
        _merged_counts,
        _merged_ranges,
    ],
)
def test_lines_are_read_once(spark, scratch, job):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = lines_frame(spark, DIRTY_LINES)
    trades = parse_trade_lines(lines.mapInArrow(seen, lines.schema))
    files = spark.sql("select 1L as file_id, timestamp'2018-01-01' as arrived_at")
    assert job(trades, files, scratch).collect() is not None
    assert read.value == len(DIRTY_LINES)
