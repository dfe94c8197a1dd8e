"""Streams over files landed in waves, with a stop and restart after every wave."""

import re
from datetime import datetime, timezone

import pytest

from mercator.plans import quality as QL
from mercator.sinks.versioned import VersionedTable
from mercator.sources import parse_trade_lines
from mercator.streaming import (
    ArrivalDayStream,
    QuarantineStream,
    TradeBalanceStream,
)
from tests.fixtures import DIRTY_LINES, LINES_SCHEMA, lines_frame, record

# Three made-up deliveries; the last one brings an old year late.
FILES = [
    (1, DIRTY_LINES[:8]),
    (2, DIRTY_LINES[8:]),
    (3, [record(year="2014", value="-2"), record(country="Chile", year="2016", value="100"), "country_or_area;x"]),
]


def _all_lines(spark):
    frames = [lines_frame(spark, lines, file_id=fid, first_id=fid * 1000) for fid, lines in FILES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _run(spark, scratch, job, replay=True):
    landing = f"{scratch}/landing"
    for fid, lines in FILES:
        lines_frame(spark, lines, file_id=fid, first_id=fid * 1000).coalesce(1).write.parquet(f"{landing}/{fid:04d}")
        job.start(f"{landing}/*/*.parquet").awaitTermination()
    if replay:
        job.start(f"{landing}/*/*.parquet").awaitTermination()
    return job


def test_quarantine_stream_routes_each_line_once(spark, scratch):
    job = _run(spark, scratch, QuarantineStream(spark, f"{scratch}/state"))
    trades = parse_trade_lines(_all_lines(spark))
    expected = QL.rejected_line_quarantine(trades)
    assert sorted(map(tuple, job.result().collect())) == sorted(map(tuple, expected.collect()))
    assert job.clean_rows().count() + job.result().count() == trades.count()


def test_quarantine_stream_holds_only_what_its_tables_take(spark, scratch, monkeypatch):
    plans = []

    def seen(table, rows, seq=None, append=VersionedTable.append):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return append(table, rows, seq)

    monkeypatch.setattr(VersionedTable, "append", seen)
    _run(spark, scratch, QuarantineStream(spark, f"{scratch}/state"), replay=False)
    held = [re.search(r"InMemoryRelation \[([^\]]*)\]", plan)[1] for plan in plans]
    assert len(held) == 2 * len(FILES)
    assert {re.sub(r"#\d+L?", "", columns) for columns in held} == {"line_id, file_id, reason, line, country, year_int, trade_value"}


def test_quarantine_stream_keeps_null_lines_and_repeated_ids(spark, scratch):
    lines = spark.createDataFrame([(1, 1, 1, None), (2, 1, 2, record()), (2, 1, 2, record()), (3, None, None, "Brazil")], LINES_SCHEMA)
    lines.write.parquet(f"{scratch}/landing/1")
    job = QuarantineStream(spark, f"{scratch}/state")
    job.start(f"{scratch}/landing/*/*.parquet").awaitTermination()
    assert sorted(map(tuple, job.result().collect())) == [(1, 1, "bad_year", None), (3, None, "short", "Brazil")]
    assert list(map(tuple, job.clean_rows().collect())) == [(2, "Brazil", 2016, 1.0)] * 2


def test_arrival_day_counts(spark, scratch):
    files = spark.createDataFrame(
        [(1, datetime(2018, 1, 1, 5, tzinfo=timezone.utc)), (2, datetime(2018, 1, 1, 23, tzinfo=timezone.utc)),
         (3, None)], "file_id long, arrived_at timestamp")
    job = _run(spark, scratch, ArrivalDayStream(spark, f"{scratch}/state", files))
    rows = job.result().collect()
    assert len(rows) == 1
    assert (rows[0].n_files, rows[0].n_lines) == (2, len(DIRTY_LINES))


def test_a_file_registered_after_its_lines_arrived_counts_on_its_day(spark, scratch):
    schema = "file_id long, arrived_at timestamp"
    day = datetime(2018, 1, 1, 5, tzinfo=timezone.utc)
    job = _run(spark, scratch, ArrivalDayStream(spark, f"{scratch}/state", spark.createDataFrame([(1, day)], schema)))
    assert job.result().first().n_files == 1
    assert job.result(spark.createDataFrame([(1, day), (2, day)], schema)).first().n_files == 2


def test_looks_at_few_versions_however_often_the_table_was_compacted(spark, scratch, monkeypatch):
    from mercator.sinks import versioned
    from mercator.streaming import deliveries

    looked = []
    real = versioned.is_committed
    monkeypatch.setattr(versioned, "is_committed", lambda s, folder: looked.append(folder) or real(s, folder))
    monkeypatch.setattr(deliveries, "COMPACT_AFTER", 2)
    table, per_batch = versioned.VersionedTable(spark, f"{scratch}/counts", ["k"]), []
    for batch in range(12):
        looked.clear()
        deliveries.commit_batch(table, spark.range(1).selectExpr("id AS k", f"{batch}L AS v"), batch, "k long, v long")
        per_batch.append(len(looked))
    assert max(per_batch[6:]) <= max(per_batch[:6])
    assert [tuple(r) for r in table.read("k long, v long").collect()] == [(0, 11)]


def test_quarantine_stream_never_rewrites_rows(spark, scratch, monkeypatch):
    from mercator.streaming import deliveries

    monkeypatch.setattr(deliveries, "COMPACT_AFTER", 1)
    job = _run(spark, scratch, QuarantineStream(spark, f"{scratch}/state"))
    assert job.clean.latest_base() == job.quarantine.latest_base() == (0, None)
    assert job.clean_rows().count() + job.result().count() == _all_lines(spark).count()


def test_balances_keep_infinities_and_nan_across_restarts(spark, scratch):
    job, landing = TradeBalanceStream(spark, f"{scratch}/state"), f"{scratch}/landing"
    deliveries = [
        [record(value="1.5"), record(value="2", flow=" import"), record("Chile", value="Infinity"), record("Peru", value="NaN")],
        [record(value="0.25"), record("Chile", value="1", flow="Import"), record("Peru", value="1"), record(value="9", flow="Re-Export")],
        [record("Chile", value="Infinity", flow="Import")],
    ]
    for i, lines in enumerate(deliveries):
        lines_frame(spark, lines, i, 100 * i).coalesce(1).write.parquet(f"{landing}/{i}")
        job.start(f"{landing}/*/*.parquet").awaitTermination()
    got = sorted(map(tuple, job.result().collect()))
    assert repr(got) == repr([
        ("brazil", "2016", 1.75, 2.0, -0.25),
        ("chile", "2016", float("inf"), float("inf"), float("nan")),
        ("peru", "2016", float("nan"), 0.0, float("nan")),
    ])
