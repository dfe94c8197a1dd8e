from datetime import datetime, timezone
from pathlib import Path


from mercator.plans import batch as BT
from mercator.plans import incremental as INC
from mercator.sinks.fs import list_children
from mercator.sinks.versioned import VersionedTable
from mercator.sources import parse_trade_lines
from tests.fixtures import DIRTY_LINES, lines_frame, record


def test_batch_resumes_without_rewriting_finished_reports(spark, scratch):
    trades = parse_trade_lines(lines_frame(spark, DIRTY_LINES))
    root = f"{scratch}/resume"
    first = BT.run_report_batch(trades, root, BT.REPORTS[:3])
    assert first.written == list(BT.REPORTS[:3])
    before = list_children(spark, f"{root}/year_count_report")
    second = BT.run_report_batch(trades, root)
    assert second.kept == list(BT.REPORTS[:3]) and second.written == list(BT.REPORTS[3:])
    assert list_children(spark, f"{root}/year_count_report") == before
    third = BT.run_report_batch(trades, root)
    assert third.written == [] and third.lines.count() == second.lines.count()


def test_batch_replaces_a_report_that_was_only_partly_moved(spark, scratch):
    trades = parse_trade_lines(lines_frame(spark, DIRTY_LINES))
    root = f"{scratch}/partial"
    # Made up for the test: a folder as a rename that stopped halfway leaves it, already with its success file.
    folder = Path(root, "country_count_report")
    folder.mkdir(parents=True)
    (folder / "_SUCCESS").touch()
    (folder / "part-00000.txt").write_text("Bra")
    run = BT.run_report_batch(trades, root, BT.REPORTS[:1])
    assert run.written == ["country_count_report"]
    assert [r.line for r in run.lines.collect()] == ["Brazil\t13"]
    aside = list_children(spark, f"{root}/_unfinished")
    assert len(aside) == 1 and Path(root, "_unfinished", aside[0], "part-00000.txt").read_text() == "Bra"
    assert BT.run_report_batch(trades, root, BT.REPORTS[:1]).kept == ["country_count_report"]


def _arrivals(spark):
    # Three made-up deliveries: early, late (after the cutoff) and unknown arrival.
    early = [record(country="Chile", year="2010", value="5"), record(year="2011", value="7")]
    late = [record(country="Chile", year="2010", value="-1"), record(year="2012", value="3"), record(year="2011", value="9")]
    unknown = [record(country="Peru", year="2009", value="2")]
    lines = (
        lines_frame(spark, early, file_id=1, first_id=1)
        .unionByName(lines_frame(spark, late, file_id=2, first_id=10))
        .unionByName(lines_frame(spark, unknown, file_id=3, first_id=20))
    )
    files = spark.createDataFrame(
        [(1, datetime(2017, 3, 1, tzinfo=timezone.utc)), (2, datetime(2019, 1, 1, tzinfo=timezone.utc)), (3, None)],
        "file_id long, arrived_at timestamp",
    )
    return INC.with_arrival(parse_trade_lines(lines), files)


def test_uncommitted_versions_are_ignored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", ["k"])
    table.append(spark.createDataFrame([("a", 1)], "k string, n long"))
    # A made-up folder standing for an attempt that stopped before its commit.
    spark.createDataFrame([("a", 99)], "k string, n long").write.parquet(f"{scratch}/t/v-000000000002-failed")
    import os

    os.remove(f"{scratch}/t/v-000000000002-failed/_SUCCESS")
    assert [tuple(r) for r in table.read("k string, n long").collect()] == [("a", 1)]
    assert table.next_seq() == 3


def test_compaction_keeps_current_rows_and_drops_history_from_reads(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/c", ["k"])
    schema = "k string, n long"
    table.append(spark.createDataFrame([("a", 1), ("b", 2)], schema))
    table.append(spark.createDataFrame([("a", 5)], schema))
    table.compact(schema)
    assert sorted(map(tuple, table.read(schema).collect())) == [("a", 5), ("b", 2)]
    assert table.live_versions() == 1
    # A replayed update already folded into the base adds nothing; a new one lands.
    assert not table.append(spark.createDataFrame([("a", 99)], schema), seq=2)
    assert table.append(spark.createDataFrame([("c", 7)], schema), seq=3)
    assert sorted(map(tuple, table.read(schema).collect())) == [("a", 5), ("b", 2), ("c", 7)]
    assert table.live_versions() == 2


def test_batch_after_a_crash_mid_write_ignores_the_broken_attempt(spark, scratch):
    import os

    trades = parse_trade_lines(lines_frame(spark, DIRTY_LINES))
    root = f"{scratch}/crashed"
    # Made-up leftovers of a run that stopped while writing one report.
    broken = f"{root}/_staging/year_count_report-0badc0ffee00"
    os.makedirs(broken)
    with open(f"{broken}/part-00000.txt", "w") as f:
        f.write("2016\t1\n")
    run = BT.run_report_batch(trades, root, ("year_count_report",))
    assert run.written == ["year_count_report"]
    lines = [r.value for r in spark.read.text(f"{root}/year_count_report").collect()]
    assert lines == [" 2016\t1", "02016\t1", "2014\t1", "2015\t3", "2016\t10"]
    assert os.path.exists(f"{broken}/part-00000.txt")
