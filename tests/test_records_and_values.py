"""Current records, unit values, shares and completeness on small rows made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mercator.plans import records, shares, unit_values
from mercator.plans.completeness import delivery_completeness
from mercator.sinks.versioned import VersionedTable
from mercator.sources import parse_trade_lines
from tests.fixtures import lines_frame, record


def _priced(code, value, weight):
    return ";".join(["Chile", "2016", code, "b", "Export", value, weight, "d", "e", "meat"])


def _arrived(spark, lines, file_id, arrived_at):
    """Lines whose ids continue from file to file."""
    frame = lines_frame(spark, lines, file_id, 100 * file_id)
    return parse_trade_lines(frame.withColumn("arrived_at", F.lit(arrived_at).cast("timestamp")))


def test_latest_arrival_is_current_and_merges_in_any_order(spark, scratch):
    files = [
        _arrived(spark, [record(value="1"), record(value="2"), record(country=" BRAZIL", value="3"), "country_or_area;x"], 1, datetime(2018, 1, 5)),
        _arrived(spark, [record(value="4"), record(flow="Import", value="5"), record(value="n/a")], 2, datetime(2018, 1, 1)),
        _arrived(spark, [record(value="6"), record(year="2017", value="7")], 3, None),
    ]
    # Of file 1 the line with the largest id counts; the file without arrival is earliest.
    expected = [("brazil", "2016", "a", "export", 102, 3.0, 5), ("brazil", "2016", "a", "import", 201, 5.0, 1), ("brazil", "2017", "a", "export", 301, 7.0, 1)]
    for nth, order in enumerate(([0, 1, 2], [2, 1, 0])):
        store = VersionedTable(spark, f"{scratch}/{nth}", records.RECORD_KEYS)
        for k in order:
            assert records.merge_records(store, files[k])
        assert sorted(map(tuple, records.current_records(store).collect())) == expected
        assert not records.merge_records(store, files[0].limit(0))


def test_prices_far_from_the_median_and_missing_weights(spark):
    lines = [
        *(_priced("a", v, "1") for v in ("2", "4", "6", "8")),  # median 5 with the next two
        _priced("a", "51", "1"), _priced("a", "0.5", "1"),
        _priced("b", "10", "1"), _priced("b", "100", "1"), _priced("b", "1", "1"),  # exactly on the bounds
        _priced("c", "7", ""), _priced("c", "7", "0"), _priced("a", "20", " "), _priced("a", "-20", ""), _priced("a", "NaN", ""),
        _priced("a", "9", "1e400"), _priced("", "9", "1"),
    ]
    trades = parse_trade_lines(lines_frame(spark, lines))
    outliers = unit_values.unit_value_outliers(trades).collect()
    assert sorted(map(tuple, outliers)) == [(5, "a", 51.0, 5.0, 10.2)]
    assert {r.line_id for r in unit_values.unit_value_outliers(trades, factor=2).collect()} == {1, 5, 6, 8, 9}
    weights = unit_values.missing_weight_estimates(trades).collect()
    assert sorted(map(tuple, weights)) == [(10, "c", 7.0, None, None), (12, "a", 20.0, 5.0, 4.0)]


def test_shares_and_advantage(spark):
    lines = [
        record("A", category="x", value="30"), record("a ", category="y", value="10"), record("A", category="y", value="NaN"),
        record("B", category="x", value="10"), record("B", category="y", value="50", flow=" EXPORT"),
        record("C", category="x", value="5", flow="Import"), record("D", category="x", value="5"), record("D", category="y", value="-5"),
    ]
    trades = parse_trade_lines(lines_frame(spark, lines))
    found = {(r.country_key, r.category): r.share for r in shares.category_value_share(trades).collect()}
    assert found == {("a", "x"): 0.75, ("a", "y"): 0.25, ("b", "x"): 10 / 60, ("b", "y"): 50 / 60, ("c", "x"): 1.0, ("d", "x"): None, ("d", "y"): None}
    rca = {(r.country_key, r.category): r.rca for r in shares.revealed_comparative_advantage(trades).collect()}
    assert rca == {
        ("a", "x"): pytest.approx(0.75 / 0.45), ("a", "y"): pytest.approx(0.25 / 0.55),
        ("b", "x"): pytest.approx(10 / 60 / 0.45), ("b", "y"): pytest.approx(50 / 60 / 0.55), ("d", "x"): None, ("d", "y"): None,
    }


def test_every_known_delivery_is_compared_with_its_latest_note(spark):
    lines = lines_frame(spark, ["a", "", "a"], 1).unionByName(lines_frame(spark, ["b"], 4, 10))
    files = spark.createDataFrame([(1, "p1", None), (2, "p2", "office")], "file_id long, path string, delivered_by string")
    early, late = datetime(2018, 1, 1), datetime(2018, 1, 2)
    notes = [(1, 1, 9, early), (2, 1, 5, late), (3, 1, 4, late), (4, 1, None, datetime(2019, 1, 1)), (5, 3, 7, early), (6, 4, None, early)]
    notes = spark.createDataFrame(notes, "note_id long, file_id long, announced_lines long, sent_at timestamp")
    got = sorted(map(tuple, delivery_completeness(lines, files, notes).collect()))
    assert got == [(1, "p1", None, 4, 3, 1), (2, "p2", "office", None, 0, None), (3, None, None, 7, 0, 7), (4, None, None, None, 1, None)]
