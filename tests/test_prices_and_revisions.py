"""Price indices, codebook, fitness, revisions and verified totals on small rows made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mercator.plans import records
from mercator.plans.codebook import commodity_codebook
from mercator.plans.fitness import country_export_fitness
from mercator.plans.price_index import trade_price_index
from mercator.plans.verified import held_back_deliveries, verified_trade_totals
from mercator.sources import parse_trade_lines
from tests.fixtures import LINES_SCHEMA, lines_frame, record


def _sold(year, code, value, weight, country="Chile"):
    return ";".join([country, year, code, "b", "Export", value, weight, "d", "e", "meat"])


def test_price_and_volume_parts_of_a_change(spark):
    lines = [
        _sold("2015", "a", "10", "10"), _sold("2015", "b", "20", "10"), _sold("2015", "c", "99", "1"),
        # Prices double, volumes stay; code c is gone and d is new.
        _sold("02016", "a", "15", "8", " CHILE"), _sold("2016", "a", "5", "2"), _sold("2016", "b", "40", "10"), _sold("2016", "d", "7", "1"),
        # Prices stay, volumes triple. 2019 has no year before.
        _sold("2017", "a", "60", "30"), _sold("2017", "b", "120", "30"), _sold("2019", "a", "1", "1"),
        _sold("2017", "a", "NaN", "1"), _sold("2017", "a", "5", "0"), _sold("2017", "a", "-5", "1"), _sold("2147483647", "a", "1", "1"),
    ]
    got = {r.year: tuple(r) for r in trade_price_index(parse_trade_lines(lines_frame(spark, lines))).collect()}
    assert set(got) == {2016, 2017}
    ratio = ((2 * 10 + 4 * 10) / 30 * 60 / (10 + 2 * 10)) ** 0.5
    assert got[2016] == ("chile", "export", 2016, 2, pytest.approx(ratio), pytest.approx(2 / ratio))
    assert got[2017] == ("chile", "export", 2017, 2, pytest.approx(1), pytest.approx(3))


def test_usual_description_and_category_of_a_code(spark):
    lines = [
        record(code="1", commodity="pork", category="x"), record(code="1", commodity="pork", category="y"), record(code="1", commodity="Beef", category="y"),
        record(code="1", commodity="Beef", category="x"), record(code="1", commodity="beef", category="y"), record(code="2", commodity=" ", category="x"),
        record(code="1", commodity="", category="x"), record(code="1", commodity="pork", category="x", value="n/a"),
    ]
    got = sorted(map(tuple, commodity_codebook(parse_trade_lines(lines_frame(spark, lines))).collect()))
    assert got == [("1", 5, "Beef", "y", 3, 2), ("2", 1, " ", "x", 1, 1)]


def test_codebook_moves_counted_texts_and_then_codes(spark):
    rows = [(1, 1, 1, record(code="1")), (1, 1, 1, record(code="1")), (2, None, None, None), (3, 1, 2, "Chile;2016;2"), (4, 1, 3, "")]
    found = commodity_codebook(parse_trade_lines(spark.createDataFrame(rows, LINES_SCHEMA)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert list(map(tuple, found.collect())) == [("1", 2, "b", "meat", 1, 1)]
    assert commodity_codebook(parse_trade_lines(lines_frame(spark, [""]))).collect() == []


def test_fitness_equals_a_plain_loop(spark):
    advantages = {"a": "xyz", "b": "xy", "c": "x"}
    rows = [(c, "2016", k, 2.0) for c, ks in advantages.items() for k in ks]
    rows += [("c", "2016", "y", 0.99), ("c", "2016", "z", None), ("d", "2016", "z", float("nan")), ("d", "2017", "z", 1 - 1e-12)]
    got = {(r.country_key, r.year): (r.n_categories, r.fitness)
           for r in country_export_fitness(spark.createDataFrame(rows, "country_key string, year string, category string, rca double")).collect()}
    fit, hard = dict.fromkeys("abc", 1.0), dict.fromkeys("xyz", 1.0)
    for _ in range(20):
        new = {c: sum(hard[k] for k in ks) for c, ks in advantages.items()}
        hard = {k: 1 / sum(1 / fit[c] for c, ks in advantages.items() if k in ks) for k in hard}
        fit = {c: 3 * f / sum(new.values()) for c, f in new.items()}
        hard = {k: 3 * q / sum(hard.values()) for k, q in hard.items()}
    assert got == {**{(c, "2016"): (len(advantages[c]), pytest.approx(fit[c])) for c in "abc"}, ("d", "2017"): (1, 1.0)}


def _delivered(spark, files):
    frames = [lines_frame(spark, lines, k, 100 * k).withColumn("arrived_at", F.lit(at).cast("timestamp")) for k, (at, lines) in files.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


@pytest.mark.parametrize("width", [records.SLICE, 2])
def test_every_change_of_a_value_is_listed(spark, monkeypatch, width):
    monkeypatch.setattr(records, "SLICE", width)
    first, second = datetime(2018, 1, 1), datetime(2018, 1, 2)
    lines = _delivered(spark, {
        1: (second, [record(value="1"), record(value="1.0"), record(value="2"), record(value="NaN"), record(value="NaN")]),
        2: (first, [record(value="-0.0"), record(value="n/a"), record(value="1"), record(flow="Import", value="5")]),
        3: (None, [record(value="0", category="other")]),
    })
    got = sorted(tuple(r)[:1] + tuple(map(str, tuple(r)[5:])) for r in records.value_revisions(parse_trade_lines(lines)).collect())
    assert got == [
        (102, "101", "1.0", "2.0", str(second)), (103, "102", "2.0", "nan", str(second)), (202, "200", "-0.0", "1.0", str(first)),
    ]


def test_incomplete_deliveries_are_held_back(spark):
    early, late = datetime(2018, 1, 1), datetime(2018, 1, 2)
    lines = _delivered(spark, {1: (early, [record(value="1"), record(value="2", code="b")]), 2: (late, [record(value="50")]), 3: (early, [record("Peru", value="NaN")])})
    lines = lines.drop("arrived_at")
    files = spark.createDataFrame([(1, early, "p1", None), (2, late, "p2", None)], "file_id long, arrived_at timestamp, path string, delivered_by string")
    notes = spark.createDataFrame([(1, 1, 9, early), (2, 1, 2, late), (3, 2, 2, early), (4, 2, None, late), (5, 4, 7, early)],
                                  "note_id long, file_id long, announced_lines long, sent_at timestamp")
    held = held_back_deliveries(lines, files, notes)
    assert [(r.file_id, r.missing_lines) for r in held.collect()] == [(2, 1)]
    got = sorted((r.country_key, r.year, r.flow_key, r.n_records, str(r.total_value)) for r in verified_trade_totals(lines, files, held).collect())
    assert got == [("brazil", "2016", "export", 2, "3.0"), ("peru", "2016", "export", 1, "nan")]
