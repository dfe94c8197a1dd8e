"""The public operators composed by hand give the same answers as the reports."""

from mercator.operators.aggregates import count_for_country
from mercator.operators.cleaning import (
    drop_empty_required,
    drop_header_rows,
    normalize_labels,
)
from mercator.operators.filters import filter_country, filter_country_flow, filter_country_year
from mercator.sources import parse_trade_lines
from tests.fixtures import DIRTY_LINES, lines_frame


def test_one_country_count_with_quote_removal(spark):
    trades = parse_trade_lines(lines_frame(spark, DIRTY_LINES), typed=False)
    cleaned = normalize_labels(drop_empty_required(drop_header_rows(trades), ["country"]), ["country"], True)
    assert count_for_country(filter_country(cleaned, "Brazil"), "Brazil").collect() == [("Brazil", 13)]


def test_filters_compare_the_way_the_reports_do(spark):
    trades = parse_trade_lines(lines_frame(spark, DIRTY_LINES), typed=False)
    assert filter_country_year(trades, "brazil", "2016").count() == 8
    assert filter_country_flow(trades, "BRAZIL", "export").count() == 10


def test_duplicate_lines_are_exact(spark):
    from mercator.plans.tables import duplicate_trade_lines

    # Made-up deliveries: repeats across and within files, near copies that differ
    # only in case or spacing, a blank line and a header.
    lines = ["A;1", "A;1", "a;1", "A;1 ", "B;2", "B;2", ";;;", ";;;", "country_or_area;x", "country_or_area;x", "C;3"]
    df = lines_frame(spark, lines, file_id=1).unionByName(lines_frame(spark, ["A;1", "C;3"], file_id=2, first_id=100))
    expected = [("A;1", 3, 2, 1), ("B;2", 2, 1, 5), ("C;3", 2, 2, 11)]
    assert sorted(map(tuple, duplicate_trade_lines(df).collect())) == expected
