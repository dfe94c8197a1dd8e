from pyspark.sql import functions as F

from mercator.functions import parse_number, parse_year, split_fields, trim_label
from mercator.plans import tables as TB
from mercator.sources import parse_trade_lines
from tests.fixtures import lines_frame


def values(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_numbers_follow_jvm_syntax(spark):
    kept = [" 1 ", "+1", ".5", "1e3", "1d", "0x1p3", "NaN", "Infinity", "-Infinity", "4.9E-324", "1e400", "2.5F"]
    got = values(spark, kept, parse_number)
    assert got[:6] == [1.0, 1.0, 0.5, 1000.0, 1.0, 8.0]
    assert got[6] != got[6] and got[7] == float("inf") and got[8] == float("-inf")
    assert got[9] == 5e-324 and got[10] == float("inf") and got[11] == 2.5
    dropped = ["", "1,5", "1_000", "0x10", "0x1F", "nan", "inf", "infinity", "n/a", "1.2.3", "12 3", " 1"]
    assert values(spark, dropped, parse_number) == [None] * len(dropped)


def test_years_are_sign_and_ascii_digits_in_int_range(spark):
    assert values(spark, ["02016", "+1", "-5", "2016"], parse_year) == [2016, 1, -5, 2016]
    bad = ["", " 1 ", "1.0", "1e3", "2147483648", "FY2016", "２０１６", "2016.0"]
    assert values(spark, bad, parse_year) == [None] * len(bad)


def test_trim_removes_control_characters_and_spaces_only(spark):
    got = values(spark, ["\t Brazil \x01", "Brazil\u00a0", "\ufeffBrazil"], trim_label)
    assert got == ["Brazil", "Brazil\u00a0", "\ufeffBrazil"]


def test_field_split_drops_trailing_empty_fields(spark):
    got = values(spark, ["a;b;;", ";;;", "", "x", 'a;"x;y";c'], lambda c: F.size(split_fields(c)))
    assert got == [2, 0, 0, 1, 4]


def test_parsed_lines_keep_every_row_with_fields_by_position(spark):
    # Made-up lines: a short one, a blank one, one with an extra field.
    lines = ["A;2001;c;d;Export;5;w;q;n;cat;extra", "B;2002", "", "C;2003;c;d;Import;7;;;;"]
    rows = parse_trade_lines(lines_frame(spark, lines)).orderBy("line_id").collect()
    assert [r.n_fields for r in rows] == [11, 2, 0, 6]
    assert rows[0].category == "cat" and rows[1].flow == "" and rows[3].trade_usd == "7"


def test_cleaning_views_on_edge_lines(spark):
    # Made-up lines covering headers with a byte-order mark, padding and quotes.
    lines = [
        "country_or_area;year",
        "\ufeffcountry_or_area;year",
        "x;1;a;country_or_area;f;1;c;d;e;g",
        ' "Brazil" ;2016;a;b; export ;1;c;d;e;g',
        "BRAZIL;2016;a;b;Export;2;c;d;e;",
    ]
    trades = parse_trade_lines(lines_frame(spark, lines))
    assert [r.line_id for r in TB.header_line_removal(trades).collect()] == [4, 5]
    assert sorted(r.line_id for r in TB.header_line_removal(trades, "starts").collect()) == [2, 3, 4, 5]
    assert [tuple(r) for r in TB.short_record_removal(trades).orderBy("line_id").collect()] == [(3, 10), (4, 10)]
    norm = TB.label_normalization(trades, strip_quote_chars=True).orderBy("line_id").collect()
    assert (norm[3].country, norm[3].flow) == ("Brazil", "export")
    assert TB.label_normalization(trades).orderBy("line_id").collect()[3].country == '"Brazil"'
    assert [r.line_id for r in TB.country_filter(trades).collect()] == [5]
    assert [r.line_id for r in TB.country_flow_filter(trades, '"brazil"', "EXPORT").collect()] == [4]
    assert sorted(r.line_id for r in TB.empty_field_removal(trades, [0, 9]).collect()) == [3, 4]


def test_stored_report_lines_drop_unreadable_lines(spark):
    # Made-up stored report lines: repeats, an extra field, a missing value, text.
    rows = [(1, "r", "2016\t5.0"), (2, "r", "2016\t5.0"), (3, "r", "2015\t5.0\tx"), (4, "r", "2014"),
            (5, "r", "2013\tabc"), (6, "r", " 2012 \t 12.0 "), (7, "r", "")]
    stored = spark.createDataFrame(rows, "report_line_id long, report_path string, line string")
    got = [tuple(r) for r in TB.stored_yearly_max_scan(stored).orderBy("report_line_id").collect()]
    assert got == [(1, "r", "2016", 5.0), (2, "r", "2016", 5.0), (3, "r", "2015", 5.0), (6, "r", " 2012 ", 12.0)]
    ranked = [tuple(r) for r in TB.stored_yearly_max_sorted(stored).orderBy("position").collect()]
    assert ranked == [("r", 1, 12.0, " 2012 "), ("r", 2, 5.0, "2015"), ("r", 3, 5.0, "2016")]


def _shortest_jvm_form(x):
    """Shortest round-trip digits, plain for 1e-3 <= |x| < 1e7, else d.dddE<exp>."""
    import math
    from decimal import Decimal

    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0.0"
    digits, exponent = Decimal(repr(abs(x))).normalize().as_tuple()[1:]
    ds = "".join(map(str, digits))
    point = len(ds) + exponent - 1
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if point >= 0:
            return f"{sign}{ds[: point + 1].ljust(point + 1, '0')}.{ds[point + 1:] or '0'}"
        return f"{sign}0.{'0' * (-point - 1)}{ds}"
    return f"{sign}{ds[0]}.{ds[1:] or '0'}E{point}"


def test_doubles_print_in_shortest_jvm_form(spark):
    from mercator.functions import format_double

    xs = [100.0, -7.0, 0.5, 1e-3, 9.99e-4, 1e7, 9999999.0, 1.5e7, 10499818.0, 123456.789,
          0.1 + 0.2, 1e21, -2.5e-8, float("nan"), float("inf"), float("-inf"), 1234567.125, 4.9e-324]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(format_double("x")).collect()]
    # The smallest subnormal prints as the JVM's two-digit form closest to its exact value.
    assert got == [_shortest_jvm_form(x) for x in xs[:-1]] + ["4.9E-324"]
    assert spark.createDataFrame([(None,)], "x double").select(format_double("x")).first()[0] == "NaN"


def test_utc_date_ignores_the_session_time_zone(spark):
    from datetime import datetime, timezone

    from mercator.functions import utc_date

    instant = datetime(2018, 1, 1, 23, 30, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(instant,)], "ts timestamp")
        assert str(df.select(utc_date("ts")).first()[0]) == "2018-01-01"
        assert str(df.select(F.to_date("ts")).first()[0]) == "2018-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
