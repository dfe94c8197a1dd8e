"""Property checks of the line parser and the number grammar on generated input."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercator.functions import parse_number, parse_year
from mercator.sources import parse_trade_lines
from tests.fixtures import lines_frame

FIELD_NAMES = ["country", "year", "comm_code", "commodity", "flow", "trade_usd", "weight_kg",
               "quantity_name", "quantity", "category"]

# Made-up line fragments: separators, quotes, spaces, tabs and letters.
line_text = st.text(alphabet=st.sampled_from(list(';;;ab "\t É1')), max_size=40)

number_token = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,3}\.?[0-9]{0,3}([eE][+-]?[0-9]{1,3})?[dDfF]?[ \t]?\Z"),
    st.from_regex(r"\A[+-]?0[xX][0-9a-fA-F]{0,2}\.?[0-9a-fA-F]{0,2}([pP][+-]?[0-9]{1,2})?\Z"),
    st.sampled_from(["NaN", "+NaN", "-Infinity", "Infinity", "nan", "inf", "-inf", "1_000", "1,5", "", " ",
                     "12d", "0x1p3", "1e400", "-1e-400", ".", "e5", "1.2.3", " 1", "1 "]),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+-xXpPdDfFaN ")), max_size=8),
)


def python_split(line):
    fields = line.rstrip(";").split(";") if line.rstrip(";") else []
    return len(fields), [fields[i] if i < len(fields) else "" for i in range(10)]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, min_size=50, max_size=200))
def test_fields_and_count_match_a_plain_split(spark, lines):
    parsed = parse_trade_lines(lines_frame(spark, lines), typed=False).orderBy("line_id").collect()
    for row, line in zip(parsed, lines):
        n, fields = python_split(line)
        assert row.n_fields == n
        assert [row[name] for name in FIELD_NAMES] == fields


def jvm_parse(spark, text):
    """The JVM's own double parse of a token (after its own whitespace trim), None if it rejects it."""
    try:
        return float(spark.sparkContext._jvm.java.lang.Double.parseDouble(text))
    except Exception:  # the JVM's NumberFormatException, as raised through py4j
        return None


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_token, min_size=80, max_size=120))
def test_number_parse_equals_the_jvm(spark, tokens):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_number(F.col("t"))).collect()]
    for token, value in zip(tokens, got):
        expected = jvm_parse(spark, token)
        if expected is None or value is None:
            assert value is None and expected is None, token
        elif math.isnan(expected):
            assert math.isnan(value), token
        else:
            assert value == expected, token


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.from_regex(r"\A[+-]?[0-9]{1,12}\Z"), st.text(alphabet=st.sampled_from(list("0123456789+- .")), max_size=6)), min_size=50, max_size=150))
def test_year_parse_equals_a_strict_int_parse(spark, tokens):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_year(F.col("t"))).collect()]
    for token, value in zip(tokens, got):
        body = token[1:] if token[:1] in "+-" else token
        ok = body.isascii() and body.isdigit() and -(2**31) <= int(token) < 2**31 if body else False
        assert value == (int(token) if ok else None), token
