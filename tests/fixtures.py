"""Small hand-made trade files with the dirt the reports must handle (all rows made up)."""

from pyspark.sql import DataFrame, SparkSession

# 22 lines: header, case, padding and quote variants, short and blank lines,
# empty fields, a decimal comma, a quoted ';', an extra field and a repeat.
DIRTY_LINES = [
    "country_or_area;year;c2;c3;flow;trade_value;c6;c7;c8;category",
    "Brazil;2016;a;b;Export;100;c;d;e;meat",
    "Brazil;2016;a;b;Import;300;c;d;e;meat",
    "Brazil;2015;a;b;Export;500;c;d;e;grain",
    "BRAZIL;2016;a;b;export;200;c;d;e;grain",
    "Brazil ;2016;a;b; Export;500;c;d;e;meat",
    '"Brazil";2016;a;b;Export;900;c;d;e;meat',
    "Brazil",
    "Brazil;2016;a;b;Export;700;c;d;e;",
    "Brazil;2016;a;b;Export;;c;d;e;meat",
    "Brazil;2016;a;b;Export;1,5;c;d;e;meat",
    "Brazil;;a;b;Export;50;c;d;e;meat",
    ";2016;a;b;Import;40;c;d;e;grain",
    "Brazil;2016;a;country_or_area;Export;5;c;d;e;meat",
    "Brazil;2014;a;b;Re-Export;0;c;d;e;meat",
    "Chile;2016;a;b;Import;-7;c;d;e;fish",
    "Chile;02016;a;b;;-3;c;d;e;fish",
    "Chile; 2016;a;b;Export;9;c;d;e;fish",
    'Chile;2015;a;"x;y";Export;60;c;d;e;fish',
    "Chile;2015;a;b;Export;1.5e7;c;d;e;;extra",
    "",
    "Brazil;2016;a;b;Export;100;c;d;e;meat",
]

# Expected rows of the nine default reports on DIRTY_LINES, in report order.
EXPECTED = {
    "country_count_report": [("Brazil", 13)],
    "year_count_report": [(" 2016", 1), ("02016", 1), ("2014", 1), ("2015", 3), ("2016", 10)],
    "category_count_report": [("e", 1), ("fish", 3), ("grain", 3), ("meat", 9)],
    "flow_count_report": [(" Export", 1), ("Export", 9), ("Import", 3), ("Re-Export", 1), ("export", 1), ('y"', 1)],
    "country_year_mean_report": [("2014", 0.0), ("2015", 500.0), ("2016", 175.0)],
    "country_year_range_report": [("2016", 100.0, 300.0)],
    "country_flow_year_mean_report": [("2015", 500.0), ("2016", 225.0)],
    "country_year_max_sorted_report": [(500.0, "2015"), (500.0, "2016"), (0.0, "2014")],
    "country_year_minmax_report": [
        ("", 2016, 40.0, 40.0),
        ('"Brazil"', 2016, 900.0, 900.0),
        ("BRAZIL", 2016, 200.0, 200.0),
        ("Brazil", 2014, 0.0, 0.0),
        ("Brazil", 2015, 500.0, 500.0),
        ("Brazil", 2016, 5.0, 300.0),
        ("Brazil ", 2016, 500.0, 500.0),
        ("Chile", 2015, 1.5e7, 1.5e7),
        ("Chile", 2016, -7.0, -3.0),
    ],
}

LINES_SCHEMA = "line_id long, file_id long, line_no int, line string"


def lines_frame(spark: SparkSession, lines, file_id: int = 1, first_id: int = 1) -> DataFrame:
    rows = [(first_id + i, file_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def record(country="Brazil", year="2016", flow="Export", value="1", category="meat", commodity="b", code="a"):
    """One ten-field trade line."""
    return ";".join([country, year, code, commodity, flow, value, "c", "d", "e", category])
