"""Row admission of the nine trade reports, one predicate per report.

The reports disagree about which lines are valid (header by containment or by
prefix, required fields, trimming, case, number syntax), so each report keeps
its own rule. All predicates run over the output of `parse_trade_lines`
(typed, for the rules that look at the value or the integer year) and are
plain Column expressions inside the scan's code-generated stage; the header
test reaches the Parquet reader as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercator.functions.text import lower_eq, strip_quotes, trim_label

DEFAULT_COUNTRY = "Brazil"
DEFAULT_YEAR = "2016"
DEFAULT_FLOW = "Export"
MIN_FIELDS = 10


def value() -> Column:
    """Trade value as a double, NULL when field 5 is not a number (typed parse)."""
    return F.col("trade_value")


def year_int() -> Column:
    """Year as an int, NULL when field 1 is not a sign plus ASCII digits in range (typed parse)."""
    return F.col("year_int")


def no_header_token() -> Column:
    """The line does not contain the header token anywhere."""
    return ~F.col("header_anywhere")


def no_header_prefix() -> Column:
    """The line does not start with the header token."""
    return ~F.col("header_prefix")


def not_empty(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return cond


def long_enough(min_fields: int = MIN_FIELDS) -> Column:
    return F.col("n_fields") >= min_fields


def country_count_key() -> Column:
    """Country as the one-country count compares it: quotes removed, trimmed, lower case."""
    return F.lower(trim_label(strip_quotes(F.col("country"))))


def trimmed_key(col: str) -> Column:
    """A label trimmed of characters up to U+0020 and lower-cased; quotes kept."""
    return F.lower(trim_label(F.col(col)))


def country_count_base() -> Column:
    """Lines the one-country count looks at: no header token, non-empty first field."""
    return no_header_token() & not_empty("country")


def admits_country_count(country: str = DEFAULT_COUNTRY) -> Column:
    return country_count_base() & (country_count_key() == F.lower(F.lit(country)))


def admits_key_count(key: str) -> Column:
    """Per-key count rule (year, category or flow): ten fields and a non-empty key."""
    return no_header_token() & long_enough() & not_empty(key)


def admits_year_count() -> Column:
    return admits_key_count("year")


def admits_category_count() -> Column:
    return admits_key_count("category")


def admits_flow_count() -> Column:
    return admits_key_count("flow")


def value_base(*required: str) -> Column:
    """No header token, ten fields, required fields non-empty, field 5 a number."""
    return (
        no_header_token()
        & long_enough()
        & not_empty(*required)
        & value().isNotNull()
    )


def admits_country_year_mean(country: str = DEFAULT_COUNTRY) -> Column:
    """Mean per year for one country; the country is compared untrimmed."""
    return value_base("country", "year", "trade_usd") & lower_eq(F.col("country"), country)


def admits_country_year_range(
    country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR
) -> Column:
    """Range for one country and one year text; no trimming, year compared as text."""
    return admits_country_year_mean(country) & (F.col("year") == F.lit(year))


def admits_country_flow_year_mean(
    country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> Column:
    """Mean per year for one country and flow, both labels trimmed."""
    return (
        value_base("country", "year", "flow", "trade_usd")
        & (trimmed_key("country") == F.lower(F.lit(country)))
        & (trimmed_key("flow") == F.lower(F.lit(flow)))
    )


def admits_country_year_max(country: str = DEFAULT_COUNTRY) -> Column:
    """Yearly maximum for one country, country trimmed."""
    return value_base("country", "year", "trade_usd") & (
        trimmed_key("country") == F.lower(F.lit(country))
    )


def admits_country_year_minmax() -> Column:
    """All-country range rule: header by prefix, ten fields, integer year, numeric value."""
    return (
        no_header_prefix()
        & long_enough()
        & year_int().isNotNull()
        & value().isNotNull()
    )


def minmax_rejection_reason() -> Column:
    """First rule of the all-country range report that a line fails, NULL if none."""
    return (
        F.when(F.col("header_prefix"), F.lit("header"))
        .when(~long_enough(), F.lit("short"))
        .when(year_int().isNull(), F.lit("bad_year"))
        .when(value().isNull(), F.lit("bad_value"))
    )
