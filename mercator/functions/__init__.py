"""Column expressions shared by every trade job."""

from mercator.functions.text import (
    FIELD_NAMES,
    FIELD_SEP,
    HEADER_TOKEN,
    NUMBER_PATTERN,
    TRIM_CHARS,
    YEAR_PATTERN,
    field_at,
    field_count,
    first_field,
    format_double,
    is_header,
    lower_eq,
    non_nan,
    parse_number,
    parse_year,
    split_fields,
    strip_quotes,
    trim_label,
    utc_date,
)

__all__ = [
    "FIELD_NAMES",
    "FIELD_SEP",
    "HEADER_TOKEN",
    "NUMBER_PATTERN",
    "TRIM_CHARS",
    "YEAR_PATTERN",
    "field_at",
    "field_count",
    "first_field",
    "format_double",
    "is_header",
    "lower_eq",
    "non_nan",
    "parse_number",
    "parse_year",
    "split_fields",
    "strip_quotes",
    "trim_label",
    "utc_date",
]
