"""Column expressions for positional, semicolon-delimited trade records.

Everything here builds JVM-side `Column` expressions, so the parsing stays
inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token that marks a header line of a delivered trade file.
HEADER_TOKEN = "country_or_area"

# Field separator of a trade record; quotes do not protect it.
FIELD_SEP = ";"

# Positional names of the ten fields of a trade record, in file order.
FIELD_NAMES = (
    "country",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
)

# Characters removed by a label trim: every code point from U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A double in the textual forms a JVM number parser accepts: decimal or
# exponent form with an optional d/f suffix, a hexadecimal float with a
# binary exponent, or exactly NaN / Infinity; all with an optional sign.
NUMBER_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)\z"
)

# An integer year: an optional sign followed only by ASCII digits.
YEAR_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_seps(line: Column | str) -> Column:
    """The line without its trailing separators (trailing empty fields)."""
    return F.rtrim(_col(line), F.lit(FIELD_SEP))


def split_fields(line: Column | str) -> Column:
    """Array of fields, trailing empty fields dropped; empty for a blank record."""
    stripped = strip_trailing_seps(line)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, FIELD_SEP, -1)
    )


def field_count(fields: Column | str) -> Column:
    """Number of fields left after trailing empty fields are dropped."""
    return F.size(_col(fields)).cast("int")


def field_at(fields: Column | str, index: int) -> Column:
    """Field `index` (from 0) of a split record, '' when the record is shorter."""
    return F.coalesce(F.get(_col(fields), F.lit(index)), F.lit(""))


def first_field(line: Column | str) -> Column:
    """Text before the first separator, or the whole line when it has none."""
    return F.substring_index(_col(line), FIELD_SEP, 1)


def trim_label(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (not Unicode spaces)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote."""
    return F.translate(_col(c), '"', "")


def is_header(line: Column | str, match: str = "contains") -> Column:
    """True for header lines: token anywhere ('contains') or at the start ('starts')."""
    if match == "contains":
        return _col(line).contains(HEADER_TOKEN)
    if match == "starts":
        return _col(line).startswith(HEADER_TOKEN)
    raise ValueError(f"match must be 'contains' or 'starts', not {match!r}")


def parse_number(c: Column | str) -> Column:
    """The field as a double, or NULL when it is not a number in JVM syntax.

    Spark's own cast also accepts 'nan', 'inf' and similar spellings, so a
    pattern guard admits exactly the accepted forms before the cast.
    """
    trimmed = trim_label(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_year(c: Column | str) -> Column:
    """The field as a 32-bit int, or NULL unless it is a sign plus ASCII digits in range."""
    col = _col(c)
    return F.when(col.rlike(YEAR_PATTERN), col.try_cast("int"))


def non_nan(c: Column | str) -> Column:
    """The value, with NaN turned into NULL so min/max skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def format_double(c: Column | str) -> Column:
    """JVM notation of a double ('100.0', '1.5E7'); NULL prints as 'NaN'."""
    return F.coalesce(_col(c).cast("string"), F.lit("NaN"))


def lower_eq(c: Column | str, value: str | Column) -> Column:
    """Case-insensitive equality by lower-casing both sides."""
    other = F.lower(value if isinstance(value, Column) else F.lit(value))
    return F.lower(_col(c)) == other


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
