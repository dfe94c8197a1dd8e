"""Table-cleaning operators over parsed trade lines.

Each takes and returns a DataFrame and drops rows silently, the way the
reports treat dirty input. They are narrow transformations: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.functions.text import is_header, parse_number, parse_year, strip_quotes, trim_label
from mercator.operators.admission import not_empty


def drop_header_rows(df: DataFrame, match: str = "contains", line_col: str = "line") -> DataFrame:
    """Drop lines holding the header token anywhere ('contains') or at the start ('starts')."""
    return df.filter(~is_header(line_col, match))


def drop_short_records(df: DataFrame, min_fields: int = 10) -> DataFrame:
    """Keep records with at least `min_fields` fields after trailing empties are dropped."""
    return df.filter(F.col("n_fields") >= min_fields)


def drop_empty_required(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where a required field is the empty string; a lone space passes."""
    return df.filter(not_empty(*cols))


def normalize_labels(df: DataFrame, cols: Iterable[str], strip_quote_chars: bool = False) -> DataFrame:
    """Optionally remove every '"', then trim characters up to U+0020; case is kept."""
    out = {}
    for c in cols:
        col = strip_quotes(F.col(c)) if strip_quote_chars else F.col(c)
        out[c] = trim_label(col)
    return df.withColumns(out)


def coerce_value_or_drop(df: DataFrame, src: str = "trade_usd", dst: str = "trade_value") -> DataFrame:
    """Type the measure as a double and drop rows whose text is not a number."""
    return df.withColumn(dst, parse_number(F.col(src))).filter(F.col(dst).isNotNull())


def coerce_year_or_drop(df: DataFrame, src: str = "year", dst: str = "year") -> DataFrame:
    """Type the year as an int and drop rows whose text is not a sign plus ASCII digits in range."""
    return df.withColumn(dst, parse_year(F.col(src))).filter(F.col(dst).isNotNull())
