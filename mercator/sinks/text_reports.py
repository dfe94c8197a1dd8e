"""Tab-separated text report sinks.

Reports are written as headerless, unquoted text folders. A sorted report is
written from a globally sorted frame, so its part files are in key order.
`single_file` (for small reports) merges the sorted partitions in order into
one part file without another shuffle. Writing fails when the folder
already exists unless another mode is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.functions.text import format_double


def text_of(df: DataFrame, name: str) -> Column:
    """Printed form of a column: doubles in JVM notation (NULL as 'NaN'), others as text."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return format_double(F.col(name))
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def tsv_line(df: DataFrame, cols: list[str]) -> Column:
    """One tab-separated line of the given columns."""
    return F.concat_ws("\t", *[text_of(df, c) for c in cols])


def minmax_label(df: DataFrame, sep: str) -> Column:
    """'Min: x<sep>Max: y' with extremes in JVM notation."""
    return F.concat(
        F.lit("Min: "), text_of(df, "min_value"), F.lit(sep), F.lit("Max: "), text_of(df, "max_value")
    )


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a one-column frame of text lines as a text folder."""
    out = lines.toDF("value")
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_report_tsv(
    df: DataFrame,
    path: str,
    cols: list[str] | None = None,
    order_by: list[str | Column] | None = None,
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write `cols` as 'a<TAB>b' lines, in `order_by` order when given."""
    cols = cols or df.columns
    ordered = df.orderBy(*order_by) if order_by else df
    write_lines(ordered.select(tsv_line(df, cols)), path, mode, single_file)


def write_minmax_report(
    df: DataFrame,
    path: str,
    keys: list[str],
    sep: str,
    order_by: list[str | Column] | None = None,
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write 'key<TAB>...<TAB>Min: x<sep>Max: y' lines."""
    ordered = df.orderBy(*order_by) if order_by else df
    line = F.concat_ws("\t", *[text_of(df, k) for k in keys], minmax_label(df, sep))
    write_lines(ordered.select(line), path, mode, single_file)
