"""All-country tables, cleaning views and stored-report views of the trade lines.

Each function takes parsed trade lines (or stored report lines) and returns
a typed DataFrame. Aggregates group once with a map-side partial aggregate,
so a country that holds a large share of all lines never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.functions.text import FIELD_NAMES, format_double, is_header, strip_quotes, trim_label, utc_date
from mercator.operators import admission as A
from mercator.operators.aggregates import count_by, max_by_key, value_summary_by
from mercator.operators.filters import filter_country, filter_country_flow, filter_country_year
from mercator.operators.ordering import position_within, with_global_position
from mercator.plans.reports import minmax_order, country_year_max_sorted_report, country_year_minmax_report
from mercator.sinks.text_reports import minmax_label, text_of, write_lines
from mercator.sources.report_text import parse_report_lines

# ---------------------------------------------------------------- cleaning views


def ingest(trades: DataFrame, files: DataFrame, output: str | None = None) -> DataFrame:
    """Every line with its ten positional fields, field count and file arrival time.

    `files` holds one row per file_id; a left join keeps lines of unknown
    files. When `output` is given the typed table is stored as Parquet and read back.
    """
    result = trades.join(files.select("file_id", "arrived_at"), "file_id", "left").select(
        "line_id", "file_id", "arrived_at", "n_fields", *FIELD_NAMES
    )
    if output:
        result.write.mode("errorifexists").parquet(output)
        return trades.sparkSession.read.schema(result.schema).parquet(output)
    return result


def header_line_removal(trades: DataFrame, match: str = "contains") -> DataFrame:
    """Lines kept after dropping headers by token containment or prefix."""
    return trades.filter(~is_header("line", match)).select("line_id", "line")


def short_record_removal(trades: DataFrame, min_fields: int = A.MIN_FIELDS) -> DataFrame:
    """Lines with at least `min_fields` fields after trailing empties are dropped."""
    return trades.filter(A.long_enough(min_fields)).select("line_id", "n_fields")


def empty_field_removal(trades: DataFrame, required: Iterable[int] = (0, 1, 5)) -> DataFrame:
    """Lines whose required field positions are not empty (checked before trimming)."""
    names = [FIELD_NAMES[i] for i in sorted(set(required))]
    return trades.filter(A.not_empty(*names)).select("line_id")


def label_normalization(trades: DataFrame, strip_quote_chars: bool = False) -> DataFrame:
    """Country and flow labels with quotes optionally removed, then trimmed."""

    def norm(c: str):
        col = strip_quotes(F.col(c)) if strip_quote_chars else F.col(c)
        return trim_label(col).alias(c)

    return trades.select("line_id", norm("country"), norm("flow"))


def value_coercion(trades: DataFrame) -> DataFrame:
    """Lines whose field 5 is a number, with the value as a double."""
    return trades.select("line_id", A.value().alias("trade_value")).filter(
        F.col("trade_value").isNotNull()
    )


def year_coercion(trades: DataFrame) -> DataFrame:
    """Lines whose field 1 is an integer year, with the year as an int."""
    return trades.select("line_id", A.year_int().alias("year")).filter(F.col("year").isNotNull())


def country_filter(trades: DataFrame, country: str = A.DEFAULT_COUNTRY) -> DataFrame:
    return filter_country(trades, country).select("line_id")


def country_year_filter(trades: DataFrame, country: str = A.DEFAULT_COUNTRY, year: str = A.DEFAULT_YEAR) -> DataFrame:
    return filter_country_year(trades, country, year).select("line_id")


def country_flow_filter(trades: DataFrame, country: str = A.DEFAULT_COUNTRY, flow: str = A.DEFAULT_FLOW) -> DataFrame:
    return filter_country_flow(trades, country, flow).select("line_id")


# ---------------------------------------------------------------- all-country tables


def country_counts_all(trades: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One-country count for every country at once, keyed by the normalised name.

    `country_count_report(c)` equals the row whose key is `lower(c)`.
    """
    keyed = trades.filter(A.country_count_base()).select(A.country_count_key().alias("country_key"))
    if not keep_empty:
        keyed = keyed.filter(F.col("country_key") != "")
    return count_by(keyed, "country_key")


def country_year_means_all(trades: DataFrame) -> DataFrame:
    """Mean per (lower-cased untrimmed country, raw year) under the one-country mean rules."""
    admitted = trades.filter(A.value_base("country", "year", "trade_usd")).select(
        F.lower("country").alias("country_key"), "year", A.value().alias("v")
    )
    return admitted.groupBy("country_key", "year").agg(
        F.count("v").alias("n_values"), F.avg("v").alias("avg_value")
    )


def country_flow_year_means_all(trades: DataFrame) -> DataFrame:
    """Mean per (trimmed country, trimmed flow, raw year), both labels lower-cased."""
    admitted = trades.filter(A.value_base("country", "year", "flow", "trade_usd")).select(
        A.trimmed_key("country").alias("country_key"),
        A.trimmed_key("flow").alias("flow_key"),
        "year",
        A.value().alias("v"),
    )
    return admitted.groupBy("country_key", "flow_key", "year").agg(
        F.count("v").alias("n_values"), F.avg("v").alias("avg_value")
    )


def max_order():
    """Highest maximum first (NULL last), then year text in byte order."""
    return [F.col("max_value").desc_nulls_last(), F.col("year").asc()]


def country_year_max_all(trades: DataFrame) -> DataFrame:
    """Yearly maximum of every trimmed, lower-cased country."""
    admitted = trades.filter(A.value_base("country", "year", "trade_usd")).select(
        A.trimmed_key("country").alias("country_key"), "year", A.value().alias("trade_value")
    )
    return max_by_key(admitted, "country_key", "year")


def country_year_max_ranked(trades: DataFrame) -> DataFrame:
    """Yearly maxima of every country, positioned within the country, highest first.

    The window runs over the aggregated rows, one small group per country.
    """
    yearly = country_year_max_all(trades)
    return position_within(yearly, ["country_key"], max_order()).select(
        "country_key", "year", "max_value", "position"
    )


def year_category_counts(trades: DataFrame) -> DataFrame:
    """Records per (raw year, raw category)."""
    admitted = trades.filter(
        A.no_header_token() & A.long_enough() & A.not_empty("year", "category")
    )
    return count_by(admitted, "year", "category")


def country_year_flow_counts(trades: DataFrame) -> DataFrame:
    """Records per (trimmed lower country, raw year, trimmed lower flow)."""
    admitted = trades.filter(
        A.no_header_token() & A.long_enough() & A.not_empty("country", "year", "flow")
    )
    return count_by(
        admitted,
        A.trimmed_key("country").alias("country_key"),
        "year",
        A.trimmed_key("flow").alias("flow_key"),
    ).select("country_key", "year", "flow_key", "n_transactions")


def top_countries_by_count(trades: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most records, ranked; ties broken by the key.

    `orderBy(...).limit(k)` plans a per-partition top-k, so only k rows per
    partition reach the final merge.
    """
    top = country_counts_all(trades).orderBy(F.col("n_transactions").desc(), F.col("country_key").asc()).limit(k)
    return position_within(
        top.withColumn("__all", F.lit(0)),
        ["__all"],
        [F.col("n_transactions").desc(), F.col("country_key").asc()],
        name="rank",
    ).select("rank", "country_key", "n_transactions")


def trade_balance_by_country_year(trades: DataFrame) -> DataFrame:
    """Export total, import total and balance per (trimmed lower country, raw year)."""
    flow_key = A.trimmed_key("flow")
    admitted = trades.filter(
        A.value_base("country", "year", "flow", "trade_usd") & flow_key.isin("export", "import")
    ).select(
        A.trimmed_key("country").alias("country_key"),
        "year",
        flow_key.alias("flow_key"),
        A.value().alias("v"),
    )
    zero = F.lit(0.0)
    return (
        admitted.groupBy("country_key", "year")
        .agg(
            F.sum(F.when(F.col("flow_key") == "export", F.col("v")).otherwise(zero)).alias("export_value"),
            F.sum(F.when(F.col("flow_key") == "import", F.col("v")).otherwise(zero)).alias("import_value"),
        )
        .withColumn("balance", F.col("export_value") - F.col("import_value"))
    )


# Characters that do not make a line a record: separators and code points up to U+0020.
_CONTENT_PATTERN = r"[^;\x00-\x20]"


def duplicate_trade_lines(lines: DataFrame) -> DataFrame:
    """Record texts delivered more than once, byte for byte, across all files.

    One distinct aggregate: Spark shuffles on (line, file_id) first, so even
    a line repeated very often is pre-combined before its final group. A
    fingerprint pre-pass does not pay here: with a few percent of lines
    repeating, the candidate set grows with the data and could not be
    broadcast, so it would only add a scan.
    """
    records = lines.filter(~is_header("line") & F.col("line").rlike(_CONTENT_PATTERN))
    return (
        records.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_id").alias("n_files"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("copies") >= 2)
    )


def country_spelling_variants(trades: DataFrame) -> DataFrame:
    """Raw spellings of country names that share one normalised key, when there are several."""
    keyed = trades.filter(A.country_count_base()).select(
        A.country_count_key().alias("country_key"), F.col("country").alias("spelling")
    )
    spellings = count_by(keyed.filter(F.col("country_key") != ""), "country_key", "spelling")
    # A country has few spellings, so its window is small.
    known = F.count(F.lit(1)).over(Window.partitionBy("country_key"))
    return spellings.select("country_key", "spelling", F.col("n_transactions").alias("n_lines"), known.alias("__k")).filter("__k >= 2").drop("__k")


def deduplicated_year_counts(trades: DataFrame) -> DataFrame:
    """Per raw year: distinct admitted record texts and all admitted lines."""
    admitted = trades.filter(A.admits_year_count())
    return admitted.groupBy("year").agg(
        F.count_distinct("line").alias("n_records"), F.count(F.lit(1)).alias("n_lines")
    )


def minmax_admitted(trades: DataFrame) -> DataFrame:
    """(country, integer year, value) of lines admitted by the all-country range rule."""
    return trades.filter(A.admits_country_year_minmax()).select(
        "country", A.year_int().alias("year"), A.value().alias("trade_value")
    )


def country_year_value_summary(trades: DataFrame) -> DataFrame:
    """Count, total, mean, min and max per raw country and integer year."""
    return value_summary_by(minmax_admitted(trades), "country", "year")


def country_year_flow_value_summary(trades: DataFrame) -> DataFrame:
    """Count, total, mean, min and max value per (trimmed lower country, trimmed lower flow, raw year).

    Admission is that of the flow mean report: no header token, ten fields,
    country, year, flow and value non-empty, value a number.
    """
    admitted = trades.filter(A.value_base("country", "year", "flow", "trade_usd")).select(
        A.trimmed_key("country").alias("country_key"),
        A.trimmed_key("flow").alias("flow_key"),
        "year",
        A.value().alias("trade_value"),
    )
    return value_summary_by(admitted, "country_key", "flow_key", "year")


def file_year_mix(trades: DataFrame) -> DataFrame:
    """Per delivered file: usable lines, its most frequent integer year and that year's share.

    A file mostly holds one year; a low share points at a mixed or mislabeled
    delivery. Usable means admitted by the all-country range rule; ties go to
    the smaller year. The window runs over (file, year) counts, one small
    group per file.
    """
    per_year = (
        trades.filter(A.admits_country_year_minmax())
        .groupBy("file_id", A.year_int().alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = position_within(per_year, ["file_id"], [F.col("n").desc(), F.col("year").asc()], "__rank")
    totals = per_year.groupBy("file_id").agg(F.sum("n").alias("n_used"), F.count(F.lit(1)).alias("n_years"))
    return (
        ranked.filter(F.col("__rank") == 1)
        .join(totals, "file_id")
        .select(
            "file_id",
            F.col("n_used").cast("long").alias("n_used"),
            F.col("n_years").cast("int").alias("n_years"),
            F.col("year").alias("main_year"),
            (F.col("n") / F.col("n_used")).alias("main_share"),
        )
    )


def country_year_value_change(trades: DataFrame) -> DataFrame:
    """Total value per raw country and integer year, with the change from its previous year.

    Lines are those of the all-country range rule, finite values only. The
    previous year is the country's closest earlier year with data; the window
    runs over the aggregated (country, year) rows, one small group per country.
    """
    finite = minmax_admitted(trades).filter(
        ~F.isnan("trade_value") & (F.abs("trade_value") != F.lit(float("inf")))
    )
    totals = finite.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("trade_value").alias("total_value")
    )
    by_year = Window.partitionBy("country").orderBy("year")
    prev_total = F.lag("total_value").over(by_year)
    with_prev = totals.withColumns({"previous_year": F.lag("year").over(by_year), "previous_total": prev_total})
    change = F.col("total_value") - F.col("previous_total")
    return with_prev.select(
        "country",
        "year",
        "n_values",
        "total_value",
        "previous_year",
        change.alias("change"),
        F.when(F.col("previous_total") != 0, change / F.col("previous_total")).alias("relative_change"),
    )


def top_commodities_by_country(trades: DataFrame, k: int = 5) -> DataFrame:
    """The k commodity codes with the largest total value per trimmed, lower-cased country.

    Lines follow the one-country mean rules plus a non-empty code, finite
    values only; ties go to the smaller code. The rank filter lets Spark keep
    only the top k per country in each partition before the shuffle.
    """
    used = trades.filter(A.value_base("country", "year", "comm_code", "trade_usd")).filter(
        ~F.isnan("trade_value") & (F.abs("trade_value") != F.lit(float("inf")))
    )
    totals = used.groupBy(A.trimmed_key("country").alias("country_key"), "comm_code").agg(
        F.sum("trade_value").alias("total_value"), F.count(F.lit(1)).alias("n_values")
    )
    ranked = position_within(
        totals, ["country_key"], [F.col("total_value").desc(), F.col("comm_code").asc()], name="rank"
    )
    return ranked.filter(F.col("rank") <= k).select("country_key", "rank", "comm_code", "total_value", "n_values")


def file_arrival_lag(trades: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file of known arrival: days from the end of the year it mostly holds to its arrival.

    The main year is that of `file_year_mix`; the lag counts days from
    31 December of that year to the file's UTC arrival date (negative when a
    file arrives before its year is over). Years outside 1..9999 have no
    calendar date and give a NULL lag.
    """
    known = files.filter(F.col("arrived_at").isNotNull()).select("file_id", "arrived_at")
    year = F.col("main_year")
    year_end = F.when(year.between(1, 9999), F.make_date(year, F.lit(12), F.lit(31)))
    return (
        file_year_mix(trades)
        .join(known, "file_id")
        .select(
            "file_id",
            "arrived_at",
            "main_year",
            F.datediff(utc_date("arrived_at"), year_end).alias("lag_days"),
        )
    )


# ---------------------------------------------------------------- stored reports


def stored_yearly_max_scan(stored: DataFrame) -> DataFrame:
    """Stored 'year<TAB>max' lines as typed rows; unreadable lines dropped."""
    return parse_report_lines(stored).select("report_line_id", "report_path", "year", "max_value")


def stored_yearly_max_sorted(stored: DataFrame, output: str | None = None) -> DataFrame:
    """Each stored report's distinct (max, year) pairs, highest first (NaN last), positioned.

    With `output`, each report is written as 'max<TAB>year' lines into its
    own `report_path=...` folder.
    """
    pairs = stored_yearly_max_scan(stored).select("report_path", "max_value", "year").distinct()
    order = [F.isnan("max_value").asc(), F.col("max_value").desc(), F.col("year").asc()]
    result = position_within(pairs, ["report_path"], order).select(
        "report_path", "position", "max_value", "year"
    )
    if output:
        lines = result.orderBy("report_path", "position").select(
            "report_path", F.concat_ws("\t", text_of(result, "max_value"), F.col("year")).alias("value")
        )
        lines.write.mode("errorifexists").partitionBy("report_path").text(output)
    return result


# ---------------------------------------------------------------- rendered report lines


def minmax_report_lines(trades: DataFrame, output: str | None = None) -> DataFrame:
    """The all-country range report as its stored 'country<TAB>year<TAB>Min: x<TAB>Max: y' lines."""
    report = country_year_minmax_report(trades)
    line = F.concat_ws("\t", F.col("country"), F.col("year").cast("string"), minmax_label(report, "\t"))
    numbered = with_global_position(report.select("country", "year", line.alias("line")), minmax_order())
    result = numbered.select("position", "line")
    if output:
        write_lines(result.orderBy("position").select("line"), output)
    return result


def year_max_report_lines(trades: DataFrame, country: str = A.DEFAULT_COUNTRY, output: str | None = None) -> DataFrame:
    """One country's sorted yearly maximum report as its stored 'max<TAB>year' lines."""
    report = country_year_max_sorted_report(trades, country)
    line = F.concat_ws("\t", format_double(F.col("max_value")), F.col("year"))
    numbered = with_global_position(report.select("max_value", "year", line.alias("line")), max_order())
    result = numbered.select("position", "line")
    if output:
        write_lines(result.orderBy("position").select("line"), output)
    return result
