"""Runnable jobs over a tables folder.

Each job takes a SparkSession and the folder holding the stored tables
(`trade_lines.parquet`, `trade_files.parquet`, `delivery_notes.parquet`, `report_lines.parquet`,
`report_requests.parquet`), or the path of text files, and returns the job's DataFrame. Jobs that write
reports take an optional output folder; without it they write to a fresh folder under the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.operators import admission as A
from mercator.plans import batch as BT
from mercator.plans import codebook, completeness, delivered, fitness, price_index, records, shares, unit_values, verified
from mercator.plans import incremental as INC
from mercator.plans import ingest as IN
from mercator.plans import quality as QL
from mercator.plans import reports as R
from mercator.plans import requests as Q
from mercator.plans import statistics as ST
from mercator.plans import tables as TB
from mercator.session import scratch_dir, work_dir
from mercator.sinks.intermediate import written
from mercator.sinks.versioned import VersionedTable
from mercator.sources.tables import delivery_notes, report_lines, report_requests, trade_files, trade_lines
from mercator.sources.trade_text import parse_trade_lines


def trades(spark: SparkSession, tables_dir: str, typed: bool = True) -> DataFrame:
    """Parsed trade lines: line_id, file_id, line_no, line, n_fields, ten text fields and,
    when `typed`, trade_value and year_int.

    The typed parse (number and year grammar) is the heavy per-line work, so
    only then is a scan narrower than the cluster spread before parsing.
    """
    return parse_trade_lines(trade_lines(spark, tables_dir, balance=typed), typed=typed)


# ---------------------------------------------------------------- the nine reports


def country_count_report(spark, tables_dir, country=A.DEFAULT_COUNTRY, output=None):
    """Records of one country: quotes removed, trimmed, compared ignoring case."""
    return R.country_count_report(trades(spark, tables_dir, typed=False), country, output or scratch_dir(spark, "country_count_report"))


def year_count_report(spark, tables_dir, output=None):
    """Records per raw year text ('2016', ' 2016' and '02016' are separate rows)."""
    return R.year_count_report(trades(spark, tables_dir, typed=False), output or scratch_dir(spark, "year_count_report"))


def category_count_report(spark, tables_dir, output=None):
    """Records per raw category text."""
    return R.category_count_report(trades(spark, tables_dir, typed=False), output or scratch_dir(spark, "category_count_report"))


def flow_count_report(spark, tables_dir, output=None):
    """Records per raw flow text ('Export' and 'export' are separate rows)."""
    return R.flow_count_report(trades(spark, tables_dir, typed=False), output or scratch_dir(spark, "flow_count_report"))


def country_year_mean_report(spark, tables_dir, country=A.DEFAULT_COUNTRY, output=None):
    """Mean value per raw year for one country (untrimmed, case-insensitive), all flows."""
    return R.country_year_mean_report(trades(spark, tables_dir), country, output or scratch_dir(spark, "country_year_mean_report"))


def country_year_range_report(spark, tables_dir, country=A.DEFAULT_COUNTRY, year=A.DEFAULT_YEAR, output=None):
    """Smallest and largest value of one country in one year text; at most one row."""
    return R.country_year_range_report(trades(spark, tables_dir), country, year, output or scratch_dir(spark, "country_year_range_report"))


def country_flow_year_mean_report(spark, tables_dir, country=A.DEFAULT_COUNTRY, flow=A.DEFAULT_FLOW, output=None):
    """Mean value per raw year for one country and one flow, labels trimmed."""
    return R.country_flow_year_mean_report(trades(spark, tables_dir), country, flow, output or scratch_dir(spark, "country_flow_year_mean_report"))


def country_year_max_sorted_report(spark, tables_dir, country=A.DEFAULT_COUNTRY, output=None, yearly_output=None):
    """Largest value per raw year for one country, highest first, then year text."""
    return R.country_year_max_sorted_report(trades(spark, tables_dir), country, output or scratch_dir(spark, "max_sorted"), yearly_output or scratch_dir(spark, "max_yearly"))


def country_year_minmax_report(spark, tables_dir, output=None):
    """Range per raw country (case-sensitive, may be empty) and integer year."""
    return R.country_year_minmax_report(trades(spark, tables_dir), output or scratch_dir(spark, "country_year_minmax_report"))


# ---------------------------------------------------------------- text files


def delivered_text_reports(
    spark, text_path, output_root=None, reports=BT.REPORTS, country=A.DEFAULT_COUNTRY, year=A.DEFAULT_YEAR, flow=A.DEFAULT_FLOW
):
    """The nine reports, or some, straight from delivered text files, each written to its own folder."""
    root = output_root or scratch_dir(spark, "text-reports")
    return delivered.delivered_text_reports(spark, text_path, root, reports, country, year, flow)


def sort_stored_maxima(spark, report_path, output=None):
    """A stored folder of 'year<TAB>max' lines, highest first."""
    return delivered.sort_stored_maxima(spark, report_path, output)


# ---------------------------------------------------------------- cleaning views


def trade_text_ingest(spark, tables_dir, output=None):
    """Every line with its ten positional fields, field count and file arrival time."""
    return TB.ingest(trades(spark, tables_dir, typed=False), trade_files(spark, tables_dir), output or scratch_dir(spark, "trade_text_ingest"))


def store_typed_trades(spark, tables_dir, output):
    """Parse the delivered lines once into a typed Parquet table at `output` for repeated reports."""
    IN.store_trades(trades(spark, tables_dir), trade_files(spark, tables_dir), output)
    return IN.stored_trades(spark, output)


def header_line_removal(spark, tables_dir, match="contains"):
    """Lines kept after dropping headers by token containment or prefix."""
    return TB.header_line_removal(trade_lines(spark, tables_dir, balance=False), match)


def short_record_removal(spark, tables_dir, min_fields=A.MIN_FIELDS):
    """Lines with at least `min_fields` fields after trailing empties are dropped."""
    return TB.short_record_removal(trades(spark, tables_dir, typed=False), min_fields)


def empty_field_removal(spark, tables_dir, required=(0, 1, 5)):
    """Lines whose required field positions are not empty (checked before trimming)."""
    return TB.empty_field_removal(trades(spark, tables_dir, typed=False), required)


def label_normalization(spark, tables_dir, strip_quotes=False):
    """Country and flow labels with quotes optionally removed, then trimmed."""
    return TB.label_normalization(trades(spark, tables_dir, typed=False), strip_quotes)


def value_coercion(spark, tables_dir):
    """Lines whose field 5 is a number, with the value as a double."""
    return TB.value_coercion(trades(spark, tables_dir))


def year_coercion(spark, tables_dir):
    """Lines whose field 1 is an integer year, with the year as an int."""
    return TB.year_coercion(trades(spark, tables_dir))


def country_filter(spark, tables_dir, country=A.DEFAULT_COUNTRY):
    """Ids of lines whose first field equals the country ignoring case only."""
    return TB.country_filter(trades(spark, tables_dir, typed=False), country)


def country_year_filter(spark, tables_dir, country=A.DEFAULT_COUNTRY, year=A.DEFAULT_YEAR):
    """Ids of lines of one country (ignoring case) and one year compared as exact text."""
    return TB.country_year_filter(trades(spark, tables_dir, typed=False), country, year)


def country_flow_filter(spark, tables_dir, country=A.DEFAULT_COUNTRY, flow=A.DEFAULT_FLOW):
    """Ids of lines of one country and one flow, both trimmed and compared ignoring case."""
    return TB.country_flow_filter(trades(spark, tables_dir, typed=False), country, flow)


# ---------------------------------------------------------------- all-country tables


def country_counts_all(spark, tables_dir):
    """One-country count for every country at once, keyed by the normalised name."""
    return TB.country_counts_all(trades(spark, tables_dir, typed=False))


def country_year_means_all(spark, tables_dir):
    """Mean per (lower-cased untrimmed country, raw year) under the one-country mean rules."""
    return TB.country_year_means_all(trades(spark, tables_dir))


def country_flow_year_means_all(spark, tables_dir):
    """Mean per (trimmed country, trimmed flow, raw year), both labels lower-cased."""
    return TB.country_flow_year_means_all(trades(spark, tables_dir))


def country_year_max_ranked(spark, tables_dir):
    """Yearly maxima of every country, positioned within the country, highest first."""
    return TB.country_year_max_ranked(trades(spark, tables_dir))


def year_category_counts(spark, tables_dir):
    """Records per (raw year, raw category)."""
    return TB.year_category_counts(trades(spark, tables_dir, typed=False))


def country_year_flow_counts(spark, tables_dir):
    """Records per (trimmed lower country, raw year, trimmed lower flow)."""
    return TB.country_year_flow_counts(trades(spark, tables_dir, typed=False))


def top_countries_by_count(spark, tables_dir, k=10):
    """The k countries with most records, ranked; ties broken by the key."""
    return TB.top_countries_by_count(trades(spark, tables_dir, typed=False), k)


def trade_balance_by_country_year(spark, tables_dir):
    """Export total, import total and balance per (trimmed lower country, raw year)."""
    return TB.trade_balance_by_country_year(trades(spark, tables_dir))


def duplicate_trade_lines(spark, tables_dir):
    """Record texts delivered more than once, byte for byte, across all files."""
    return TB.duplicate_trade_lines(trade_lines(spark, tables_dir))


def country_spelling_variants(spark, tables_dir):
    """Raw spellings of country names that share one normalised key, when there are several."""
    return TB.country_spelling_variants(trades(spark, tables_dir, typed=False))


def deduplicated_year_counts(spark, tables_dir):
    """Per raw year: distinct admitted record texts and all admitted lines."""
    return TB.deduplicated_year_counts(trades(spark, tables_dir, typed=False))


def country_year_value_summary(spark, tables_dir):
    """Count, total, mean, min and max per raw country and integer year."""
    return TB.country_year_value_summary(trades(spark, tables_dir))


def country_year_flow_value_summary(spark, tables_dir):
    """Count, total, mean, min and max value per (trimmed lower country, trimmed lower flow, raw year)."""
    return TB.country_year_flow_value_summary(trades(spark, tables_dir))


def file_year_mix(spark, tables_dir):
    """Per delivered file: usable lines, its most frequent integer year and that year's share."""
    return TB.file_year_mix(trades(spark, tables_dir))


def file_arrival_lag(spark, tables_dir):
    """Per delivered file of known arrival: days from the end of the year it mostly holds to its arrival."""
    return TB.file_arrival_lag(trades(spark, tables_dir), trade_files(spark, tables_dir))


def country_year_value_change(spark, tables_dir):
    """Total value per raw country and integer year, with the change from its previous year."""
    return TB.country_year_value_change(trades(spark, tables_dir))


def top_commodities_by_country(spark, tables_dir, k=5):
    """The k commodity codes with the largest total value per trimmed, lower-cased country."""
    return TB.top_commodities_by_country(trades(spark, tables_dir), k)


def category_value_share(spark, tables_dir):
    """Each category's value and share of the country's total per (trimmed lower country, raw year)."""
    return shares.category_value_share(trades(spark, tables_dir))


def revealed_comparative_advantage(spark, tables_dir):
    """How specialised a country's exports are in each category, against all countries' in the same year."""
    return shares.revealed_comparative_advantage(trades(spark, tables_dir))


def country_export_fitness(spark, tables_dir, rounds=fitness.ROUNDS):
    """How competitive a country's exports are in each year, by number and exclusiveness of its special categories."""
    return fitness.country_export_fitness(shares.revealed_comparative_advantage(trades(spark, tables_dir)), rounds)


def trade_price_index(spark, tables_dir):
    """How far prices and volumes moved a country's exports and imports since the year before."""
    return price_index.trade_price_index(trades(spark, tables_dir))


def commodity_codebook(spark, tables_dir, output=None):
    """The usual description and category of every commodity code, stored as a table."""
    return written(codebook.commodity_codebook(trades(spark, tables_dir)), output or scratch_dir(spark, "codebook"))


def unit_value_outliers(spark, tables_dir, factor=unit_values.DEFAULT_FACTOR):
    """Lines whose price per kilogram is far from their commodity's median."""
    return unit_values.unit_value_outliers(trades(spark, tables_dir), factor)


def missing_weight_estimates(spark, tables_dir):
    """Weights of lines delivered without one, from their commodity's median price per kilogram."""
    return unit_values.missing_weight_estimates(trades(spark, tables_dir))


def current_trade_records(spark, tables_dir, store_dir=None):
    """The latest delivered version of every record; built as a table that later deliveries merge into."""
    store = VersionedTable(spark, store_dir or scratch_dir(spark, "records-store"), records.RECORD_KEYS)
    lines = INC.with_arrival(trade_lines(spark, tables_dir), trade_files(spark, tables_dir))
    if not store.live_versions():
        records.merge_records(store, parse_trade_lines(lines))
    return records.current_records(store)


def trade_value_revisions(spark, tables_dir):
    """Every change that a later delivery made to the value of a record."""
    lines = INC.with_arrival(trade_lines(spark, tables_dir), trade_files(spark, tables_dir))
    return records.value_revisions(parse_trade_lines(lines))


def verified_trade_totals(spark, tables_dir, output=None, held_back_output=None):
    """Totals per country, year and flow from complete deliveries; those held back are stored in a table of their own."""
    files, counted = trade_files(spark, tables_dir), trade_lines(spark, tables_dir, balance=False)
    held_back = verified.held_back_deliveries(counted, files, delivery_notes(spark, tables_dir))
    held_back = written(held_back, held_back_output or scratch_dir(spark, "held-back"))
    totals = verified.verified_trade_totals(trade_lines(spark, tables_dir), files, held_back)
    return written(totals, output or scratch_dir(spark, "verified-totals"))


# ---------------------------------------------------------------- stored reports and rendering


def stored_yearly_max_scan(spark, tables_dir):
    """Stored 'year<TAB>max' lines as typed rows; unreadable lines dropped."""
    return TB.stored_yearly_max_scan(report_lines(spark, tables_dir))


def stored_yearly_max_sorted(spark, tables_dir, output=None):
    """Each stored report's distinct (max, year) pairs, highest first (NaN last), positioned."""
    return TB.stored_yearly_max_sorted(report_lines(spark, tables_dir), output or scratch_dir(spark, "stored_yearly_max_sorted"))


def minmax_report_lines(spark, tables_dir, output=None):
    """The all-country range report as its stored 'country<TAB>year<TAB>Min: x<TAB>Max: y' lines."""
    return TB.minmax_report_lines(trades(spark, tables_dir), output or scratch_dir(spark, "minmax_report_lines"))


def year_max_report_lines(spark, tables_dir, country=A.DEFAULT_COUNTRY, output=None):
    """One country's sorted yearly maximum report as its stored 'max<TAB>year' lines."""
    return TB.year_max_report_lines(trades(spark, tables_dir), country, output or scratch_dir(spark, "year_max_report_lines"))


# ---------------------------------------------------------------- requests


def requested_country_counts(spark, tables_dir):
    """Every country-count request with its count; zero when no line matches."""
    return Q.requested_country_counts(trades(spark, tables_dir, typed=False), report_requests(spark, tables_dir))


def requested_year_means(spark, tables_dir):
    """Every yearly-mean request with its country's mean per raw year."""
    return Q.requested_year_means(trades(spark, tables_dir), report_requests(spark, tables_dir))


def requested_year_ranges(spark, tables_dir):
    """Every country-and-year range request with min and max; no row when nothing matches."""
    return Q.requested_year_ranges(trades(spark, tables_dir), report_requests(spark, tables_dir))


def requested_flow_year_means(spark, tables_dir):
    """Every country-and-flow mean request with the mean per raw year."""
    return Q.requested_flow_year_means(trades(spark, tables_dir), report_requests(spark, tables_dir))


def requested_year_max_sorted(spark, tables_dir):
    """Every yearly-maximum request with the country's yearly maxima, positioned highest first."""
    return Q.requested_year_max_sorted(trades(spark, tables_dir), report_requests(spark, tables_dir))


# ---------------------------------------------------------------- statistics


def country_year_median_value(spark, tables_dir):
    """Exact median value per raw country and integer year, NaN ignored."""
    work_dir(spark)
    return ST.country_year_median_value(trades(spark, tables_dir))


def approx_country_year_median(spark, tables_dir):
    """Approximate median per raw country and integer year; n_values is exact."""
    return ST.approx_country_year_median(trades(spark, tables_dir))


def approx_year_value_quantiles(spark, tables_dir):
    """Approximate 10th, 50th and 90th percentile of value per integer year."""
    return ST.approx_year_value_quantiles(trades(spark, tables_dir))


def approx_distinct_codes_by_country(spark, tables_dir):
    """Approximate count of distinct commodity codes per trimmed, lower-cased country."""
    return ST.approx_distinct_codes_by_country(trades(spark, tables_dir, typed=False))


def value_outlier_clipping(spark, tables_dir):
    """Mean per raw country and integer year after iterative k-sigma clipping of finite values."""
    work_dir(spark)
    return ST.value_outlier_clipping(trades(spark, tables_dir))


def country_value_trend_forecast(spark, tables_dir):
    """Straight-line trend of yearly mean value per country, and its forecast for the next year."""
    return ST.country_value_trend_forecast(trades(spark, tables_dir))


# ---------------------------------------------------------------- line quality


def line_admission_audit(spark, tables_dir):
    """For each line, whether each of the nine default reports admits it."""
    return QL.line_admission_audit(trades(spark, tables_dir))


def rejected_line_quarantine(spark, tables_dir, quarantine_output=None, clean_output=None):
    """Rejected lines with the first failing rule; passing lines form the typed clean table."""
    return QL.rejected_line_quarantine(trades(spark, tables_dir), quarantine_output or scratch_dir(spark, "quarantine"), clean_output or scratch_dir(spark, "clean"))


def file_quality_summary(spark, tables_dir):
    """Per delivered file: lines by outcome under the all-country range rules, and repeats."""
    return QL.file_quality_summary(trades(spark, tables_dir), trade_files(spark, tables_dir))


def delivery_completeness(spark, tables_dir):
    """Per delivery: lines received, lines announced, and how many are missing."""
    return completeness.delivery_completeness(
        trade_lines(spark, tables_dir, balance=False), trade_files(spark, tables_dir), delivery_notes(spark, tables_dir)
    )


def late_line_counts(spark, tables_dir):
    """Per file with a known arrival: usable lines, and those older than years already delivered."""
    work_dir(spark)
    return QL.late_line_counts(trades(spark, tables_dir), trade_files(spark, tables_dir))


# ---------------------------------------------------------------- batch and incremental


def all_reports_batch(spark, tables_dir, output_root=None):
    """Write the nine default reports over one read of the lines; return their lines read back."""
    root = output_root or scratch_dir(spark, "reports")
    return BT.run_report_batch(trades(spark, tables_dir), root).lines


def resumable_report_batch(spark, tables_dir, output_root):
    """Finish the nine-report batch in `output_root`, keeping reports already written there."""
    return BT.run_report_batch(trades(spark, tables_dir), output_root).lines


def incremental_minmax_merge(spark, tables_dir, cutoff=INC.DEFAULT_CUTOFF, store_dir=None):
    """Build the stored range table up to `cutoff` (if new) and merge the files that came after."""
    lines = parse_trade_lines(INC.with_arrival(trade_lines(spark, tables_dir), trade_files(spark, tables_dir)))
    store = VersionedTable(spark, store_dir or scratch_dir(spark, "minmax-store"), INC.MINMAX_KEYS)
    if not store.live_versions():
        INC.build_minmax_store(store, lines, cutoff)
    # Files of unknown arrival may be new too; merging a range twice changes nothing.
    INC.merge_minmax(store, lines.filter(~INC.arrived_by(cutoff) | F.col("arrived_at").isNull()))
    return store.read(INC.MINMAX_SCHEMA)


def incremental_year_count_merge(spark, tables_dir, cutoff=INC.DEFAULT_CUTOFF, store_dir=None):
    """Build stored per-year counts up to `cutoff` (if new) and add files not yet included."""
    lines = parse_trade_lines(INC.with_arrival(trade_lines(spark, tables_dir), trade_files(spark, tables_dir)))
    store = VersionedTable(spark, store_dir or scratch_dir(spark, "year-count-store"), INC.COUNT_STATE_KEYS)
    if not store.live_versions():
        INC.build_year_count_store(store, lines, cutoff)
    # The store knows the files it includes, so a late or undated file is never missed.
    INC.merge_year_counts(store, lines)
    return INC.stored_year_counts(store)
