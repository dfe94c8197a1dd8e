"""Reference SQL of the trade jobs, for DuckDB over views of the stored tables.

Each constant states, in plain SQL, what the job of the same name returns.
The tests run both and compare the rows. Views are named after the tables:
`trade_lines`, `trade_files`, `delivery_notes`, `report_lines`, `report_requests`.

DuckDB differs from the JVM in a few string and number rules, which the
prelude pins down: lower-casing of the dotted capital I keeps the dot (as the
JVM does), numbers follow the JVM grammar (d/f suffixes, hexadecimal floats,
only exact 'NaN' and 'Infinity'), and years accept only a sign and ASCII digits.
"""

from __future__ import annotations

NUMBER_RE = (
    r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)
TRIM_RE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def jlower(expr: str) -> str:
    """Lower-casing as the JVM does it for the dotted capital I (U+0130 -> 'i' U+0307)."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def jtrim(expr: str) -> str:
    """Trim of characters up to U+0020."""
    return f"regexp_replace({expr}, '{TRIM_RE}', '', 'g')"


def _hex_value(t: str) -> str:
    mant = f"regexp_extract({t}, '0[xX]([0-9a-fA-F]*)\\.?([0-9a-fA-F]*)[pP]', ['i', 'f'])"
    return (
        f"(CASE WHEN starts_with({t}, '-') THEN -1.0 ELSE 1.0 END) * "
        f"(coalesce(TRY_CAST('0x' || nullif({mant}.i, '') AS HUGEINT), 0)::DOUBLE"
        f" + coalesce(TRY_CAST('0x' || nullif({mant}.f, '') AS HUGEINT), 0)::DOUBLE"
        f" / pow(16, length({mant}.f)))"
        f" * pow(2, TRY_CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER))"
    )


def jdouble(expr: str) -> str:
    """JVM parse of a trimmed number, NULL when it is not one."""
    t = jtrim(expr)
    return (
        f"(CASE WHEN NOT regexp_full_match({t}, '{NUMBER_RE}') THEN NULL"
        f" WHEN regexp_full_match({t}, '[+-]?NaN') THEN 'NaN'::DOUBLE"
        f" WHEN regexp_full_match({t}, '[+]?Infinity') THEN 'Infinity'::DOUBLE"
        f" WHEN {t} = '-Infinity' THEN '-Infinity'::DOUBLE"
        f" WHEN regexp_full_match({t}, '[+-]?0[xX].*') THEN {_hex_value(t)}"
        f" ELSE TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END)"
    )


def jyear(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


# Parsed trade lines: fields split at every ';' with trailing empties dropped.
TRADES = f"""
trades_split AS (
  SELECT line_id, file_id, line,
         CASE WHEN rtrim(line, ';') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ';'), ';') END AS f
  FROM trade_lines
),
trades AS (
  SELECT line_id, file_id, line, len(f)::INTEGER AS n_fields,
         coalesce(f[1], '') AS country, coalesce(f[2], '') AS year,
         coalesce(f[3], '') AS comm_code, coalesce(f[4], '') AS commodity,
         coalesce(f[5], '') AS flow, coalesce(f[6], '') AS trade_usd,
         coalesce(f[7], '') AS weight_kg, coalesce(f[8], '') AS quantity_name,
         coalesce(f[9], '') AS quantity, coalesce(f[10], '') AS category,
         {jdouble("coalesce(f[6], '')")} AS v,
         {jyear("coalesce(f[2], '')")} AS year_int
  FROM trades_split
)"""

NOT_HEADER = "NOT contains(line, 'country_or_area')"
VALUE_BASE = f"{NOT_HEADER} AND n_fields >= 10 AND country <> '' AND year <> '' AND trade_usd <> '' AND v IS NOT NULL"
MINMAX_BASE = "NOT starts_with(line, 'country_or_area') AND n_fields >= 10 AND year_int IS NOT NULL AND v IS NOT NULL"
COUNT_KEY = jlower(jtrim("replace(country, '\"', '')"))


def _with(body: str) -> str:
    return f"WITH {TRADES}\n{body}"


def _nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


COUNTRY_COUNT_REPORT = _with(
    f"SELECT 'Brazil' AS country, count(*)::BIGINT AS n_transactions FROM trades"
    f" WHERE {NOT_HEADER} AND country <> '' AND {COUNT_KEY} = {jlower("'Brazil'")}"
    f" GROUP BY ALL"
)


def _key_count(key: str) -> str:
    return _with(
        f"SELECT {key}, count(*)::BIGINT AS n_transactions FROM trades"
        f" WHERE {NOT_HEADER} AND n_fields >= 10 AND {key} <> '' GROUP BY {key} ORDER BY {key}"
    )


YEAR_COUNT_REPORT = _key_count("year")
CATEGORY_COUNT_REPORT = _key_count("category")
FLOW_COUNT_REPORT = _key_count("flow")

COUNTRY_YEAR_MEAN_REPORT = _with(
    f"SELECT year, avg(v) AS avg_value FROM trades WHERE {VALUE_BASE}"
    f" AND {jlower('country')} = 'brazil' GROUP BY year ORDER BY year"
)

COUNTRY_YEAR_RANGE_REPORT = _with(
    f"SELECT '2016' AS year, min({_nan_null('v')}) AS min_value, max({_nan_null('v')}) AS max_value"
    f" FROM trades WHERE {VALUE_BASE} AND {jlower('country')} = 'brazil' AND year = '2016' GROUP BY ALL"
)

COUNTRY_FLOW_YEAR_MEAN_REPORT = _with(
    f"SELECT year, avg(v) AS avg_value FROM trades WHERE {VALUE_BASE} AND flow <> ''"
    f" AND {jlower(jtrim('country'))} = 'brazil' AND {jlower(jtrim('flow'))} = 'export'"
    f" GROUP BY year ORDER BY year"
)

COUNTRY_YEAR_MAX_SORTED_REPORT = _with(
    f"SELECT max({_nan_null('v')}) AS max_value, year FROM trades WHERE {VALUE_BASE}"
    f" AND {jlower(jtrim('country'))} = 'brazil' GROUP BY year ORDER BY max_value DESC NULLS LAST, year"
)

COUNTRY_YEAR_MINMAX_REPORT = _with(
    f"SELECT country, year_int AS year, min({_nan_null('v')}) AS min_value, max({_nan_null('v')}) AS max_value"
    f" FROM trades WHERE {MINMAX_BASE} GROUP BY country, year_int ORDER BY country, year"
)

HEADER_LINE_REMOVAL = f"SELECT line_id, line FROM trade_lines WHERE {NOT_HEADER}"

SHORT_RECORD_REMOVAL = _with("SELECT line_id, n_fields FROM trades WHERE n_fields >= 10")

EMPTY_FIELD_REMOVAL = _with("SELECT line_id FROM trades WHERE country <> '' AND year <> '' AND trade_usd <> ''")

LABEL_NORMALIZATION = _with(f"SELECT line_id, {jtrim('country')} AS country, {jtrim('flow')} AS flow FROM trades")

VALUE_COERCION = _with("SELECT line_id, v AS trade_value FROM trades WHERE v IS NOT NULL")

YEAR_COERCION = _with("SELECT line_id, year_int AS year FROM trades WHERE year_int IS NOT NULL")

COUNTRY_FILTER = _with(f"SELECT line_id FROM trades WHERE {jlower('country')} = 'brazil'")

COUNTRY_YEAR_FILTER = _with(f"SELECT line_id FROM trades WHERE {jlower('country')} = 'brazil' AND year = '2016'")

COUNTRY_FLOW_FILTER = _with(
    f"SELECT line_id FROM trades WHERE {jlower(jtrim('country'))} = 'brazil' AND {jlower(jtrim('flow'))} = 'export'"
)

TRADE_TEXT_INGEST = _with(
    "SELECT t.line_id, t.file_id, f.arrived_at, t.n_fields, t.country, t.year, t.comm_code, t.commodity,"
    " t.flow, t.trade_usd, t.weight_kg, t.quantity_name, t.quantity, t.category"
    " FROM trades t LEFT JOIN (SELECT DISTINCT file_id, arrived_at FROM trade_files) f USING (file_id)"
)

COUNTRY_COUNTS_ALL = _with(
    f"SELECT {COUNT_KEY} AS country_key, count(*)::BIGINT AS n_transactions FROM trades"
    f" WHERE {NOT_HEADER} AND country <> '' AND {COUNT_KEY} <> '' GROUP BY 1"
)

COUNTRY_YEAR_MEANS_ALL = _with(
    f"SELECT {jlower('country')} AS country_key, year, count(v)::BIGINT AS n_values, avg(v) AS avg_value"
    f" FROM trades WHERE {VALUE_BASE} GROUP BY 1, 2"
)

COUNTRY_FLOW_YEAR_MEANS_ALL = _with(
    f"SELECT {jlower(jtrim('country'))} AS country_key, {jlower(jtrim('flow'))} AS flow_key, year,"
    f" count(v)::BIGINT AS n_values, avg(v) AS avg_value FROM trades WHERE {VALUE_BASE} AND flow <> ''"
    f" GROUP BY 1, 2, 3"
)

COUNTRY_YEAR_MAX_RANKED = _with(
    f", m AS (SELECT {jlower(jtrim('country'))} AS country_key, year, max({_nan_null('v')}) AS max_value"
    f" FROM trades WHERE {VALUE_BASE} GROUP BY 1, 2)"
    f" SELECT country_key, year, max_value, (row_number() OVER (PARTITION BY country_key"
    f" ORDER BY max_value DESC NULLS LAST, year))::INTEGER AS position FROM m"
)

YEAR_CATEGORY_COUNTS = _with(
    f"SELECT year, category, count(*)::BIGINT AS n_transactions FROM trades"
    f" WHERE {NOT_HEADER} AND n_fields >= 10 AND year <> '' AND category <> '' GROUP BY 1, 2"
)

COUNTRY_YEAR_FLOW_COUNTS = _with(
    f"SELECT {jlower(jtrim('country'))} AS country_key, year, {jlower(jtrim('flow'))} AS flow_key,"
    f" count(*)::BIGINT AS n_transactions FROM trades"
    f" WHERE {NOT_HEADER} AND n_fields >= 10 AND country <> '' AND year <> '' AND flow <> '' GROUP BY 1, 2, 3"
)

TOP_COUNTRIES_BY_COUNT = _with(
    f", c AS (SELECT {COUNT_KEY} AS country_key, count(*)::BIGINT AS n_transactions FROM trades"
    f" WHERE {NOT_HEADER} AND country <> '' AND {COUNT_KEY} <> '' GROUP BY 1)"
    f" SELECT (row_number() OVER (ORDER BY n_transactions DESC, country_key))::INTEGER AS rank,"
    f" country_key, n_transactions FROM c ORDER BY rank LIMIT 10"
)

TRADE_BALANCE_BY_COUNTRY_YEAR = _with(
    f", b AS (SELECT {jlower(jtrim('country'))} AS country_key, year, {jlower(jtrim('flow'))} AS flow_key, v"
    f" FROM trades WHERE {VALUE_BASE} AND flow <> '')"
    f" SELECT country_key, year,"
    f" sum(CASE WHEN flow_key = 'export' THEN v ELSE 0.0 END) AS export_value,"
    f" sum(CASE WHEN flow_key = 'import' THEN v ELSE 0.0 END) AS import_value,"
    f" sum(CASE WHEN flow_key = 'export' THEN v ELSE 0.0 END)"
    f" - sum(CASE WHEN flow_key = 'import' THEN v ELSE 0.0 END) AS balance"
    f" FROM b WHERE flow_key IN ('export', 'import') GROUP BY 1, 2"
)

DUPLICATE_TRADE_LINES = (
    f"SELECT line, count(*)::BIGINT AS copies, count(DISTINCT file_id)::BIGINT AS n_files,"
    f" min(line_id) AS first_line_id FROM trade_lines"
    f" WHERE {NOT_HEADER} AND regexp_matches(line, '[^;\\x00-\\x20]') GROUP BY line HAVING count(*) >= 2"
)

COUNTRY_SPELLING_VARIANTS = _with(
    f", s AS (SELECT {COUNT_KEY} AS country_key, country AS spelling, count(*)::BIGINT AS n_lines"
    f" FROM trades WHERE {NOT_HEADER} AND country <> '' AND {COUNT_KEY} <> '' GROUP BY 1, 2)"
    f" SELECT country_key, spelling, n_lines FROM s"
    f" WHERE country_key IN (SELECT country_key FROM s GROUP BY 1 HAVING count(*) >= 2)"
)

DEDUPLICATED_YEAR_COUNTS = _with(
    f"SELECT year, count(DISTINCT line)::BIGINT AS n_records, count(*)::BIGINT AS n_lines FROM trades"
    f" WHERE {NOT_HEADER} AND n_fields >= 10 AND year <> '' GROUP BY 1"
)

COUNTRY_YEAR_VALUE_SUMMARY = _with(
    f"SELECT country, year_int AS year, count(v)::BIGINT AS n_values, sum(v) AS total_value, avg(v) AS avg_value,"
    f" min({_nan_null('v')}) AS min_value, max({_nan_null('v')}) AS max_value"
    f" FROM trades WHERE {MINMAX_BASE} GROUP BY 1, 2"
)

COUNTRY_YEAR_MEDIAN_VALUE = _with(
    f"SELECT country, year_int AS year, count({_nan_null('v')})::BIGINT AS n_values,"
    f" median({_nan_null('v')}) AS median_value FROM trades WHERE {MINMAX_BASE} GROUP BY 1, 2"
)

COUNTRY_VALUE_TREND_FORECAST = _with(
    f", m AS (SELECT country, year_int AS year, avg(v) AS mean_value FROM trades"
    f" WHERE {MINMAX_BASE} AND isfinite(v) AND year_int BETWEEN 1988 AND 2016 GROUP BY 1, 2)"
    f" SELECT country, count(*)::INTEGER AS n_years, regr_slope(mean_value, year) AS slope,"
    f" regr_intercept(mean_value, year) AS intercept,"
    f" regr_intercept(mean_value, year) + regr_slope(mean_value, year) * 2017 AS forecast"
    f" FROM m GROUP BY country HAVING count(*) >= 3"
)

_REPORT_SPLIT = """
stored AS (
  SELECT report_line_id, report_path,
         CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM report_lines
)"""

STORED_YEARLY_MAX_SCAN = (
    f"WITH {_REPORT_SPLIT} SELECT report_line_id, report_path, f[1] AS year, {jdouble('f[2]')} AS max_value"
    f" FROM stored WHERE len(f) >= 2 AND {jdouble('f[2]')} IS NOT NULL"
)

STORED_YEARLY_MAX_SORTED = (
    f"WITH {_REPORT_SPLIT}, p AS (SELECT DISTINCT report_path, {jdouble('f[2]')} AS max_value, f[1] AS year"
    f" FROM stored WHERE len(f) >= 2 AND {jdouble('f[2]')} IS NOT NULL)"
    f" SELECT report_path, (row_number() OVER (PARTITION BY report_path ORDER BY isnan(max_value),"
    f" max_value DESC, year))::INTEGER AS position, max_value, year FROM p"
)


def _requests(kind: str) -> str:
    return f"SELECT *, coalesce(country, 'Brazil') AS c FROM report_requests WHERE report = '{kind}'"


REQUESTED_COUNTRY_COUNTS = _with(
    f", k AS (SELECT {COUNT_KEY} AS country_key, count(*)::BIGINT AS n FROM trades"
    f" WHERE {NOT_HEADER} AND country <> '' GROUP BY 1), r AS ({_requests('country_count')})"
    f" SELECT r.request_id, r.c AS country, coalesce(k.n, 0)::BIGINT AS n_transactions"
    f" FROM r LEFT JOIN k ON k.country_key = {jlower('r.c')}"
)

REQUESTED_YEAR_MEANS = _with(
    f", m AS (SELECT {jlower('country')} AS country_key, year, avg(v) AS avg_value FROM trades"
    f" WHERE {VALUE_BASE} GROUP BY 1, 2), r AS ({_requests('year_mean')})"
    f" SELECT r.request_id, m.year, m.avg_value FROM r JOIN m ON m.country_key = {jlower('r.c')}"
)

REQUESTED_YEAR_RANGES = _with(
    f", m AS (SELECT {jlower('country')} AS country_key, year, min({_nan_null('v')}) AS min_value,"
    f" max({_nan_null('v')}) AS max_value FROM trades WHERE {VALUE_BASE} GROUP BY 1, 2),"
    f" r AS ({_requests('year_range')})"
    f" SELECT r.request_id, m.year, m.min_value, m.max_value FROM r"
    f" JOIN m ON m.country_key = {jlower('r.c')} AND m.year = coalesce(r.year, '2016')"
)

REQUESTED_FLOW_YEAR_MEANS = _with(
    f", m AS (SELECT {jlower(jtrim('country'))} AS country_key, {jlower(jtrim('flow'))} AS flow_key, year,"
    f" avg(v) AS avg_value FROM trades WHERE {VALUE_BASE} AND flow <> '' GROUP BY 1, 2, 3),"
    f" r AS ({_requests('flow_year_mean')})"
    f" SELECT r.request_id, m.year, m.avg_value FROM r JOIN m ON m.country_key = {jlower('r.c')}"
    f" AND m.flow_key = {jlower("coalesce(r.flow, 'Export')")}"
)

REQUESTED_YEAR_MAX_SORTED = _with(
    f", m AS (SELECT {jlower(jtrim('country'))} AS country_key, year, max({_nan_null('v')}) AS max_value"
    f" FROM trades WHERE {VALUE_BASE} GROUP BY 1, 2), r AS ({_requests('year_max_sorted')})"
    f" SELECT r.request_id, (row_number() OVER (PARTITION BY r.request_id"
    f" ORDER BY m.max_value DESC NULLS LAST, m.year))::INTEGER AS position, m.max_value, m.year"
    f" FROM r JOIN m ON m.country_key = {jlower('r.c')}"
)

_REASON = (
    "CASE WHEN starts_with(line, 'country_or_area') THEN 'header' WHEN n_fields < 10 THEN 'short'"
    " WHEN year_int IS NULL THEN 'bad_year' WHEN v IS NULL THEN 'bad_value' END"
)

REJECTED_LINE_QUARANTINE = _with(
    f"SELECT line_id, file_id, {_REASON} AS reason, line FROM trades WHERE {_REASON} IS NOT NULL"
)

FILE_QUALITY_SUMMARY = _with(
    f", r AS (SELECT file_id, line, coalesce({_REASON}, 'used') AS reason FROM trades),"
    f" f AS (SELECT DISTINCT file_id, path, arrived_at FROM trade_files)"
    f" SELECT r.file_id, any_value(f.path) AS path, any_value(f.arrived_at) AS arrived_at,"
    f" count(*)::BIGINT AS n_lines,"
    f" count(*) FILTER (WHERE reason = 'header')::BIGINT AS n_header,"
    f" count(*) FILTER (WHERE reason = 'short')::BIGINT AS n_short,"
    f" count(*) FILTER (WHERE reason = 'bad_year')::BIGINT AS n_bad_year,"
    f" count(*) FILTER (WHERE reason = 'bad_value')::BIGINT AS n_bad_value,"
    f" count(*) FILTER (WHERE reason = 'used')::BIGINT AS n_used,"
    f" (count(*) - count(DISTINCT r.line))::BIGINT AS n_repeated"
    f" FROM r LEFT JOIN f USING (file_id) GROUP BY r.file_id"
)

LATE_LINE_COUNTS = _with(
    f", f AS (SELECT DISTINCT file_id, arrived_at FROM trade_files WHERE arrived_at IS NOT NULL),"
    f" u AS (SELECT t.file_id, f.arrived_at, t.year_int FROM trades t JOIN f USING (file_id) WHERE {MINMAX_BASE}),"
    f" fl AS (SELECT DISTINCT f.file_id, f.arrived_at FROM f JOIN trades t USING (file_id)),"
    f" s AS (SELECT fl.file_id, (SELECT max(u.year_int) FROM u WHERE u.arrived_at < fl.arrived_at) AS seen_max FROM fl)"
    f" SELECT fl.file_id, fl.arrived_at,"
    f" (SELECT count(*) FROM u WHERE u.file_id = fl.file_id)::BIGINT AS n_used,"
    f" (SELECT count(*) FROM u WHERE u.file_id = fl.file_id AND u.year_int < s.seen_max)::BIGINT AS n_late"
    f" FROM fl JOIN s USING (file_id)"
)


def _audit_columns() -> str:
    count_ok = f"{NOT_HEADER} AND country <> '' AND {COUNT_KEY} = 'brazil'"
    key = f"{NOT_HEADER} AND n_fields >= 10"
    mean = f"{VALUE_BASE} AND {jlower('country')} = 'brazil'"
    flow = f"{VALUE_BASE} AND flow <> '' AND {jlower(jtrim('country'))} = 'brazil' AND {jlower(jtrim('flow'))} = 'export'"
    mx = f"{VALUE_BASE} AND {jlower(jtrim('country'))} = 'brazil'"
    cols = {
        "in_country_count": count_ok,
        "in_year_count": f"{key} AND year <> ''",
        "in_category_count": f"{key} AND category <> ''",
        "in_flow_count": f"{key} AND flow <> ''",
        "in_country_year_mean": mean,
        "in_country_year_range": f"{mean} AND year = '2016'",
        "in_country_flow_year_mean": flow,
        "in_country_year_max": mx,
        "in_country_year_minmax": MINMAX_BASE,
    }
    return ", ".join(f"coalesce({cond}, false) AS {name}" for name, cond in cols.items())


LINE_ADMISSION_AUDIT = _with(f"SELECT line_id, {_audit_columns()} FROM trades")

COUNTRY_YEAR_FLOW_VALUE_SUMMARY = _with(
    f"SELECT {jlower(jtrim('country'))} AS country_key, {jlower(jtrim('flow'))} AS flow_key, year,"
    f" count(v)::BIGINT AS n_values, sum(v) AS total_value, avg(v) AS avg_value,"
    f" min({_nan_null('v')}) AS min_value, max({_nan_null('v')}) AS max_value"
    f" FROM trades WHERE {VALUE_BASE} AND flow <> '' GROUP BY 1, 2, 3"
)

FILE_YEAR_MIX = _with(
    f", y AS (SELECT file_id, year_int AS year, count(*) AS n FROM trades WHERE {MINMAX_BASE} GROUP BY 1, 2),"
    f" r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, year) AS rk,"
    f" sum(n) OVER (PARTITION BY file_id) AS n_used, count(*) OVER (PARTITION BY file_id) AS n_years FROM y)"
    f" SELECT file_id, n_used::BIGINT AS n_used, n_years::INTEGER AS n_years, year AS main_year,"
    f" n / n_used AS main_share FROM r WHERE rk = 1"
)

COUNTRY_YEAR_VALUE_CHANGE = _with(
    f", t AS (SELECT country, year_int AS year, count(*)::BIGINT AS n_values, sum(v) AS total_value FROM trades"
    f" WHERE {MINMAX_BASE} AND isfinite(v) GROUP BY 1, 2),"
    f" p AS (SELECT *, lag(year) OVER (PARTITION BY country ORDER BY year) AS previous_year,"
    f" lag(total_value) OVER (PARTITION BY country ORDER BY year) AS previous_total FROM t)"
    f" SELECT country, year, n_values, total_value, previous_year, total_value - previous_total AS change,"
    f" CASE WHEN previous_total <> 0 THEN (total_value - previous_total) / previous_total END AS relative_change"
    f" FROM p"
)

TOP_COMMODITIES_BY_COUNTRY = _with(
    f", t AS (SELECT {jlower(jtrim('country'))} AS country_key, comm_code, sum(v) AS total_value,"
    f" count(*)::BIGINT AS n_values FROM trades WHERE {VALUE_BASE} AND comm_code <> '' AND isfinite(v)"
    f" GROUP BY 1, 2),"
    f" r AS (SELECT *, (row_number() OVER (PARTITION BY country_key ORDER BY total_value DESC, comm_code))::INTEGER"
    f" AS rank FROM t)"
    f" SELECT country_key, rank, comm_code, total_value, n_values FROM r WHERE rank <= 5"
)

FILE_ARRIVAL_LAG = _with(
    f", y AS (SELECT file_id, year_int AS year, count(*) AS n FROM trades WHERE {MINMAX_BASE} GROUP BY 1, 2),"
    f" r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, year) AS rk FROM y),"
    f" f AS (SELECT DISTINCT file_id, arrived_at FROM trade_files WHERE arrived_at IS NOT NULL)"
    f" SELECT r.file_id, f.arrived_at, r.year AS main_year,"
    f" (CASE WHEN r.year BETWEEN 1 AND 9999 THEN"
    f" datediff('day', make_date(r.year, 12, 31), (f.arrived_at AT TIME ZONE 'UTC')::DATE) END)::INTEGER AS lag_days"
    f" FROM r JOIN f USING (file_id) WHERE r.rk = 1"
)

_RECORD = f"{NOT_HEADER} AND n_fields >= 10 AND v IS NOT NULL"

# Every version of every record.
_VERSIONS = (
    f", r AS (SELECT {jlower(jtrim('country'))} AS country_key, year, comm_code, {jlower(jtrim('flow'))} AS flow_key, file_id, line_id, v, arrived_at"
    f" FROM trades LEFT JOIN (SELECT DISTINCT file_id, arrived_at FROM trade_files) USING (file_id)"
    f" WHERE {_RECORD} AND country <> '' AND year <> '' AND comm_code <> '' AND flow <> '' AND trade_usd <> '')"
)
_LATEST = "row_number() OVER (PARTITION BY country_key, year, comm_code, flow_key ORDER BY arrived_at DESC NULLS LAST, line_id DESC) = 1"

CURRENT_TRADE_RECORDS = _with(
    f"{_VERSIONS} SELECT country_key, year, comm_code, flow_key, line_id, v AS trade_value,"
    f" count(*) OVER (PARTITION BY country_key, year, comm_code, flow_key) AS n_versions FROM r QUALIFY {_LATEST}"
)

TRADE_VALUE_REVISIONS = _with(
    f"{_VERSIONS}, s AS (SELECT *, lag(line_id) OVER w AS previous_line_id, lag(v) OVER w AS previous_value FROM r"
    f" WINDOW w AS (PARTITION BY country_key, year, comm_code, flow_key ORDER BY arrived_at NULLS FIRST, line_id))"
    f" SELECT line_id, country_key, year, comm_code, flow_key, previous_line_id, previous_value, v AS trade_value, arrived_at AS revised_at"
    f" FROM s WHERE previous_line_id IS NOT NULL AND v <> previous_value"
)

VERIFIED_TRADE_TOTALS = _with(
    f"""{_VERSIONS}, announced AS (
  SELECT file_id, announced_lines FROM delivery_notes WHERE announced_lines IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY sent_at DESC, note_id DESC) = 1),
held_back AS (SELECT file_id FROM trade_lines JOIN announced USING (file_id) GROUP BY file_id HAVING count(*) < any_value(announced_lines)),
latest AS (SELECT * FROM r WHERE file_id NOT IN (SELECT file_id FROM held_back) QUALIFY {_LATEST})
SELECT country_key, year, flow_key, count(*) AS n_records, sum(v) AS total_value FROM latest GROUP BY 1, 2, 3"""
)

COMMODITY_CODEBOOK = _with(
    f""", u AS (SELECT comm_code, commodity, category FROM trades
  WHERE {_RECORD} AND comm_code <> '' AND commodity <> '' AND category <> ''),
d AS (SELECT comm_code, commodity, count(*) AS n FROM u GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY comm_code ORDER BY n DESC, commodity) = 1),
c AS (SELECT comm_code, category, count(*) AS n FROM u GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY comm_code ORDER BY n DESC, category) = 1)
SELECT comm_code, count(*) AS n_lines, any_value(d.commodity) AS commodity, any_value(c.category) AS category,
  count(DISTINCT u.commodity) AS n_commodities, count(DISTINCT u.category) AS n_categories
FROM u JOIN d USING (comm_code) JOIN c USING (comm_code) GROUP BY comm_code"""
)


def _positive(x: str) -> str:
    return f"({x} > 0 AND isfinite({x}))"


TRADE_PRICE_INDEX = _with(
    f""", l AS (SELECT {jlower(jtrim('country'))} AS country_key, {jlower(jtrim('flow'))} AS flow_key, year_int AS year, comm_code, v, {jdouble('weight_kg')} AS w
  FROM trades WHERE {_RECORD} AND country <> '' AND comm_code <> '' AND flow <> '' AND year_int IS NOT NULL),
s AS (SELECT country_key, flow_key, year, comm_code, sum(w) AS q, sum(v) / sum(w) AS p FROM l WHERE {_positive('v')} AND {_positive('w')} GROUP BY ALL),
m AS (SELECT b.*, a.p AS p0, a.q AS q0 FROM s b JOIN s a
  ON b.country_key = a.country_key AND b.flow_key = a.flow_key AND b.comm_code = a.comm_code AND b.year = a.year::BIGINT + 1),
i AS (SELECT country_key, flow_key, year, count(*) AS n_codes, sqrt(sum(p * q0) / sum(p0 * q0) * sum(p * q) / sum(p0 * q)) AS price_index,
  sum(p * q) / sum(p0 * q0) AS both_indices FROM m GROUP BY 1, 2, 3)
SELECT country_key, flow_key, year, n_codes, price_index, both_indices / price_index AS volume_index FROM i"""
)

_PRICED = f""", used AS (
  SELECT line_id, comm_code, v, {jtrim('weight_kg')} = '' AS missing, {jdouble('weight_kg')} AS w
  FROM trades WHERE {_RECORD} AND comm_code <> '' AND {_positive('v')}),
priced AS (
  SELECT * FROM (SELECT line_id, comm_code, v / w AS unit_value FROM used WHERE {_positive('w')}) WHERE {_positive('unit_value')}),
medians AS (SELECT comm_code, median(unit_value) AS m FROM priced GROUP BY 1)"""

UNIT_VALUE_OUTLIERS = _with(
    f"{_PRICED} SELECT line_id, comm_code, unit_value, m AS median_unit_value, unit_value / m AS ratio"
    f" FROM priced JOIN medians USING (comm_code) WHERE unit_value / m > 10 OR unit_value / m < 0.1"
)

MISSING_WEIGHT_ESTIMATES = _with(
    f"{_PRICED} SELECT line_id, comm_code, v AS trade_value, m AS unit_value, v / m AS estimated_weight_kg"
    f" FROM used LEFT JOIN medians USING (comm_code) WHERE missing"
)

_CATEGORY_BASE = f"{_RECORD} AND isfinite(v) AND country <> '' AND year <> '' AND trade_usd <> '' AND category <> ''"

CATEGORY_VALUE_SHARE = _with(
    f", c AS (SELECT {jlower(jtrim('country'))} AS country_key, year, category, sum(v) AS category_value"
    f" FROM trades WHERE {_CATEGORY_BASE} GROUP BY 1, 2, 3)"
    f" SELECT *, category_value / nullif(sum(category_value) OVER (PARTITION BY country_key, year), 0) AS share FROM c"
)

REVEALED_COMPARATIVE_ADVANTAGE = _with(
    f", c AS (SELECT {jlower(jtrim('country'))} AS country_key, year, category, sum(v) AS export_value"
    f" FROM trades WHERE {_CATEGORY_BASE} AND {jlower(jtrim('flow'))} = 'export' GROUP BY 1, 2, 3)"
    f" SELECT *, (export_value / nullif(sum(export_value) OVER (PARTITION BY country_key, year), 0))"
    f" / (nullif(sum(export_value) OVER (PARTITION BY year, category), 0) / nullif(sum(export_value) OVER (PARTITION BY year), 0)) AS rca FROM c"
)

DELIVERY_COMPLETENESS = """WITH ids AS (
  SELECT file_id FROM trade_lines UNION SELECT file_id FROM trade_files UNION SELECT file_id FROM delivery_notes),
received AS (SELECT file_id, count(*) AS n FROM trade_lines GROUP BY 1),
announced AS (
  SELECT file_id, announced_lines FROM delivery_notes WHERE announced_lines IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY sent_at DESC, note_id DESC) = 1)
SELECT file_id, path, delivered_by, announced_lines, coalesce(n, 0) AS n_lines, announced_lines - coalesce(n, 0) AS missing_lines
FROM ids LEFT JOIN received USING (file_id) LEFT JOIN announced USING (file_id)
LEFT JOIN (SELECT DISTINCT file_id, path, delivered_by FROM trade_files) USING (file_id)"""
