"""Jobs without reference SQL, checked on the real tables against brute-force versions."""

import math

import numpy as np
import pytest

from mercator import jobs
from mercator.plans.tables import minmax_admitted
from tests.test_parsing import _shortest_jvm_form


# The regular tables and a small copy with nulls, repeated rows and repeated keys.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def values(spark, tables):
    """Finite-or-NaN values per (country, year) of the all-country range rule, in Python."""
    out = {}
    for r in minmax_admitted(jobs.trades(spark, tables)).collect():
        out.setdefault((r.country, r.year), []).append(r.trade_value)
    return out


def jvm_text(x):
    return "NaN" if x is None else _shortest_jvm_form(x)


def test_minmax_lines_render_the_report_rows(spark, tables):
    report = jobs.country_year_minmax_report(spark, tables).collect()
    expected = [f"{r.country}\t{r.year}\tMin: {jvm_text(r.min_value)}\tMax: {jvm_text(r.max_value)}" for r in report]
    got = [r.line for r in jobs.minmax_report_lines(spark, tables).orderBy("position").collect()]
    assert got == expected


def test_year_max_lines_render_the_report_rows(spark, tables):
    report = jobs.country_year_max_sorted_report(spark, tables).collect()
    got = jobs.year_max_report_lines(spark, tables).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(report) + 1))
    assert [r.line for r in got] == [f"{jvm_text(r.max_value)}\t{r.year}" for r in report]


def test_approximate_medians_and_quantiles_stay_in_their_rank_bounds(spark, tables, values):
    for r in jobs.approx_country_year_median(spark, tables).collect():
        xs = sorted(v for v in values[(r.country, r.year)] if not math.isnan(v))
        n = len(xs)
        assert r.n_values == n
        assert xs[max(1, math.ceil(0.49 * n)) - 1] <= r.approx_median <= xs[min(n, math.ceil(0.51 * n)) - 1]
    by_year = {}
    for (_, year), vs in values.items():
        by_year.setdefault(year, []).extend(v for v in vs if not math.isnan(v))
    for r in jobs.approx_year_value_quantiles(spark, tables).collect():
        xs = sorted(by_year[r.year])
        n = len(xs)
        for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert xs[lo - 1] <= getattr(r, col) <= xs[hi - 1]


def test_distinct_codes_within_five_percent(spark, tables):
    from pyspark.sql import functions as F

    from mercator.functions import trim_label
    from mercator.operators import admission as A

    trades = jobs.trades(spark, tables, typed=False)
    exact = {
        r.k: r.n
        for r in trades.filter(A.no_header_token() & A.long_enough() & A.not_empty("country", "comm_code"))
        .groupBy(F.lower(trim_label(F.col("country"))).alias("k"))
        .agg(F.count_distinct("comm_code").alias("n"))
        .collect()
    }
    got = {r.country_key: r.approx_codes for r in jobs.approx_distinct_codes_by_country(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_clipping_matches_a_loop(spark, tables, values):
    got = {(r.country, r.year): r for r in jobs.value_outlier_clipping(spark, tables).collect()}
    expected_keys = {k for k, vs in values.items() if any(math.isfinite(v) for v in vs)}
    assert set(got) == expected_keys
    for key in expected_keys:
        kept = np.array([v for v in values[key] if math.isfinite(v)])
        n_values, passes = len(kept), 0
        while True:
            passes += 1
            m = kept.mean()
            inside = kept[np.abs(kept - m) <= 3 * kept.std()]
            if len(inside) == len(kept):
                break
            kept = inside
        r = got[key]
        assert (r.n_values, r.n_kept, r.passes) == (n_values, len(kept), passes)
        assert math.isclose(r.clipped_mean, m, rel_tol=1e-9)
