"""Statistics against brute-force versions on generated groups, including one hot group."""

import math
import random

import numpy as np
import pytest

from mercator.operators import stats as ST


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, many small ones, an all-NaN group,
    # ties, negatives, an infinity and heavy-tailed outliers (made-up data).
    for _ in range(3000):
        rows.append(("hot", 2016, float(rng.choice([rng.lognormvariate(8, 2), rng.randint(-5, 5)]))))
    for g in range(60):
        for _ in range(rng.randint(1, 40)):
            rows.append((f"c{g}", 2000 + g % 3, float(rng.lognormvariate(5, 3))))
    rows += [("nan", 2001, float("nan")), ("nan", 2001, float("nan")), ("inf", 2002, float("inf")), ("inf", 2002, 3.0)]
    return spark.createDataFrame(rows, "country string, year int, trade_value double")


def groups(values):
    out = {}
    for r in values.collect():
        out.setdefault((r.country, r.year), []).append(r.trade_value)
    return out


@pytest.mark.parametrize("bins", [ST.MEDIAN_BINS, 8])
def test_exact_median_matches_sorting(spark, values, bins):
    got = {(r.country, r.year): (r.n_values, r.median_value)
           for r in ST.exact_median_by(values, ["country", "year"], "trade_value", bins).collect()}
    for key, vs in groups(values).items():
        vs = sorted(v for v in vs if not math.isnan(v))
        exp = (len(vs), float(np.median(vs)) if vs else None)
        assert got[key][0] == exp[0]
        assert got[key][1] == exp[1] or (exp[1] is not None and math.isclose(got[key][1], exp[1], rel_tol=1e-12))


@pytest.mark.parametrize("parts", [ST.CUT_PARTS, 2])
def test_clipped_mean_matches_loop(spark, values, parts):
    got = {(r.country, r.year): r for r in ST.clipped_mean_by(values, ["country", "year"], "trade_value", 3.0, parts).collect()}
    for key, vs in groups(values).items():
        kept = np.array([v for v in vs if math.isfinite(v)])
        if len(kept) == 0:
            assert key not in got
            continue
        n_values, passes = len(kept), 0
        while True:
            passes += 1
            m, s = kept.mean(), kept.std()
            inside = kept[np.abs(kept - m) <= 3 * s]
            if len(inside) == len(kept):
                break
            kept = inside
        r = got[key]
        assert (r.n_values, r.n_kept, r.passes) == (n_values, len(kept), passes)
        assert math.isclose(r.clipped_mean, m, rel_tol=1e-9)


def test_approx_quantiles_within_rank_bounds(spark, values):
    got = {r.year: r for r in ST.approx_quantiles_by(values, ["year"], "trade_value", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).collect()}
    by_year = {}
    for (_, year), vs in groups(values).items():
        by_year.setdefault(year, []).extend(v for v in vs if not math.isnan(v))
    for year, vs in by_year.items():
        vs.sort()
        n = len(vs)
        assert got[year].n_values == n
        for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert vs[lo - 1] <= getattr(got[year], col) <= vs[hi - 1]


def test_linear_trend_matches_least_squares(spark):
    # Made-up yearly means of two countries, one with too few years.
    rows = [("a", 2000 + i, 3.0 * i + 1.0 + (0.5 if i % 2 else -0.5)) for i in range(6)] + [("b", 2000, 1.0), ("b", 2001, 2.0)]
    df = spark.createDataFrame(rows, "country string, year int, mean_value double")
    got = ST.linear_trend_by(df, ["country"], "year", "mean_value", 2017).collect()
    assert len(got) == 1
    slope, intercept = np.polyfit([r[1] for r in rows[:6]], [r[2] for r in rows[:6]], 1)
    assert math.isclose(got[0].slope, slope, rel_tol=1e-9)
    assert math.isclose(got[0].forecast, intercept + slope * 2017, rel_tol=1e-9)


def test_clipping_of_equal_values_ends(spark):
    rows = spark.createDataFrame([("x", 2000, 0.1)] * 10, "country string, year int, trade_value double")
    got = ST.clipped_mean_by(rows, ["country", "year"], "trade_value", 3.0).collect()
    assert [(r.n_values, r.n_kept, r.clipped_mean) for r in got] == [(10, 10, 0.1)]


def test_clipping_keeps_a_group_without_a_name(spark):
    # Made-up values: twenty near 10 and one far off, under a missing country.
    rows = [(None, 2000, 10.0 + i % 2) for i in range(20)] + [(None, 2000, 1e6)]
    got = ST.clipped_mean_by(spark.createDataFrame(rows, "country string, year int, trade_value double"), ["country", "year"], "trade_value").collect()
    assert [tuple(r) for r in got] == [(None, 2000, 21, 20, 10.5, 2)]


def test_clipping_needs_more_than_one_deviation(values):
    with pytest.raises(ValueError):
        ST.clipped_mean_by(values, ["country", "year"], "trade_value", 1.0)
