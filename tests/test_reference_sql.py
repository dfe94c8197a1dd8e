"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import math
import duckdb
import pytest

from mercator import jobs
from mercator.plans import reference_sql as S

QUERIES = {
    name.lower(): getattr(S, name)
    for name in dir(S)
    if name.isupper() and isinstance(getattr(S, name), str) and getattr(S, name).lstrip().upper().startswith(("WITH", "SELECT"))
}
TABLES = ["trade_lines", "trade_files", "delivery_notes", "report_lines", "report_requests"]


def _norm(v):
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key: every value except finite doubles, which are compared with a tolerance."""
    return tuple(
        ("~", "") if isinstance(v, float) and math.isfinite(v) else (type(v).__name__, str(v)) for v in row
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9)
    return a == b


def assert_same_rows(got, expected):
    got = sorted((tuple(map(_norm, r)) for r in got), key=_key)
    expected = sorted((tuple(map(_norm, r)) for r in expected), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


# The regular tables and a small copy with nulls, repeated rows and repeated keys.
TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, duck = tables
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck.execute(QUERIES[name]).fetchall())
