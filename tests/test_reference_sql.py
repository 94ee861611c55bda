"""Each job with a reference SQL file returns exactly what the SQL states.

The SQL (DuckDB dialect) runs over the same landed tables, registered as
views under their table names; the job runs on Spark; rows are compared as
multisets with NaN equal to NaN.
"""

from __future__ import annotations

import duckdb
import pytest

from mintlens.plans import chain, ingest, market, monitor, pairs
from mintlens.plans.reference_sql import reference_queries

PLANS = (market, chain, ingest, monitor, pairs)


def _job(name: str):
    for module in PLANS:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _plain(v):
    if getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(got, want):
    """Equal multisets of rows; floats agree to six decimals or, if large, to 12 digits."""
    def ordered(rows):
        rows = [tuple(_plain(v) for v in r) for r in rows]
        return sorted(rows, key=lambda r: (repr([v for v in r if not isinstance(v, float)]),
                                           ["nan" if v != v else f"{v:+.6e}" for v in r if isinstance(v, float)]))

    got, want = ordered(got), ordered(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b, strict=True):
            assert x == (pytest.approx(y, rel=1e-12, abs=1e-6, nan_ok=True) if isinstance(y, float) else y), (a, b)


def test_every_reference_sql_has_a_job():
    assert all(callable(_job(name)) for name in reference_queries())


@pytest.mark.parametrize("name", sorted(reference_queries()))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = data_root / scale
    want = _duck(folder).execute(reference_queries()[name]).fetchall()
    assert_same_rows(_job(name)(spark, str(folder)).collect(), want)
