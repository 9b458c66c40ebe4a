"""Each query with reference SQL gives the same rows as DuckDB over sf0.01."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from vitalspark.plans import jobs

TABLES = ("vitals", "vital_requests", "export_lines", "bump_schedule", "forest_nodes", "forest_scaler", "forest_params")


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("name", sorted(jobs.reference_sql()))
def test_query_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want_rel = con.execute(jobs.reference_sql()[name])
    cols = [d[0] for d in want_rel.description]
    want = [tuple(_norm(v) for v in r) for r in want_rel.fetchall()]
    fn = getattr(jobs, f"q_{name}")
    got_df = fn(spark, folder)
    assert got_df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
