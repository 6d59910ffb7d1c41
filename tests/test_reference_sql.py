"""Reports against the DuckDB SQL kept beside them, on the small landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from fleetlake.plans import reports

NAMES = reports.reference_sql_names()


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(small_tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_tables, f)}')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, duck, small_tables, name):
    df = getattr(reports, name)(spark, small_tables)
    expected = duck.execute(reports.reference_sql(name)).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)
