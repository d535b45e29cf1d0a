"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

import math

import duckdb

TABLES = ("ohlcv_raw", "universe", "landed_lines", "vendor_responses", "ingest_runs")


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and hasattr(v, "hour"):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, root: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    cols, want = duck_rows(root, sql)
    assert spark_df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
