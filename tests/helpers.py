import math

import duckdb

TABLES = ["observations", "raw_panel", "membership", "fetch_errors", "watchlist"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _round_for_sort(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, cols, expected, tol=1e-9):
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(got, key=lambda r: _key(_round_for_sort(r)))
    e = sorted(expected, key=lambda r: _key(_round_for_sort(r)))
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, tol) for a, b in zip(rg, re_)), (rg, re_)
