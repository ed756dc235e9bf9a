"""Comparing job results with DuckDB reference SQL as multisets of rows.

The Spark result is written to Parquet and both sides are compared inside
DuckDB with ``EXCEPT ALL`` in both directions, after rounding doubles (and
lists of doubles) to a fixed number of places.
"""

from __future__ import annotations

import tempfile

import duckdb

TABLES = ("ontime_rows", "departures", "model_grid")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _normalized(con, relation: str, places: int) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    exprs = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            exprs.append(f"round({q}, {places}) + 0.0 AS {q}")
        elif typ in ("DOUBLE[]", "FLOAT[]"):
            exprs.append(f"list_transform({q}, lambda x: round(x, {places}) + 0.0) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            exprs.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        else:
            exprs.append(q)
    return f"SELECT {', '.join(exprs)} FROM {relation}"


def differences(df, sql: str, tables_dir: str, places: int = 6) -> tuple[list, list, int, int]:
    """(Spark columns, SQL columns, rows only in Spark, rows only in SQL)."""
    out = tempfile.mkdtemp(prefix="tarmac-cmp-", dir="/tmp") + "/result"
    df.write.parquet(out)
    con = connect(tables_dir)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql.strip().rstrip(';')}")
    got_cols = [r[0] for r in con.execute("DESCRIBE SELECT * FROM got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE SELECT * FROM want").fetchall()]
    if got_cols != want_cols:
        return got_cols, want_cols, -1, -1
    g, w = _normalized(con, "got", places), _normalized(con, "want", places)
    only_got = con.execute(f"SELECT count(*) FROM ({g} EXCEPT ALL {w})").fetchone()[0]
    only_want = con.execute(f"SELECT count(*) FROM ({w} EXCEPT ALL {g})").fetchone()[0]
    return got_cols, want_cols, only_got, only_want


def assert_same(df, sql: str, tables_dir: str, places: int = 6) -> None:
    got_cols, want_cols, only_got, only_want = differences(df, sql, tables_dir, places)
    assert got_cols == want_cols, (got_cols, want_cols)
    assert only_got == 0 and only_want == 0, f"{only_got} rows only in the job, {only_want} only in SQL"
