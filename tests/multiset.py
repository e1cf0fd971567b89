"""Comparing a Spark result with the rows of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            path = os.path.join(data_dir, f).replace("'", "''")
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_difference(df, sql: str, data_dir: str) -> str | None:
    """None when both give the same multiset of rows under the same column names."""
    cols, expected = duckdb_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {cols}"
    got = rows_of(df)
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (
        f"{sum(extra.values())} extra, {sum(missing.values())} missing; "
        f"e.g. extra {list(extra)[:3]} missing {list(missing)[:3]}"
    )
