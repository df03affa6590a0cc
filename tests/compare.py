"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("invoice_lines", "invoice_feed", "customer_profiles", "cohort_cells")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row) -> str:
    return repr(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row))


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, limit_report: int = 5) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in con.sql(sql).fetchall()]
    assert [f.name for f in spark_df.schema.fields] == [c for c in con.sql(sql).columns], "column names differ"
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if _key(g) != _key(w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
