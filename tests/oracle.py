"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


# Spark type names and the DuckDB type each must correspond to
SPARK_TO_DUCKDB = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
    "float": "FLOAT", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
    "array<int>": "INTEGER[]", "array<string>": "VARCHAR[]",
}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return cols, types, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, repr(type(v).__name__) if v is None else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Spark result equals the SQL result as a multiset (floats to 1e-9); returns row count."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, types, want = duckdb_rows(data_dir, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert cols == got_cols, f"columns differ: spark {got_cols} sql {cols}"
    got_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString())
                 for f in spark_df.schema.fields]
    assert got_types == types, f"types differ: spark {got_types} sql {types}"
    assert len(got) == len(want), f"row count: spark {len(got)} sql {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs: spark {g} sql {w}"
    return len(got)
