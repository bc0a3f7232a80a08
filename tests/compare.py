"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "conn_records",
    "conn_unlabeled",
    "conn_lines",
    "diagnosis_lines",
    "sparse_lines",
    "param_grid",
    "events",
    "customer",
    "documents",
    "labels",
]


def normalize(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        out = round(value, places)
        return 0.0 if out == 0 else out
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    return value


def rows_key(rows) -> list:
    full = [tuple(normalize(v, 12) for v in r) for r in rows]
    return sorted(full, key=lambda r: (repr(normalize(r, 3)), repr(r)))


def close(a, b, rel: float = 1e-6, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "DOUBLE[]": "array<double>",
    "INTEGER[]": "array<int>",
}


def duckdb_types(folder: str, sql: str) -> list[str]:
    con = _connect(folder)
    return [DUCK_TO_SPARK.get(str(t), str(t)) for t in con.sql(sql).types]


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str):
    rel = _connect(folder).sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, folder: str, sql: str) -> None:
    names, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert spark_types == duckdb_types(folder, sql), f"types differ: {spark_types} vs {duckdb_types(folder, sql)}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a, b = rows_key(got), rows_key(expected)
    for x, y in zip(a, b):
        assert close(x, y), f"first differing row:\n spark  {x}\n duckdb {y}"
