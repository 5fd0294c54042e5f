"""Helpers that compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["click_events", "click_lines", "text_lines", "pair_stream", "visit_files", "visit_rows",
          "change_feed", "table_snapshot"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_cols=False):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def json_norm(v):
    if v is None:
        return None
    return json.dumps(json.loads(v), sort_keys=True)


def spark_rows(df, json_columns=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(json_norm(r[c]) if c in json_columns else norm(r[c]) for c in cols))
    return cols, out


def duck_rows(con, sql, columns, json_columns=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(json_norm(r[i]) if c in json_columns else norm(r[i]) for c, i in zip(columns, idx))
            for r in rows]


def diff(spark_df, con, sql, json_columns=()):
    """(missing_in_spark, extra_in_spark, n_spark, n_duck) between the two multisets."""
    cols, a = spark_rows(spark_df, json_columns)
    b = duck_rows(con, sql, cols, json_columns)
    ca, cb = Counter(a), Counter(b)
    return cb - ca, ca - cb, len(a), len(b)
