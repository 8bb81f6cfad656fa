"""Compare a Spark DataFrame with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def normalize(value):
    """A hashable, type-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(x, dict) and set(x) == {"key", "value"} for x in value):
            return tuple(sorted((normalize(x["key"]), normalize(x["value"])) for x in value))
        return tuple(normalize(x) for x in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(x) for x in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, table_dir: str) -> list[str]:
    """Differences between the DataFrame and the SQL result, as readable lines."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, table_dir)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    s = Counter(tuple(normalize(v) for v in r) for r in s_rows)
    d = Counter(tuple(normalize(v) for v in r) for r in d_rows)
    only_s = s - d
    only_d = d - s
    if only_s or only_d:
        problems.append(f"rows differ: spark={len(s_rows)} sql={len(d_rows)}")
        for r in list(only_s.elements())[:5]:
            problems.append(f"  only spark: {r}")
        for r in list(only_d.elements())[:5]:
            problems.append(f"  only sql:   {r}")
    return problems
