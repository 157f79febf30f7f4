"""Compare the rows of a DataFrame with those that reference SQL gives in DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the Parquet tables of ``source_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(source_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value, digits: int = 6):
    """Comparable form of a cell: decimals and floats rounded, timestamps as UTC text."""
    import datetime as dt

    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    return value


def spark_rows(df) -> list[tuple]:
    """Collect a DataFrame; timestamps are read back as UTC text to avoid host-zone effects."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def canon(rows, digits: int = 6):
    return [tuple(normalize(v, digits) for v in r) for r in rows]


def _ts_norm(v):
    if isinstance(v, str) and len(v) >= 19 and v[4] == "-" and v[10] in " T" and v[13] == ":":
        base = v.replace("T", " ")
        if "." in base:
            head, frac = base.split(".", 1)
            frac = frac.rstrip("0")
            return head if not frac else f"{head}.{frac}"
        return base
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False, digits: int = 12):
    """Assert a Spark result equals the reference SQL's rows (as multisets unless ordered)."""
    cols, expected = duckdb_rows(source_dir, sql)
    got = spark_rows(spark_df)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)

    def prep(rows):
        return [tuple(_ts_norm(v) for v in r) for r in canon(rows, digits)]

    g, e = prep(got), prep(expected)
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert _same_row(a, b), f"\nspark:  {a}\nduckdb: {b}"


def _same_cell(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same_cell(x, y) for x, y in zip(a, b))
    return a == b


def _same_row(a, b) -> bool:
    return len(a) == len(b) and all(_same_cell(x, y) for x, y in zip(a, b))
