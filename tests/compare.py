"""Row comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("chain_tx", "load_specs", "load_runs", "account_updates", "share_trades", "instruments", "fx_rates")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    """Collect with timestamps as UTC epoch microseconds turned back into naive UTC text."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    sel = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.TimestampType):
            sel.append(F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(c))
        else:
            sel.append(F.col(c))
    rows = [tuple(r) for r in df.select(*sel).collect()]
    fixed = []
    for r in rows:
        vals = []
        for v, c in zip(r, columns):
            if isinstance(df.schema[c].dataType, T.TimestampType) and v is not None:
                v = dt.datetime.fromisoformat(v)
            vals.append(v)
        fixed.append(tuple(vals))
    return fixed
