"""Compare a Spark DataFrame with the rows of a DuckDB query as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("fund_rows", "event_lines", "agency_lines", "tally_lines", "web_pages",
          "company_sheet_rows", "score_export")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql, limit=5):
    """Return None when equal as multisets, else a short description."""
    s_rows = sorted(rows_of_spark(spark_df), key=_key)
    cols, d_rows = rows_of_duck(con, sql)
    d_rows = sorted(d_rows, key=_key)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    if s_rows == d_rows:
        return None
    from collections import Counter
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return f"rows differ: spark={len(s_rows)} sql={len(d_rows)}\n only spark: {only_s}\n only sql: {only_d}"
