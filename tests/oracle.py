"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

TABLES = ["dock_readings", "arrival_polls", "accident_persons", "dock_feed_lines",
          "arrival_feed_lines", "accident_feed_lines", "probe_times"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def ordered(sql: str) -> bool:
    """True when the statement ends with a top-level ORDER BY."""
    tail = sql.strip().rsplit(")", 1)[-1]
    return re.search(r"\bORDER BY\b", tail, re.I) is not None


# DuckDB result type names and the Spark type each should come out as.
DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def compare(spark_df, con, sql: str, check_order: bool | None = None) -> None:
    rel = con.sql(sql)
    expected_types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert got_types == expected_types, (got_types, expected_types)
    expected_cols = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if check_order if check_order is not None else ordered(sql):
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)
