"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("user_interactions", "user_metadata", "interaction_redelivery", "user_metadata_versions")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, drop: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Multiset equality of rows (floats to 6 decimals), columns matched by name."""
    cols, expected = duckdb_rows(data_dir, sql)
    keep = [c for c in spark_df.columns if c not in drop]
    missing = [c for c in cols if c not in keep]
    if missing or len(cols) != len(keep):
        return False, f"columns differ: spark={keep} sql={cols}"
    actual = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, e = normalized(actual), normalized(expected)
    if a == e:
        return True, f"{sum(e.values())} rows"
    extra = list((a - e).elements())[:3]
    lost = list((e - a).elements())[:3]
    return False, f"spark {sum(a.values())} rows vs sql {sum(e.values())}; only spark: {extra}; only sql: {lost}"
