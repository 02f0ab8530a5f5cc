"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "mart_authors",
    "mart_authors_segmentations",
    "mart_images_of_posts",
    "mart_images_labels",
    "label_vocabulary",
    "analyst_cohorts",
)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_df, sql: str, base: str, digits: int = 6) -> str | None:
    """None when equal as multisets (floats rounded); else a short description."""
    cols, expected = duck_rows(sql, base)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return f"rows differ ({len(got)} spark, {len(expected)} sql); spark only {only_spark}; sql only {only_sql}"
