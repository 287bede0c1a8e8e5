"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["titles", "articles", "places", "visa_petitions", "world_cities", "query_log",
          "query_timings", "match_labels", "edition_pages", "mirror_articles", "region_cities"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def sql_rows(base_dir, sql):
    return sorted((norm(tuple(r)) for r in duck(base_dir).execute(sql).fetchall()), key=_key)


def assert_same(df, base_dir, sql):
    got, want = rows_of(df), sql_rows(base_dir, sql)
    if got != want:
        sg, sw = set(got), set(want)
        missing = [r for r in want if r not in sg][:5]
        extra = [r for r in got if r not in sw][:5]
        raise AssertionError({"n_got": len(got), "n_want": len(want), "missing": missing, "extra": extra})
