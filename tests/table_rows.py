"""Rows of Spark and DuckDB results in one comparable form."""

import math
from pathlib import Path


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6) + 0.0
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(normalise(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(tables_dir: Path, sql: str, columns):
    import duckdb

    con = duckdb.connect()
    for name in ("product_deliveries", "product_returns", "products_category", "tuning_state"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(normalise(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
