"""The tables of a folder as DuckDB views."""

import duckdb


def duck_views(folder):
    con = duckdb.connect()
    for t in ("actions", "users", "products", "comments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
